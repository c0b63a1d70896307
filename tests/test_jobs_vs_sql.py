"""Every job that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from platewise import jobs
from platewise.plans.expected_sql import BY_JOB

from .conftest import duck
from .helpers import duck_rows, spark_rows

ALL = sorted(BY_JOB)
# A spread of jobs also checked on the larger folder.
WIDER = ["courier_ledger", "settlement_report", "fct_product_sales", "dm_deliveries", "orphan_report", "stg_orders"]


def _compare(spark, source_dir: str, name: str) -> None:
    df = getattr(jobs, name)(spark, source_dir)
    got = spark_rows(df)
    want = duck_rows(duck(source_dir), BY_JOB[name], df.columns)
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    assert got == want, f"{name}: rows differ, e.g. {sorted(set(got) ^ set(want), key=repr)[:3]}"


@pytest.mark.parametrize("name", ALL)
def test_small(spark, sf0001, name):
    _compare(spark, sf0001, name)


@pytest.mark.parametrize("name", ALL)
def test_odd_rows(spark, odd, name):
    _compare(spark, odd, name)


@pytest.mark.parametrize("name", WIDER)
def test_wider(spark, sf001, name):
    _compare(spark, sf001, name)
