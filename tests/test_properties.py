"""Properties: results do not depend on how many shuffle partitions Spark uses, and staging
in several small batches ends where one large batch does."""

from __future__ import annotations

import tempfile

import pytest

from platewise.jobs import Warehouse
from platewise.plans import marts as M
from platewise.plans import staging as S
from platewise.plans.store import TableStore
from platewise.sources.tables import Sources

from .helpers import spark_rows


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_marts_do_not_depend_on_partition_count(spark, sf0001, partitions):
    results = []
    for n in (1, 7):
        partitions(n)
        w = Warehouse(spark, sf0001)
        results.append(
            (spark_rows(M.settlement_by_day(w.sales[0], w.orders, w.restaurants)), spark_rows(M.courier_ledger(w.delivery_facts)))
        )
    assert results[0] == results[1]


def test_small_batches_end_where_one_batch_does(spark, sf0001):
    docs = Sources(spark, sf0001).user_docs
    small = TableStore(spark, tempfile.mkdtemp(prefix="platewise-prop-"))
    runs = S.catch_up(lambda: S.load_documents(small, "stg_users", docs, batch_size=37))
    large = TableStore(spark, tempfile.mkdtemp(prefix="platewise-prop-"))
    S.catch_up(lambda: S.load_documents(large, "stg_users", docs))
    assert runs > 1
    assert spark_rows(small.read("stg/ordersystem_users")) == spark_rows(large.read("stg/ordersystem_users"))
    assert small.cursors("stg")["stg_users"] == large.cursors("stg")["stg_users"]
