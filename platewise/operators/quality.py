"""Row checks, uniqueness checks and foreign-key checks, with raise-or-quarantine handling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ValidationError(ValueError):
    """Rows failed a table's rules and the caller asked to stop rather than quarantine."""


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Array of the names of the rules whose condition is true (a condition marks a failure),
    once each, sorted ascending. NULL conditions count as passed."""
    flags = [F.when(cond, F.lit(name)) for name, cond in rules.items()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))


def split_by_rules(df: DataFrame, rules: Mapping[str, Column], column: str = "failed") -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, failing rows with a ``failed`` array) in one pass each."""
    tagged = df.withColumn(column, failed_rules(rules))
    passed = tagged.where(F.size(column) == 0).drop(column)
    failed = tagged.where(F.size(column) > 0)
    return passed, failed


def enforce(df: DataFrame, rules: Mapping[str, Column], mode: str = "raise", column: str = "failed") -> tuple[DataFrame, DataFrame]:
    """Check ``rules``; with mode 'raise' any failing row raises ``ValidationError``,
    with mode 'quarantine' the failing rows are returned beside the passing ones."""
    passed, failed = split_by_rules(df, rules, column)
    if mode == "raise":
        sample = failed.limit(5).collect()
        if sample:
            raise ValidationError(f"{len(sample)}+ rows failed: {[r[column] for r in sample]}")
    elif mode != "quarantine":
        raise ValueError(f"unknown mode {mode!r}")
    return passed, failed


def repeated_keys(df: DataFrame, keys: Sequence[str], count_of: str | None = None) -> DataFrame:
    """Keys that occur two or more times; with ``count_of`` counts distinct values of that column."""
    measure = F.count_distinct(count_of) if count_of else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.alias("occurrences")).where(F.col("occurrences") >= 2)


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose ``fk`` is NULL or names no parent ``pk``."""
    parents = parent.select(F.col(pk).alias("_pk")).distinct()
    return child.join(parents, F.col(fk) == F.col("_pk"), "left_anti")
