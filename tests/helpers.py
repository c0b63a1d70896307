"""Row comparison helpers for tests."""

from __future__ import annotations

from decimal import Decimal


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows(df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    cols = ", ".join(f'"{c}"' for c in columns)
    return rows(con.sql(f"SELECT {cols} FROM ({sql})").fetchall())
