"""Strict time parsing and calendar parts, all as built-in expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Documents and events carry whole seconds in this text form.
SECONDS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Feeds may add a fraction of up to six digits.
FRACTION_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# Open end of a dimension row's validity.
OPEN_END = dt.datetime(2099, 12, 31, 0, 0, 0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_seconds(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to timestamp_ntz; anything else, or an invalid date, gives NULL."""
    c = _col(c)
    return F.when(c.rlike(SECONDS_PATTERN), c.try_cast(T.TimestampNTZType()))


def parse_fraction(c: str | Column) -> Column:
    """Like ``parse_seconds`` but keeps an optional fraction of up to six digits."""
    c = _col(c)
    return F.when(c.rlike(FRACTION_PATTERN), c.try_cast(T.TimestampNTZType()))


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp_ntz literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast(T.TimestampNTZType())


def open_end() -> Column:
    return ts_literal(OPEN_END)


def time_text(c: str | Column) -> Column:
    """The 'HH:mm:ss' part of a timestamp."""
    return F.date_format(_col(c), "HH:mm:ss")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in minutes as a double, exact to the microsecond."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(60_000_000.0)


def cursor_text(ts: str | Column, key: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.ffffff|key', the saved form of a document cursor."""
    return F.concat(F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("|"), _col(key))
