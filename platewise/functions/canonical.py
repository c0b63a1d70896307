"""Canonical JSON text of a document, so equal documents give equal text.

Object keys stand in code-point order at every level, arrays keep theirs, and there is no white space
outside strings. Numbers keep their exact value in the shortest decimal form (150.0, 1.5e2 and 150 all become
150). Spark's own JSON functions hold such numbers as doubles and refuse repeated keys, so the text is
written by a small Python function over Arrow batches.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Numbers with more places than this keep an exponent, as their digits could fill the memory.
_PLACES = 1000
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _number(value: Decimal) -> str:
    if not value:
        return "0"
    digits, _, exponent = f"{value:{'e' if abs(value.adjusted()) > _PLACES else 'f'}}".partition("e")
    if "." in digits:
        digits = digits.rstrip("0").rstrip(".")
    return f"{digits}e{exponent}" if exponent else digits


def _write(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{_write(k)}:{_write(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_write, value)) + "]"
    return _number(value) if isinstance(value, Decimal) else json.dumps(value, ensure_ascii=False)


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _encodable(text: str) -> str:
    """Half of a surrogate pair has no UTF-8 form and stays escaped."""
    return _LONE_SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical_text(text: str | None) -> str | None:
    """Canonical text of one JSON value; None if ``text`` is not valid JSON. Of a repeated key the last value counts."""
    if text is None:
        return None
    try:
        written = _write(json.loads(text, parse_float=Decimal, parse_int=Decimal, parse_constant=_refuse))
    except (ValueError, ArithmeticError, RecursionError):
        return None
    return _encodable(written)


def _exact(number: str) -> Decimal | tuple[str]:
    """The number's value; its digits in a tuple if its exponent is beyond any value."""
    try:
        return Decimal(number)
    except ArithmeticError:
        return (number,)


def _comparable(value) -> str:
    try:
        return _encodable(_write(value))
    except RecursionError:  # the built-in encoder reaches deeper, but knows no exact numbers
        return json.dumps(value, default=lambda number: [_number(number)], sort_keys=True)


def _members(text: str) -> dict[str, str]:
    value = json.loads(text, parse_float=_exact, parse_int=_exact)
    return {_encodable(name): _comparable(item) for name, item in value.items()}


def canonical_members(c: str | Column) -> Column:
    """Each member's name with the canonical text of its value, for texts known to be JSON objects.

    Two objects have equal members if and only if these maps are equal.
    """

    def convert(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _members(t) for t in texts], dtype=object)

    return F.pandas_udf(convert, T.MapType(T.StringType(), T.StringType()))(F.col(c) if isinstance(c, str) else c)


def canonical_json(c: str | Column) -> Column:
    """Canonical text of a JSON value; NULL when the text is not valid JSON."""

    def convert(texts: pd.Series) -> pd.Series:
        return pd.Series([canonical_text(t) for t in texts], dtype=object)

    return F.pandas_udf(convert, T.StringType())(F.col(c) if isinstance(c, str) else c)


def canonical_documents(docs: DataFrame) -> DataFrame:
    """object_id, update_ts, canonical for every version whose text is a JSON object;
    identical rows count once."""
    written = docs.select("object_id", "update_ts", canonical_json("object_value").alias("canonical"))
    return written.where(F.col("canonical").startswith("{")).dropDuplicates(["object_id", "update_ts"])
