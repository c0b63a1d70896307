"""Exact money arithmetic: fees, rating tiers, tips, and a single final rounding.

Every rate is a ``Decimal`` literal so decimal columns never turn into doubles. Amounts are
rounded once, half away from zero, when they are stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CASH = T.DecimalType(14, 2)
RATE_AVG = T.DecimalType(4, 2)

# Share of an order's value kept as the processing fee.
PROCESSING_FEE = Decimal("0.25")
# Part of the tips a courier keeps (5% commission).
TIP_KEEP = Decimal("0.95")


@dataclass(frozen=True)
class Tier:
    """A rating band [lower, next tier's lower) with its share of order value and minimum pay."""

    label: str
    lower_tenths: int  # lower bound of the mean rating, in tenths (inclusive)
    share: Decimal
    minimum: Decimal


# Courier rating tiers: mean rate below 4, from 4, from 4.5, from 4.9.
RATING_TIERS: tuple[Tier, ...] = (
    Tier("below_4", 0, Decimal("0.05"), Decimal("100")),
    Tier("from_4", 40, Decimal("0.07"), Decimal("150")),
    Tier("from_4_5", 45, Decimal("0.08"), Decimal("175")),
    Tier("from_4_9", 49, Decimal("0.10"), Decimal("200")),
)


def dec(value: Decimal | str) -> Column:
    return F.lit(Decimal(value))


def to_cash(c: Column) -> Column:
    """Round half away from zero to 2 places and store as decimal(14,2)."""
    return F.round(c, 2).cast(CASH)


def fee(total: Column, rate: Decimal = PROCESSING_FEE) -> Column:
    return total * dec(rate)


def tips_kept(tips: Column, keep: Decimal = TIP_KEEP) -> Column:
    return tips * dec(keep)


def tier_index(rate_sum: Column, count: Column, tiers=RATING_TIERS) -> Column:
    """Index of the tier of the exact mean rate_sum / count, compared in integers."""
    expr = F.lit(0)
    for i, tier in enumerate(tiers):
        if i == 0:
            continue
        expr = F.when(rate_sum * 10 >= count * tier.lower_tenths, F.lit(i)).otherwise(expr)
    return expr


def tier_value(index: Column, field: str, tiers=RATING_TIERS) -> Column:
    expr = None
    for i, tier in enumerate(tiers):
        value = F.lit(getattr(tier, field)) if field == "label" else dec(getattr(tier, field))
        expr = F.when(index == i, value) if expr is None else expr.when(index == i, value)
    return expr


def rounded_mean_rate(rate_sum: Column, count: Column) -> Column:
    """Mean rate rounded half up to 2 places, in integers: floor((200s + n) / 2n) / 100."""
    whole = T.DecimalType(38, 0)
    numerator = rate_sum.cast("long") * 200 + count
    denominator = count.cast("long") * 2
    hundredths = ((numerator - numerator % denominator).cast(whole) / denominator.cast(whole)).cast("long")
    return (hundredths.cast(T.DecimalType(20, 0)) / dec("100")).cast(RATE_AVG)
