"""Money arithmetic in exact decimals.

Spark's ``round`` on a decimal rounds halves away from zero, as the warehouse
requires; ``bround`` (halves to even) is never used. Means are computed as
``sum / count`` in decimal rather than ``avg`` so that no intermediate
rounding can move the final cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(col: Column) -> Column:
    """Round to cents (halves away from zero) as decimal(10,2); NULL on overflow."""
    return F.round(col, 2).try_cast("decimal(10,2)")


def price_change(open_price: Column, close_price: Column) -> Column:
    """Close minus open, two places: decimal(11,2)."""
    return (close_price - open_price).cast("decimal(11,2)")


def price_change_pct(open_price: Column, close_price: Column) -> Column:
    """(close - open) * 100 / open rounded to 4 places, exact decimal.

    NULL when open is zero or either price is NULL.
    """
    ratio = F.try_divide((close_price - open_price) * F.lit(100), F.nullif(open_price, F.lit(0)))
    return F.round(ratio, 4).cast("decimal(20,4)")


def exact_mean(total: Column, count: Column) -> Column:
    """Mean from an exact decimal sum and a count; NULL when count is 0."""
    return F.try_divide(total, F.nullif(count, F.lit(0)))
