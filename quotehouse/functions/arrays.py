"""Arrays of optional codes, and arrays that keep a costly value.

A lambda over an array (``filter``, ``transform``) is evaluated outside
whole-stage code generation for every row, so codes use built-in array
functions instead. It pays where a value, such as parsed JSON, costs more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def present_codes(*codes: Column) -> Column:
    """The sorted, distinct non-NULL values among ``codes`` (string columns)."""
    # Most rows have none, and building and sorting an array for each costs more than the codes.
    found = F.sort_array(F.array_except(F.array(*codes), F.array(F.lit(None).cast("string"))))
    return F.when(F.coalesce(*codes).isNotNull(), found).otherwise(F.array().cast("array<string>"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with a costly ``value`` computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
