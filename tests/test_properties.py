"""Properties: money rounding, in-order incremental loads, and mart totals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from quotehouse.operators import incremental, models
from quotehouse.plans import jobs
from quotehouse.schemas import DAILY_PRICES
from quotehouse.sources.tables import scan_raw

cents = st.integers(min_value=-10**9, max_value=10**10 - 1).map(lambda c: Decimal(c).scaleb(-2))


def _pct(o: Decimal, c: Decimal):
    """(c - o) * 100 / o to 4 places, halves away from zero, in exact rationals."""
    if o == 0:
        return None
    q = Fraction(int((c - o) * 100)) / Fraction(int(o * 100)) * 100 * 10000
    n = abs(q)
    rounded = int(n) + (1 if n - int(n) >= Fraction(1, 2) else 0)
    return Decimal((1 if q >= 0 else -1) * rounded).scaleb(-4)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=50, max_size=200))
def test_daily_change_is_exact(spark, pairs):
    # Prices made up by the property generator, including zero and negative opens.
    pairs = pairs + [(Decimal("0.00"), Decimal("1.00")), (Decimal("3.00"), Decimal("4.00"))]
    rows = [(i, "S", dt.date(2024, 1, 2), o, None, None, c, 1, None)
            for i, (o, c) in enumerate(pairs)]
    staged = models.stg_daily_prices(spark.createDataFrame(rows, DAILY_PRICES)).collect()
    assert len(staged) == len(pairs)
    for r in staged:
        o, c = pairs[r.price_id]
        assert r.price_change == c - o
        assert r.price_change_pct == _pct(o, c), (o, c, r.price_change_pct)
    assert _pct(Decimal("3.00"), Decimal("4.00")) == Decimal("33.3333")


def test_incremental_equals_full_refresh_for_in_order_data(spark, tmp_path):
    raw = scan_raw(spark, data_dir("sf0.01"), "daily_prices")
    # Bars loaded on their own trading day, so no bar is late.
    in_order = raw.filter(F.to_date("created_at") == F.col("price_date"))
    staged = models.stg_daily_prices(in_order)
    path = str(tmp_path / "fact")
    cutoff = dt.datetime(2024, 11, 16)
    incremental.refresh_price_fact(
        spark, models.stg_daily_prices(incremental.raw_as_of(in_order, cutoff)), path)
    incremental.refresh_price_fact(spark, staged, path)
    got = sorted(tuple(r) for r in incremental.fact_rows(spark, path).collect())
    assert got == sorted(tuple(r) for r in staged.collect())


def test_mart_totals_equal_fact_totals(spark):
    rows = jobs.reconcile_mart_totals(spark, data_dir("sf0.01")).collect()
    assert {r.check_name for r in rows} == {"account_trades", "daily_trades", "daily_amount",
                                            "stock_volume", "sector_volume"}
    assert all(r.matches for r in rows), rows
