"""Rows set aside before the refresh, and the first load of all extracts.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from quotehouse.operators import quality
from quotehouse.plans import loads, quarantine, refresh
from quotehouse.schemas import RAW_TABLES
from quotehouse.storage import read_table

NOON = dt.datetime(2024, 1, 2, 12)
DAY = NOON.date()


def _table(spark, name, rows):
    """A raw table whose money may be given as whole numbers."""
    money = [isinstance(f.dataType, T.DecimalType) for f in RAW_TABLES[name]]
    return spark.createDataFrame(
        [tuple(Decimal(v) if m and v is not None else v for v, m in zip(row, money)) for row in rows],
        RAW_TABLES[name])


def _tables(spark, **rows):
    return {t: _table(spark, t, rows.get(t, [])) for t in loads.LOAD_ORDER}


def _bar(id_, symbol, day=DAY):
    return (id_, symbol, day, *[10] * 4, 5, NOON)


def _trading(spark):
    """An account without a balance, whose order and trade are faultless themselves."""
    return _tables(
        spark,
        stocks=[("A", "One", "Energy", "NYSE", NOON), ("B", "Two", "energy", "NYSE", NOON)],
        accounts=[("GOOD", "x", None, "individual", 5, NOON), ("POOR", "y", None, "individual", None, NOON)],
        stock_orders=[(f"O{n}", account, "A", "buy", 1, 10, "filled", NOON)
                      for n, account in enumerate(["GOOD", "GOOD", "POOR"])] * 2,
        trades=[(f"T{n}", f"O{n}", "GOOD", "A", "buy", 1, 10, 10, NOON) for n in range(3)],
        daily_prices=[_bar(1, "A"), _bar(2, "B"), _bar(3, "C")])


def test_rows_of_a_parent_set_aside_follow_it(spark, tmp_path):
    found = quarantine.screen_staging(spark, _trading(spark), str(tmp_path))
    assert {(r.model, r.row_key): r.reasons for r in found.collect()} == {
        ("stg_stocks", "B"): ["accepted_values:sector"],
        ("stg_accounts", "POOR"): ["not_null:balance"],
        ("stg_orders", "O2"): ["relationships:account_id"],
        ("stg_trades", "T2"): ["relationships:order_id"],
        ("stg_daily_prices", "2"): ["relationships:symbol"],
        ("stg_daily_prices", "3"): ["relationships:symbol"]}
    kept = quarantine.kept_rows(spark, str(tmp_path))
    assert {t: df.count() for t, df in kept.items()} == {
        "stocks": 1, "accounts": 1, "stock_orders": 2, "trades": 2, "daily_prices": 1}
    report = quality.run_suite(refresh.staging(kept), quality.staging_suite())
    assert report.count() == 60 and report.filter("status = 'fail'").count() == 0


def test_screening_empty_tables_keeps_them_empty(spark, tmp_path):
    assert quarantine.screen_staging(spark, _tables(spark), str(tmp_path)).count() == 0
    assert all(df.count() == 0 for df in quarantine.kept_rows(spark, str(tmp_path)).values())


def test_a_second_initial_load_adds_nothing(spark, tmp_path):
    tables = _trading(spark)
    tables["daily_prices"] = _table(spark, "daily_prices", [
        _bar(9, "A"), _bar(4, "A"), _bar(5, "A", dt.date(2024, 1, 3)), _bar(6, "C")])
    want = {"stocks": (2, 2, 0, 0), "accounts": (2, 2, 0, 0), "stock_orders": (6, 3, 0, 3),
            "trades": (3, 3, 0, 0), "daily_prices": (4, 2, 1, 1)}
    for _ in range(2):
        report = loads.initial_load(spark, tables, str(tmp_path), NOON).collect()
        assert {r[0]: tuple(r[1:]) for r in report} == want
    stored = loads.read_raw(spark, str(tmp_path), "daily_prices")
    assert sorted(r.id for r in stored.collect()) == [4, 5]


def test_text_extracts_load_with_their_declared_types(spark, tmp_path):
    tables = {t: df.select([df[c].cast("string").alias(c) for c in df.columns])
              for t, df in _trading(spark).items()}
    tables["daily_prices"] = spark.createDataFrame(
        [("1", "A", "2024-01-02", "1.005", "2", "1", "1", "7", None),
         ("2", "A", "someday", "1", "1", "1", "1", "7", None)],
        ", ".join(f"{c} string" for c in tables["daily_prices"].columns))
    loads.initial_load(spark, tables, str(tmp_path), NOON)
    stored = loads.read_raw(spark, str(tmp_path), "daily_prices").collect()
    assert [(r.id, r.price_date, str(r.open_price), r.volume) for r in stored] == [(1, DAY, "1.01", 7)]
    refused = loads.read_quarantine(spark, str(tmp_path), "daily_prices").first()
    assert refused.reasons == ["null:price_date", "overflow:price_date"]


def test_orders_keep_a_missing_creation_time(spark, tmp_path):
    tables = _trading(spark)
    tables["stock_orders"] = tables["stock_orders"].selectExpr("* EXCEPT (created_at)")
    loads.initial_load(spark, tables, str(tmp_path), NOON)
    assert {r.created_at for r in loads.read_raw(spark, str(tmp_path), "stock_orders").collect()} == {None}
    assert read_table(spark, loads.raw_path(str(tmp_path), "stock_orders")).count() == 3
