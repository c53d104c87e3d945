"""Quote-response jobs against the plain-Python statement in brute_force.py."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import brute_force as bf
from conftest import data_dir
from quotehouse.operators import load
from quotehouse.plans import jobs
from quotehouse.schemas import QUOTE_RESPONSES
from quotehouse.sources import archive, responses

ROOTS = ["sf0.01", "odd"]


def _root(name):
    return data_dir(name)


@pytest.mark.parametrize("scale", ROOTS)
def test_flatten_matches_brute_force(spark, scale):
    root = _root(scale)
    got = {(r.symbol, r.fetched_at, r.price_date):
           (r.open_price, r.high_price, r.low_price, r.close_price, r.volume)
           for r in jobs.flatten_daily_series(spark, root).collect()}
    want = {}
    for r in bf.distinct_responses(root):
        if bf.status(r["body"]) == "ok":
            for b in bf.bars(r["body"]):
                want[(r["symbol"], r["fetched_at"], b[0])] = tuple(b[1:])
    assert got == want


@pytest.mark.parametrize("scale", ROOTS)
def test_ingest_report_matches_sequential_ingest(spark, scale):
    root = _root(scale)
    report, inserted = bf.ingest(root)
    got = sorted(tuple(r) for r in jobs.ingest_prices(spark, root).collect())
    assert got == sorted(report, key=lambda t: (t[0], t[2]))


@pytest.mark.parametrize("scale", ROOTS)
def test_streamed_ingest_appends_what_the_ingest_inserts(spark, scale):
    root = _root(scale)
    _, inserted = bf.ingest(root)
    got = {(r.symbol, r.price_date): (r.open_price, r.high_price, r.low_price, r.close_price,
                                      r.volume)
           for r in jobs.ingest_new_files(spark, root).collect()}
    assert got == inserted


def test_replay_matches_brute_force(spark):
    root = _root("sf0.01")
    got = {(r.symbol, r.price_date): (r.open_price, r.high_price, r.low_price, r.close_price,
                                      r.volume, r.ingest_date)
           for r in jobs.replay_archive(spark, root).collect()}
    assert got == bf.replay(root)


def test_json_archive_round_trip_and_rerun(spark, tmp_path):
    root = _root("sf0.01")
    ok = jobs.ok_responses(spark, root)
    folder = str(tmp_path / "archive")
    archive.archive_json(ok, folder)
    archive.archive_json(ok, folder)
    got = {(r.symbol, r.ingest_date): r.body
           for r in archive.read_json_archive(spark, folder).collect()}
    assert got == bf.json_archive(root)
    # A later same-day fetch replaces only that day's snapshot.
    one = ok.orderBy("fetched_at").limit(1).collect()[0]
    later = spark.createDataFrame(
        [(one.symbol, one.ingest_date, one.fetched_at + dt.timedelta(minutes=5),
          '{"Time Series (Daily)": {}}')], QUOTE_RESPONSES)
    archive.archive_json(later, folder)
    again = {(r.symbol, r.ingest_date): r.body
             for r in archive.read_json_archive(spark, folder).collect()}
    assert again[(one.symbol, one.ingest_date)] == '{"Time Series (Daily)": {}}'
    assert {k: v for k, v in again.items() if k != (one.symbol, one.ingest_date)} == \
        {k: v for k, v in got.items() if k != (one.symbol, one.ingest_date)}


def test_parquet_archive_holds_latest_parsed_fetch(spark):
    root = _root("sf0.01")
    got = {(r.symbol, r.ingest_date, r.price_date): (r.open_price, r.close_price, r.volume)
           for r in jobs.archive_parquet(spark, root).collect()}
    latest = {}
    for r in sorted(bf.distinct_responses(root), key=lambda r: r["fetched_at"]):
        if bf.status(r["body"]) == "ok" and bf.bars(r["body"]):
            latest[(r["symbol"], r["ingest_date"])] = bf.bars(r["body"])
    want = {(s, d, b[0]): (float(b[1]), float(b[4]), b[5])
            for (s, d), bs in latest.items() for b in bs}
    assert got == want


def test_unseen_bars_and_ids(spark):
    root = _root("sf0.01")
    known = {(r["symbol"], r["price_date"]) for r in bf.table(root, "daily_prices")}
    first = {}
    for r in sorted(bf.distinct_responses(root), key=lambda r: r["fetched_at"]):
        if bf.status(r["body"]) == "ok":
            for b in bf.bars(r["body"]):
                first.setdefault((r["symbol"], b[0]), (*b[1:], r["fetched_at"]))
    want = {k: v for k, v in first.items() if k not in known}
    got = {(r.symbol, r.price_date): tuple(r)[2:] for r in jobs.unarchived_bars(spark, root).collect()}
    assert got == want

    ids = jobs.assign_price_ids(spark, root).collect()
    listed = {r["symbol"] for r in bf.table(root, "stocks")}
    assert {(r.symbol, r.price_date) for r in ids} == {k for k in want if k[0] in listed}
    top = max(r["id"] for r in bf.table(root, "daily_prices"))
    assert all(r.price_id > top for r in ids)
    assert len({r.price_id for r in ids}) == len(ids)
    by_symbol = {}
    for r in sorted(ids, key=lambda r: r.price_date):
        by_symbol.setdefault(r.symbol, []).append(r.price_id)
    assert all(v == sorted(v) for v in by_symbol.values())
    assert sorted(tuple(r) for r in jobs.assign_price_ids(spark, root).collect()) == \
        sorted(tuple(r) for r in ids)


def test_insert_if_absent_keeps_target_and_adds_first_arrivals(spark):
    root = _root("sf0.01")
    rows = jobs.insert_if_absent(spark, root).collect()
    old = [r for r in rows if not r.is_new]
    assert len(old) == len(bf.table(root, "daily_prices"))
    new = {(r.symbol, r.price_date): (r.open_price, r.close_price) for r in rows if r.is_new}
    want = {k: (bf.cents(v[0]), bf.cents(v[3]))
            for k, v in {(s, d): x for (s, d), x in _first(root).items()}.items()}
    assert new == want
    assert len({(r.symbol, r.price_date) for r in rows}) == len(rows)


def _first(root):
    known = {(r["symbol"], r["price_date"]) for r in bf.table(root, "daily_prices")}
    first = {}
    for r in sorted(bf.distinct_responses(root), key=lambda r: r["fetched_at"]):
        if bf.status(r["body"]) == "ok":
            for b in bf.bars(r["body"]):
                first.setdefault((r["symbol"], b[0]), b[1:])
    return {k: v for k, v in first.items() if k not in known}


def test_made_up_bodies(spark):
    # Bodies made up for the test: every status, and series that must be rejected whole.
    t = dt.datetime(2024, 3, 28, 22, 0)
    good = ('{"Time Series (Daily)": {"2024-03-28": {"1. open": "100.0000", "2. high": "103.0000",'
            ' "3. low": "99.5000", "4. close": "101.9950", "5. volume": "3000"}}}')
    bodies = {
        "A": good,
        "B": '{"Note": "slow down", "Time Series (Daily)": {}}',
        "C": '{"Information": "Bad API Key"}',
        "D": '{"Information": "daily limit reached"}',
        "E": '{"Error Message": "x"}',
        "F": '{"Time Series (Daily)": {"2024-03-28": {"1. open": "1"',
        "G": '{"Time Series (Daily)": {}}',
        "H": good.replace('"3000"', '"12.5"'),
        "I": good.replace('"1. open": "100.0000", ', ''),
        "J": good.replace('"99.5000"', '"N/A"'),
        "K": '{"Information": "the DEMO key is limited"}',
        "L": '{"Time Series (Daily)": {}} trailing text',
        "M": '[1, 2]',
    }
    df = spark.createDataFrame([(s, t.date(), t, b) for s, b in bodies.items()], QUOTE_RESPONSES)
    status = {r.symbol: (r.status, r.retryable)
              for r in responses.classify_payloads(df).collect()}
    assert status == {"A": ("ok", False), "B": ("rate_limited", True), "C": ("bad_key", False),
                      "D": ("quota_exhausted", True), "E": ("unexpected", False),
                      "F": ("unexpected", False), "G": ("ok", False), "H": ("ok", False),
                      "I": ("ok", False), "J": ("ok", False), "K": ("bad_key", False),
                      "L": ("unexpected", False), "M": ("unexpected", False)}
    flat = responses.flatten_daily_series(df).collect()
    assert [r.symbol for r in flat] == ["A"]
    conformed = load.conform_bars(responses.flatten_daily_series(df), t).collect()[0]
    assert conformed.close_price == Decimal("102.00") and conformed.overflow is False


def test_overflowing_price_is_flagged(spark):
    t = dt.datetime(2024, 3, 28, 22, 0)
    body = ('{"Time Series (Daily)": {"2024-03-28": {"1. open": "123456789.996", "2. high": "1",'
            ' "3. low": "1", "4. close": "1", "5. volume": "1"}}}')
    df = spark.createDataFrame([("LONGSYMBOL11", t.date(), t, body), ("X", t.date(), t, body)],
                               QUOTE_RESPONSES)
    rows = {r.symbol: r for r in load.conform_bars(responses.flatten_daily_series(df), t).collect()}
    assert rows["X"].overflow and rows["X"].open_price is None
    assert rows["LONGSYMBOL11"].overflow


def test_replay_matches_live_reports_differing_columns(spark):
    root = _root("sf0.01")
    replayed = bf.replay(root)
    cols = ["open_price", "high_price", "low_price", "close_price", "volume"]
    want = {}
    for r in bf.table(root, "daily_prices"):
        key = (r["symbol"], r["price_date"])
        if key in replayed:
            rep = replayed[key]
            diff = sorted(c for i, c in enumerate(cols) if r[c] != rep[i])
            if diff:
                want[key] = (diff, r["close_price"], rep[3])
    got = {(r.symbol, r.price_date): (list(r.differing), r.live_close, r.replay_close)
           for r in jobs.replay_matches_live(spark, root).collect()}
    assert got == want and want


def test_parquet_archive_replays_like_json(spark, tmp_path):
    root = _root("sf0.01")
    folder = str(tmp_path / "archive")
    archive.archive_parquet(jobs.flatten_daily_series(spark, root), folder)
    from_parquet = {(r.symbol, r.price_date): tuple(r)[2:7]
                    for r in archive.replay_archive(spark, folder, fmt="parquet").collect()}
    # The Parquet snapshot of a day is the latest parsed fetch, so compare it
    # with a replay of the same snapshots' bars.
    latest = {}
    for r in sorted(bf.distinct_responses(root), key=lambda r: r["fetched_at"]):
        if bf.status(r["body"]) == "ok" and bf.bars(r["body"]):
            latest[(r["symbol"], r["ingest_date"])] = bf.bars(r["body"])
    want = {}
    for (s, day), bars in sorted(latest.items(), key=lambda kv: kv[0][1]):
        for b in bars:
            want.setdefault((s, b[0]), (*[bf.cents(p) for p in b[1:5]], b[5]))
    assert from_parquet == want


def test_conform_schema_casts_and_flags(spark):
    from quotehouse.operators.load import conform_schema

    # Rows made up for the test: an over-long symbol, an amount that does not fit.
    batch = spark.createDataFrame(
        [("T1", "O1", "A1", "SYMBOLTOOLONG", "buy", "5", "1.005", "12345678901234.99", None)],
        "trade_id string, order_id string, account_id string, symbol string, trade_type string,"
        " quantity string, price string, total_amount string, traded_at string")
    row = conform_schema(batch, "trades", dt.datetime(2025, 1, 1)).collect()[0]
    assert row.quantity == 5 and row.price == Decimal("1.01")
    assert row.total_amount is None
    assert row.conform_issues == ["overflow:total_amount", "too_long:symbol"]


def test_latest_per_key(spark):
    from quotehouse.operators.marts import latest_per_key

    bars = jobs.stg_daily_prices(spark, _root("sf0.01"))
    got = {r.symbol: r.price_date for r in latest_per_key(bars, ["symbol"], "price_date").collect()}
    want = {}
    for r in bf.table(_root("sf0.01"), "daily_prices"):
        want[r["symbol"]] = max(want.get(r["symbol"], r["price_date"]), r["price_date"])
    assert got == want


@pytest.mark.parametrize("scale", ROOTS)
def test_failed_symbols_match_sequential_ingest(spark, scale):
    root = _root(scale)
    report, _ = bf.ingest(root)
    want = {}
    for symbol, _day, fetched, _st, stage, _parsed, _ins in report:
        if stage:
            n, stages, last = want.get(symbol, (0, set(), fetched))
            want[symbol] = (n + 1, stages | {stage}, max(last, fetched))
    want = {k: (n, sorted(st), last) for k, (n, st, last) in want.items()}
    got = {r.symbol: (r.failed_responses, list(r.failed_stages), r.last_failed_at)
           for r in jobs.ingest_failed_symbols(spark, root).collect()}
    assert got == want and want


def test_rerunning_the_ingest_inserts_nothing(spark, tmp_path):
    from quotehouse.plans import ingest
    from quotehouse.sources.tables import scan_raw

    root = _root("sf0.01")
    wh = str(tmp_path / "wh")
    args = (scan_raw(spark, root, "quote_responses"), scan_raw(spark, root, "daily_prices"),
            scan_raw(spark, root, "stocks"), wh, dt.datetime(2025, 1, 1))
    first = ingest.ingest_responses(spark, *args).agg({"rows_inserted": "sum"}).first()[0]
    appended = spark.read.parquet(ingest.appended_prices_path(wh)).count()
    again = ingest.ingest_responses(spark, *args).agg({"rows_inserted": "sum"}).first()[0]
    assert first == appended > 0 and again == 0
    assert spark.read.parquet(ingest.appended_prices_path(wh)).count() == appended


def test_ids_with_one_hot_symbol(spark):
    # New bars made up for the test: one symbol holds a third of them.
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(300)]
    rows = [("HOT", d) for d in days] + [(f"S{i % 20:02d}", d) for i, d in enumerate(days * 2)]
    rows = list(dict.fromkeys(rows))
    new = spark.createDataFrame(rows, "symbol string, price_date date")
    ids = load.assign_price_ids(new, 1000).collect()
    assert len(ids) == len(rows) and len({r.price_id for r in ids}) == len(rows)
    assert min(r.price_id for r in ids) == 1001 and max(r.price_id for r in ids) == 1000 + len(rows)
    hot = [r.price_id for r in sorted((r for r in ids if r.symbol == "HOT"), key=lambda r: r.price_date)]
    assert hot == sorted(hot)


def test_parquet_archive_rerun_replaces_only_that_day(spark, tmp_path):
    root = _root("sf0.01")
    folder = str(tmp_path / "archive")
    bars = jobs.flatten_daily_series(spark, root)
    archive.archive_parquet(bars, folder)
    before = {(r.symbol, r.ingest_date, r.price_date): r.close_price
              for r in archive.read_parquet_archive(spark, folder).collect()}
    one = bars.orderBy("fetched_at").limit(1).collect()[0]
    # A later fetch of the same day, made up for the test, with one bar.
    t = one.fetched_at + dt.timedelta(minutes=5)
    body = ('{"Time Series (Daily)": {"2024-12-31": {"1. open": "1", "2. high": "2",'
            ' "3. low": "1", "4. close": "1.5", "5. volume": "10"}}}')
    later = spark.createDataFrame([(one.symbol, one.ingest_date, t, body)], QUOTE_RESPONSES)
    archive.archive_parquet(responses.flatten_daily_series(later), folder)
    after = {(r.symbol, r.ingest_date, r.price_date): r.close_price
             for r in archive.read_parquet_archive(spark, folder).collect()}
    day = (one.symbol, one.ingest_date)
    assert {k: v for k, v in after.items() if k[:2] == day} == {(*day, dt.date(2024, 12, 31)): 1.5}
    assert {k: v for k, v in after.items() if k[:2] != day} == \
        {k: v for k, v in before.items() if k[:2] != day}
