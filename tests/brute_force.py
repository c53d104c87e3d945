"""A plain-Python statement of the quote-response rules, row by row.

Used only by the tests, as an independent check of the Spark jobs: it reads
the landed tables with pyarrow and applies the rules one response at a time,
in fetched_at order.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

SERIES = "Time Series (Daily)"
FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
WHOLE = re.compile(r"^\s*[+-]?\d+\s*$")
DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct_responses(root: str) -> list[dict]:
    seen, out = set(), []
    for r in table(root, "quote_responses"):
        key = (r["symbol"], r["fetched_at"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def status(body: str) -> str:
    try:
        obj = json.loads(body)
    except ValueError:
        return "unexpected"
    if not isinstance(obj, dict):
        return "unexpected"
    if "Note" in obj:
        return "rate_limited"
    if "Information" in obj:
        text = str(obj["Information"]).lower()
        return "bad_key" if ("demo" in text or "api key" in text) else "quota_exhausted"
    if SERIES not in obj:
        return "unexpected"
    return "ok"


def _text(v):
    if v is None or isinstance(v, (dict, list, bool)):
        return None
    return v if isinstance(v, str) else json.dumps(v)


def bars(body: str) -> list[tuple]:
    """(price_date, open, high, low, close, volume) of a usable series, else []."""
    series = json.loads(body).get(SERIES)
    if not isinstance(series, dict) or not series:
        return []
    out = []
    for day, fields in series.items():
        if not isinstance(fields, dict) or not DATE.match(day):
            return []
        try:
            date = dt.date.fromisoformat(day)
        except ValueError:
            return []
        vals = [_text(fields.get(f)) for f in FIELDS]
        if any(v is None for v in vals):
            return []
        try:
            prices = [Decimal(v.strip()).quantize(Decimal("0.000001"), ROUND_HALF_UP)
                      for v in vals[:4]]
        except InvalidOperation:
            return []
        if any(not p.is_finite() for p in prices) or not WHOLE.match(vals[4]):
            return []
        out.append((date, *prices, int(vals[4])))
    return out


def cents(p: Decimal):
    c = p.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return c if abs(c) < Decimal("100000000") else None


def ingest(root: str) -> tuple[list[tuple], dict]:
    """Sequential ingest: the per-response report and the inserted bars by key."""
    listed = {r["symbol"] for r in table(root, "stocks")}
    known = {(r["symbol"], r["price_date"]) for r in table(root, "daily_prices")}
    inserted, report = {}, []
    for r in sorted(distinct_responses(root), key=lambda r: r["fetched_at"]):
        st = status(r["body"])
        parsed = bars(r["body"]) if st == "ok" else []
        stage, n_in = None, 0
        if st != "ok":
            stage = "fetch"
        elif not parsed:
            stage = "parse"
        elif r["symbol"] not in listed or any(cents(p) is None for b in parsed for p in b[1:5]):
            stage = "load"
        else:
            for b in parsed:
                key = (r["symbol"], b[0])
                if key not in known:
                    known.add(key)
                    inserted[key] = (*[cents(p) for p in b[1:5]], b[5])
                    n_in += 1
        report.append((r["symbol"], r["ingest_date"], r["fetched_at"], st, stage,
                       len(parsed) if st == "ok" else 0, n_in))
    return report, inserted


def json_archive(root: str) -> dict:
    """(symbol, ingest_date) -> body of the latest ok fetch that day."""
    snap = {}
    for r in sorted(distinct_responses(root), key=lambda r: r["fetched_at"]):
        if status(r["body"]) == "ok":
            snap[(r["symbol"], r["ingest_date"])] = r["body"]
    return snap


def replay(root: str) -> dict:
    """(symbol, price_date) -> (rounded prices..., volume, ingest_date), earliest snapshot."""
    out = {}
    for (symbol, day), body in sorted(json_archive(root).items(), key=lambda kv: kv[0][1]):
        for b in bars(body):
            key = (symbol, b[0])
            if key not in out:
                out[key] = ([cents(p) for p in b[1:5]], b[5], day)
    return {k: (*p, v, d) for k, (p, v, d) in out.items() if all(x is not None for x in p)}
