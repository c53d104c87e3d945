"""Quote API responses: classify each landed body and flatten its daily series.

A landed response is ``(symbol, ingest_date, fetched_at, body)``; the body
is the provider's JSON text. Everything here is per-row column expressions
(JSON parsing, higher-order functions over the parsed series), so it runs
inside the scan's stage with no shuffle; only de-duplication of repeated
landings exchanges rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.arrays import once
from quotehouse.schemas import SERIES_FIELDS, SERIES_KEY

PRICE = "decimal(18,6)"

# Status labels and whether fetching again may help.
RETRYABLE = {"ok": False, "rate_limited": True, "bad_key": False, "quota_exhausted": True,
             "unexpected": False}


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Each landed response once: rows equal in (symbol, fetched_at) are copies.

    Bodies are dealt by symbol and ingest day, the key of the archive's snapshots, so the
    archive and the first-arrival rules that follow need not shuffle them again. The count is
    given, or adaptive execution would leave the many small files of an archive to one task.
    """
    tasks = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (responses.repartition(tasks, "symbol", "ingest_date")
            .dropDuplicates(["symbol", "ingest_date", "fetched_at"]))


def top_level(body: Column) -> Column:
    """The body's top-level object as a map of key to raw value text; NULL if not an object.

    Read as the only element of an array, so text after the object makes it invalid.
    """
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>",
                        {"allowSingleQuotes": "false"})
    return once(items, lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))


def payload_status(body: Column) -> Column:
    """Label a body, first match wins.

    'Note' -> rate_limited; 'Information' -> bad_key when its text mentions a
    demo or API key, else quota_exhausted; no daily series -> unexpected;
    otherwise ok. A body that is not a JSON object is unexpected. Keys match
    exactly; the series itself is not inspected.
    """
    whole = body.rlike(r"\}\s*$")

    def label(top: Column) -> Column:
        keys = F.map_keys(top)
        info = F.lower(F.try_element_at(top, F.lit("Information")))
        return (F.when(top.isNull() | ~whole, "unexpected")
                .when(F.array_contains(keys, "Note"), "rate_limited")
                .when(F.array_contains(keys, "Information"),
                      F.when(info.contains("demo") | info.contains("api key"), "bad_key")
                      .otherwise("quota_exhausted"))
                .when(~F.array_contains(keys, SERIES_KEY), "unexpected")
                .otherwise("ok"))

    return once(top_level(body), label)


def is_retryable(status: Column) -> Column:
    return status.isin([s for s, retry in RETRYABLE.items() if retry])


def classify_payloads(responses: DataFrame) -> DataFrame:
    """Add ``status`` and ``retryable`` to every landed response (repeats kept)."""
    status = payload_status(F.col("body"))
    return (responses.withColumn("status", status)
            .withColumn("retryable", is_retryable(F.col("status"))))


def _series(body: Column) -> Column:
    """The daily series as map(date text -> map(field -> value text)).

    Of a repeated date the last entry counts: building the map anew drops the others.
    """
    series = F.from_json(F.try_element_at(top_level(body), F.lit(SERIES_KEY)),
                         "map<string,map<string,string>>")
    return F.map_from_entries(F.map_entries(series))


def _field(entry: Column, name: str) -> Column:
    return F.try_element_at(entry, F.lit(name))


def _entry_ok(e: Column) -> Column:
    value = e["value"]
    checks = [F.try_to_date(e["key"], "yyyy-MM-dd").isNotNull()]
    for col, name in SERIES_FIELDS.items():
        target = "bigint" if col == "volume" else PRICE
        checks.append(_field(value, name).try_cast(target).isNotNull())
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def flatten_daily_series(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed bar per series entry of each response; a bad entry rejects the response.

    Prices are exact ``decimal(18,6)``, volume a whole number, the date a
    ``yyyy-MM-dd`` key. A response yields no rows when its series is missing
    or empty, or any entry lacks a field or holds a value that does not parse.
    The symbol is the request's, never the body's. ``keep`` names the input
    columns carried onto each bar (default: symbol, ingest_date, fetched_at).
    """
    keep = keep or ["symbol", "ingest_date", "fetched_at"]
    usable = once(_series(F.col("body")), lambda series: F.when(
        F.forall(F.map_entries(series), _entry_ok), series))
    # Spark would compute the series again to drop NULL ones before an inner explode.
    entries = (responses.select(*keep, F.explode_outer(usable).alias("date_key", "fields"))
               .filter(F.col("date_key").isNotNull()))
    cols = [F.try_to_date(F.col("date_key"), "yyyy-MM-dd").alias("price_date")]
    for col, name in SERIES_FIELDS.items():
        target = "bigint" if col == "volume" else PRICE
        cols.append(_field(F.col("fields"), name).try_cast(target).alias(col))
    return entries.select(*keep, *cols)
