"""Data-quality checks and the declared check suites of each layer.

A check returns offending rows and passes when there are none. The single
checks (``check_not_null`` ... ``check_ohlc``) work on one DataFrame; the
suite functions run many rules with few passes:

* not-null and positive rules of a model: one aggregation over the model
  (``count_if`` per rule), no shuffle of rows;
* unique rules: one grouped count per key column, combined map-side;
* accepted-value rules of a model: one pass that emits only the failing
  (column, value) pairs, grouped and counted;
* relationship rules, by parent: child values are counted per value first (a
  hot key becomes one row), then one anti-join against the parent's keys.

``run_suite`` goes further for the gate: one scan per model emits its keys and
every finding, and a single aggregation counts them all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.functions.arrays import present_codes
from quotehouse.schemas import ACCOUNT_TYPES, EXCHANGES, ORDER_STATUSES, SECTORS, SIDES


# ---------------------------------------------------------------- single checks

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, cols: list[str] | str) -> DataFrame:
    """One row per repeated non-NULL value (or value combination), with its count."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """One row per distinct value outside ``values``, with its count. NULL passes."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(col).agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_: str) -> DataFrame:
    """Non-NULL child values without an equal parent value, with their row counts."""
    counts = (child.filter(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("occurrences")))
    keys = parent.select(F.col(field_).alias(col)).filter(F.col(col).isNotNull()).distinct()
    return counts.join(keys, col, "left_anti")


def check_positive(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is zero or negative. NULL passes."""
    return df.filter(F.col(col) <= 0)


def check_ohlc(bars: DataFrame, id_col: str = "price_id") -> DataFrame:
    """Ids of bars with high below low, high below open, or low above close.

    Only these three rules: a close above the high or an open below the low
    alone passes. A comparison with NULL does not fail.
    """
    h, lo, o, c = (F.col(x) for x in ("high_price", "low_price", "open_price", "close_price"))
    bad = (h < lo) | (h < o) | (lo > c)
    return bars.filter(F.coalesce(bad, F.lit(False))).select(F.col(id_col).alias("price_id"))


# ---------------------------------------------------------------- suites

@dataclass(frozen=True)
class Rule:
    model: str
    check: str            # not_null, unique, accepted_values, relationships, positive
    column: str
    values: tuple = ()    # accepted values
    parent: tuple = ()    # (parent model, parent column)


@dataclass
class Suite:
    rules: list[Rule] = field(default_factory=list)

    def add(self, model, *, unique=(), not_null=(), accepted=None, relationships=None,
            positive=()):
        for c in unique:
            self.rules.append(Rule(model, "unique", c))
        for c in not_null:
            self.rules.append(Rule(model, "not_null", c))
        for c, vals in (accepted or {}).items():
            self.rules.append(Rule(model, "accepted_values", c, values=tuple(vals)))
        for c, par in (relationships or {}).items():
            self.rules.append(Rule(model, "relationships", c, parent=par))
        for c in positive:
            self.rules.append(Rule(model, "positive", c))
        return self

    def of(self, check: str) -> list[Rule]:
        return [r for r in self.rules if r.check == check]


def staging_suite() -> Suite:
    """The 60 rules guarding the staging models."""
    return (Suite()
            .add("stg_stocks", unique=["symbol"],
                 not_null=["symbol", "company_name", "sector", "exchange"],
                 accepted={"sector": SECTORS, "exchange": EXCHANGES})
            .add("stg_accounts", unique=["account_id"],
                 not_null=["account_id", "user_name", "account_type", "balance"],
                 accepted={"account_type": ACCOUNT_TYPES}, positive=["balance"])
            .add("stg_orders", unique=["order_id"],
                 not_null=["order_id", "account_id", "symbol", "order_type", "status",
                           "quantity", "price"],
                 accepted={"order_type": SIDES, "status": ORDER_STATUSES},
                 relationships={"account_id": ("stg_accounts", "account_id"),
                                "symbol": ("stg_stocks", "symbol")},
                 positive=["quantity", "price", "order_amount"])
            .add("stg_trades", unique=["trade_id"],
                 not_null=["trade_id", "order_id", "account_id", "symbol", "trade_type",
                           "quantity", "price", "total_amount"],
                 accepted={"trade_type": SIDES},
                 relationships={"order_id": ("stg_orders", "order_id"),
                                "account_id": ("stg_accounts", "account_id"),
                                "symbol": ("stg_stocks", "symbol")},
                 positive=["quantity", "price", "total_amount"])
            .add("stg_daily_prices", unique=["price_id"],
                 not_null=["price_id", "symbol", "price_date", "open_price", "high_price",
                           "low_price", "close_price", "volume"],
                 relationships={"symbol": ("stg_stocks", "symbol")},
                 positive=["open_price", "high_price", "low_price", "close_price", "volume"]))


def core_suite() -> Suite:
    """The 39 rules on the dimensions and facts."""
    return (Suite()
            .add("dim_stocks", unique=["symbol"],
                 not_null=["symbol", "company_name", "sector", "exchange"])
            .add("dim_accounts", unique=["account_id"],
                 not_null=["account_id", "account_type", "balance"],
                 accepted={"account_type": ACCOUNT_TYPES}, positive=["balance"])
            .add("fct_orders", unique=["order_id"],
                 not_null=["order_id", "account_id", "symbol", "quantity", "price"],
                 relationships={"account_id": ("dim_accounts", "account_id"),
                                "symbol": ("dim_stocks", "symbol")},
                 positive=["quantity", "price"])
            .add("fct_trades", unique=["trade_id"],
                 not_null=["trade_id", "account_id", "symbol", "total_amount"],
                 relationships={"account_id": ("dim_accounts", "account_id"),
                                "symbol": ("dim_stocks", "symbol")},
                 positive=["total_amount"])
            .add("fct_daily_prices", unique=["price_id"],
                 not_null=["price_id", "symbol", "price_date"],
                 relationships={"symbol": ("dim_stocks", "symbol")},
                 positive=["open_price", "high_price", "low_price", "close_price", "volume"]))


def mart_suite() -> Suite:
    """The 20 rules on the marts."""
    return (Suite()
            .add("mart_account_summary", unique=["account_id"],
                 not_null=["account_id", "account_type", "balance", "total_trades"],
                 accepted={"account_type": ACCOUNT_TYPES}, positive=["balance"])
            .add("mart_daily_trading",
                 not_null=["trade_date", "symbol", "total_trades", "total_amount"])
            .add("mart_stock_performance", unique=["symbol"],
                 not_null=["symbol", "company_name", "sector"])
            .add("mart_sector_performance", unique=["sector"],
                 not_null=["sector", "stock_count", "total_volume"],
                 positive=["stock_count"]))


def broken_rules(rules: list[Rule], is_orphan: Callable[[str], Column]) -> Column:
    """The sorted codes CHECK:COLUMN of the rules one row breaks, for a model's rules.

    ``is_orphan`` gives the condition that a foreign key column has no parent. Unique
    rules concern several rows and are left out.
    """
    codes = []
    for r in rules:
        c = F.col(r.column)
        broken = {"not_null": c.isNull(), "positive": c <= 0,
                  "accepted_values": c.isNotNull() & ~c.isin(list(r.values)),
                  "relationships": is_orphan(r.column) if r.check == "relationships" else None}
        if r.check in broken:
            codes.append(F.when(broken[r.check], F.lit(f"{r.check}:{r.column}")))
    return present_codes(*codes)


# ---------------------------------------------------------------- batched detail

# Parent keys that one task of a relationship check compares with their children.
KEYS_PER_TASK = 500_000

_COUNT_SCHEMA = "model string, check_name string, column_name string, failures bigint"
_VALUE_SCHEMA = "model string, column_name string, value string, occurrences bigint"


def _union(frames: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, frames)


def row_rule_counts(models: dict[str, DataFrame], suite: Suite,
                    checks=("not_null", "positive")) -> DataFrame:
    """Failing-row counts of the not-null and positive rules: one aggregation per model."""
    spark = next(iter(models.values())).sparkSession
    frames = []
    for model in dict.fromkeys(r.model for r in suite.rules):
        rules = [r for r in suite.rules if r.model == model and r.check in checks]
        if not rules:
            continue
        cells = []
        for r in rules:
            c = F.col(r.column)
            bad: Column = c.isNull() if r.check == "not_null" else (c <= 0)
            cells.append(F.struct(F.lit(r.check).alias("check_name"),
                                  F.lit(r.column).alias("column_name"),
                                  F.count_if(bad).cast("bigint").alias("failures")))
        frames.append(models[model].agg(F.array(*cells).alias("cells"))
                      .select(F.lit(model).alias("model"), F.inline("cells")))
    return _union(frames, spark, _COUNT_SCHEMA)


def unique_violations(models: dict[str, DataFrame], suite: Suite) -> DataFrame:
    """One row per repeated non-NULL key value: (model, column_name, value, occurrences)."""
    spark = next(iter(models.values())).sparkSession
    frames = [check_unique(models[r.model], r.column)
              .select(F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"),
                      F.col(r.column).cast("string").alias("value"),
                      F.col("occurrences").cast("bigint"))
              for r in suite.of("unique")]
    return _union(frames, spark, _VALUE_SCHEMA)


def accepted_value_violations(models: dict[str, DataFrame], suite: Suite) -> DataFrame:
    """One row per distinct non-NULL value outside its list, with its row count."""
    spark = next(iter(models.values())).sparkSession
    frames = []
    for model in dict.fromkeys(r.model for r in suite.of("accepted_values")):
        rules = [r for r in suite.of("accepted_values") if r.model == model]
        pairs = [F.when(F.col(r.column).isNotNull() & ~F.col(r.column).isin(list(r.values)),
                        F.struct(F.lit(r.column).alias("column_name"),
                                 F.col(r.column).cast("string").alias("value")))
                 for r in rules]
        frames.append(models[model].select(F.explode(F.array(*pairs)).alias("p"))
                      .filter(F.col("p").isNotNull())
                      .groupBy("p.column_name", "p.value")
                      .agg(F.count(F.lit(1)).alias("occurrences"))
                      .select(F.lit(model).alias("model"), "column_name", "value",
                              "occurrences"))
    return _union(frames, spark, _VALUE_SCHEMA)


def relationship_violations(models: dict[str, DataFrame], suite: Suite) -> DataFrame:
    """Child values with no equal parent value, with their child-row counts.

    Child values are counted per value before the join, so a key that holds a
    large share of the child rows reaches the join as a single row. Where a parent has
    very many keys (orders), children and keys are dealt by value over as many tasks as
    the keys call for: counting first would combine few rows, and the usual number of
    tasks would each hold more as the tables grow.
    """
    spark = next(iter(models.values())).sparkSession
    rules = suite.of("relationships")
    if not rules:
        return spark.createDataFrame([], _VALUE_SCHEMA)
    orphans = []
    for parent, field_ in dict.fromkeys(r.parent for r in rules):
        keys = models[parent].select(F.col(field_).cast("string").alias("value"))
        refs = reduce(DataFrame.unionByName, [
            models[r.model].select(F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"),
                                   F.col(r.column).cast("string").alias("value"))
            for r in rules if r.parent == (parent, field_)]).filter(F.col("value").isNotNull())
        tasks = keys.count() // KEYS_PER_TASK
        if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
            keys, refs = keys.repartition(tasks, "value"), refs.repartition(tasks, "value")
        orphans.append(refs.groupBy("model", "column_name", "value")
                       .agg(F.count(F.lit(1)).alias("occurrences"))
                       .join(keys, "value", "left_anti"))
    return (reduce(DataFrame.unionByName, orphans)
            .select("model", "column_name", "value", F.col("occurrences").cast("bigint")))


def _places(suite: Suite) -> list[tuple[int, int]]:
    """Where the findings of each rule are counted: a group of values, and a place in it.

    Place 0 holds the values of a unique column or of a parent's key, later places those of
    the foreign keys that refer to it. Each other rule has a group of its own without a place 0.
    """
    groups: dict = {}
    used: dict = {}
    places = []
    for i, r in enumerate(suite.rules):
        key = {"unique": (r.model, r.column), "relationships": r.parent}.get(r.check, i)
        group = groups.setdefault(key, len(groups))
        used[group] = used.get(group, 0) + (r.check != "unique")
        places.append((group, 0 if r.check == "unique" else used[group]))
    return places


def suite_findings(models: dict[str, DataFrame], suite: Suite) -> DataFrame:
    """``rule_no, failures`` of the rules that fail, from one scan per model and one aggregation.

    Each row emits its keys and foreign keys as ``(group, place, value)``, and entries for the
    other rules only if it breaks one. Counted per value, the places of a group tell which key
    is repeated and which foreign key has no parent, so no rows are joined or sorted.
    """
    spark = next(iter(models.values())).sparkSession
    places = _places(suite)
    owners = {r.parent: place[0] for r, place in zip(suite.rules, places) if r.check == "relationships"}
    owners |= {(r.model, r.column): place[0] for r, place in zip(suite.rules, places) if r.check == "unique"}

    def entry(condition: Column, group: int, place: int, value: Column) -> Column:
        return F.when(condition, F.struct(F.lit(group).alias("group"), F.lit(place).alias("place"),
                                          value.cast("string").alias("value")))

    frames = []
    for model in dict.fromkeys([r.model for r in suite.rules] + [m for m, _ in owners]):
        keys = [entry(F.col(c).isNotNull(), group, 0, F.col(c))
                for (m, c), group in owners.items() if m == model]
        broken, others = [], []
        for r, (group, place) in zip(suite.rules, places):
            c = F.col(r.column)
            if r.model != model or r.check == "unique":
                continue
            if r.check == "relationships":
                keys.append(entry(c.isNotNull(), group, place, c))
                continue
            broken.append({"not_null": c.isNull(), "positive": c <= 0,
                           "accepted_values": c.isNotNull() & ~c.isin(list(r.values))}[r.check])
            others.append(entry(broken[-1], group, place,
                                c if r.check == "accepted_values" else F.lit(None)))
        rows, found = models[model], F.array(*keys, *others)
        if others:
            fails = reduce(lambda a, b: a | b, broken)
            if keys:
                found = F.when(fails, found).otherwise(F.array(*keys))
            else:
                rows = rows.filter(fails)
        # explode, then drop the NULL entries: both stay in generated code,
        # where a lambda over the array would be interpreted per row.
        frames.append(rows.select(F.explode(found).alias("f"))
                      .filter(F.col("f").isNotNull()).select("f.*"))
    counts = [F.count_if(F.col("place") == i).alias(f"_{i}")
              for i in range(1 + max(place for _, place in places))]
    suspect = (reduce(DataFrame.unionByName, frames).groupBy("group", "value").agg(*counts)
               .filter("_0 != 1"))
    rules = spark.createDataFrame(
        [(i, r.check, *place) for i, (r, place) in enumerate(zip(suite.rules, places))],
        "rule_no int, check_name string, group int, place int")
    own = F.get(F.array(*[f"_{i}" for i in range(len(counts))]), F.col("place"))
    failures = (F.when(F.col("check_name") == "unique", (own > 1).cast("bigint"))
                .when(F.col("_0") > 0, 0)
                .when(F.col("check_name") == "accepted_values", 1).otherwise(own))
    return (suspect.join(F.broadcast(rules), "group")
            .groupBy("rule_no").agg(F.sum(failures).alias("failures")))


def run_suite(models: dict[str, DataFrame], suite: Suite, keep_order: bool = False) -> DataFrame:
    """``model, check_name, column_name, failures, status`` for every rule of a suite.

    failures: failing rows for not_null and positive, distinct repeated values
    for unique, distinct failing values for accepted_values, failing child
    rows for relationships. status is 'pass' at zero failures, else 'fail'.
    With ``keep_order`` the rule's position in the suite is kept as ``rule_no``.
    """
    spark = next(iter(models.values())).sparkSession
    declared = spark.createDataFrame(
        [(i, r.model, r.check, r.column) for i, r in enumerate(suite.rules)],
        "rule_no int, model string, check_name string, column_name string")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return (declared.join(suite_findings(models, suite), "rule_no", "left")
            .select("rule_no", "model", "check_name", "column_name",
                    failures.alias("failures"),
                    F.when(failures == 0, "pass").otherwise("fail").alias("status"))
            .orderBy("rule_no").drop(*([] if keep_order else ["rule_no"])))
