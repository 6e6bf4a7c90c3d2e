"""Apply monthly deliveries to a keyed table, set-based.

A delivery is a batch of feed rows sharing one ``feed_date``.  Loading a table
means applying its deliveries in date order, each as an upsert batch:

1. rows whose parent code does not resolve against the parent table as loaded
   up to and including that delivery are dropped silently;
2. rows breaking a rule are quarantined;
3. identical output rows count once, and a code left with two different rows
   in one delivery is quarantined (all of its rows);
4. each kept row replaces its code's whole row, NULLs included: the latest
   delivery wins.

Nothing is ever deleted while loading, so a parent code is loaded "by delivery
d" exactly when its first kept delivery is on or before d.  That turns the
sequential replay into joins and aggregations over all deliveries at once:
each table is one pass, whatever the number of deliveries, and the result
equals applying them one by one.  New codes receive ids in (first delivery,
code) order, so loading everything at once or delivery by delivery gives the
same ids.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import null_safe_differs
from lodgeflow.operators.keys import assign_surrogate_keys

# Codes already present in a previous state count as loaded before any delivery.
ALWAYS_LOADED = dt.date(1900, 1, 1)
# Rejected rows of one code (often a null one) are spread over this many groups.
REJECTED_GROUPS = 1000


@dataclass(frozen=True)
class Parent:
    """A reference from a candidate column to the business code of a parent table."""

    column: str
    table: str
    feed_column: str


@dataclass(frozen=True)
class Rule:
    """A named row rule; a NULL outcome passes, as in a SQL CHECK."""

    name: str
    holds: Column


@dataclass(frozen=True)
class TableLoad:
    """How one table is loaded: business key, id, columns, parents and rules."""

    table: str
    code: str
    id_column: str
    columns: list[str]
    parents: list[Parent] = field(default_factory=list)
    rules: list[Rule] = field(default_factory=list)
    keep_history: bool = False   # also offer every kept (code, delivery) row
    few_codes: bool = False      # many rows share each code: combine equal ones before they meet


@dataclass
class LoadOutcome:
    """Result of applying a set of deliveries to one table, as written tables."""

    table: DataFrame        # id and columns
    fresh: DataFrame        # code and _loaded_on of codes new to the table
    quarantine: DataFrame   # table_name, feed_date, code, reason, rule
    unresolved: DataFrame   # table_name, feed_date, code, missing_column
    changes: DataFrame      # code, change ('inserted' | 'updated' | 'unchanged')
    code: str
    known: DataFrame | None = None     # code of every row that the table had before
    history: DataFrame | None = None   # feed_date and columns of every kept batch row
    batches: DataFrame | None = None   # feed_date, columns, _times, _conflict and _last of every distinct valid row

    def loaded(self) -> DataFrame:
        """(code, loaded_on): from which delivery on each code resolves for children."""
        fresh = self.fresh.select(F.col(self.code).alias("code"),
                                  F.col("_loaded_on").alias("loaded_on"))
        if self.known is None:
            return fresh
        return self.known.select(F.col(self.code).alias("code"), F.lit(ALWAYS_LOADED).alias("loaded_on")).unionByName(fresh)


def not_null(*columns: str) -> list[Rule]:
    return [Rule(f"not_null:{c}", F.col(c).isNotNull()) for c in columns]


def max_length(limits: dict[str, int]) -> list[Rule]:
    return [Rule(f"length:{c}", F.length(F.col(c)) <= n) for c, n in limits.items()]


def one_of(column: str, values: tuple[str, ...]) -> Rule:
    return Rule(f"values:{column}", F.col(column).isin(*values))


def apply_deliveries(spec: TableLoad, candidates: DataFrame,
                     parents: dict[str, DataFrame],
                     previous: DataFrame | None, location: str, last_id: int | None = None) -> LoadOutcome:
    """Apply every delivery in ``candidates`` (with ``feed_date``) to ``previous``.

    ``parents`` maps each parent table name to its (code, loaded_on) frame.
    ``previous`` is the table before these deliveries (id and columns), or
    None for an empty table.  The new table is written below ``location`` with
    its side outputs under ``location/_*``; ``location`` must be new.
    ``previous`` may be the part of a table that holds all codes of these
    deliveries; ``last_id`` is then the highest id in the whole table.
    """
    code = F.col(spec.code)
    rows = candidates.select("feed_date", *spec.columns)

    # 1. Resolve parents as of each row's delivery.
    checks = []
    for i, parent in enumerate(spec.parents):
        loaded = parents[parent.table].select(
            F.col("code").alias(f"_pcode{i}"), F.col("loaded_on").alias(f"_ploaded{i}"))
        rows = rows.join(loaded, rows[parent.column] == loaded[f"_pcode{i}"], "left")
        ok = F.col(f"_ploaded{i}").isNotNull() & (F.col(f"_ploaded{i}") <= F.col("feed_date"))
        checks.append(F.when(~ok, F.lit(parent.feed_column)))
    missing = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    rows = rows.withColumn("_missing", missing)
    if spec.rules:
        broken = F.coalesce(*[F.when(~F.coalesce(r.holds, F.lit(True)), F.lit(r.name))
                              for r in spec.rules])
    else:
        broken = F.lit(None).cast("string")
    rows = rows.withColumn("_rule", F.when(F.col("_missing").isNull(), broken))
    good = F.col("_missing").isNull() & F.col("_rule").isNull()

    # 2. Rows without a parent, and rule breakers with the first broken rule, take no part in what follows.
    # 3. Identical rows count once; two different rows of a code in one delivery are a conflict.
    # 4. Latest kept delivery wins; the first kept delivery makes the code visible.
    #    All of this looks at one code at a time, so the rows move once.
    group = F.when(good, 0).otherwise(F.pmod(F.hash("feed_date", *spec.columns), F.lit(REJECTED_GROUPS)) + 1)
    rows = rows.select("feed_date", *spec.columns, "_missing", "_rule", group.alias("_group"))
    if not spec.few_codes:
        rows = rows.repartition(spec.code, "_group")
    counted = rows.groupBy("feed_date", *spec.columns, "_missing", "_rule", "_group").agg(F.count(F.lit(1)).alias("_times"))
    in_batch, by_code = Window.partitionBy(spec.code, "_group", "feed_date"), Window.partitionBy(spec.code, "_group")
    kept_on = F.when(good & ~F.col("_conflict"), F.col("feed_date"))
    judged = write_read(
        counted.withColumn("_conflict", good & (F.count(F.lit(1)).over(in_batch) > 1))
        .withColumns({"_first": F.min(kept_on).over(by_code), "_latest": F.max(kept_on).over(by_code)})
        .withColumn("_last", F.coalesce(kept_on == F.col("_latest"), F.lit(False))).drop("_latest", "_group"),
        f"{location}/_batches")
    batches = judged.filter(good).drop("_missing", "_rule")
    latest = batches.filter("_last").select(spec.code, F.struct(*spec.columns).alias("_row"), "_first")
    history = batches.filter("not _conflict").select("feed_date", *spec.columns) if spec.keep_history else None

    # Quarantined and unresolved rows are one side output.
    reason = F.when(F.col("_missing").isNotNull(), "unresolved").when(F.col("_conflict"), "conflict").otherwise("rule")
    rejected = write_read(judged.filter(~good | F.col("_conflict")).select(
        F.lit(spec.table).alias("table_name"), "feed_date", code.alias("code"), reason.alias("reason"),
        F.when(F.col("_conflict"), "conflict").otherwise(F.col("_rule")).alias("rule"), F.col("_missing").alias("missing_column"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times")))).drop("col"), f"{location}/_rejected")
    table, fresh, changes = _merge(spec, latest, previous, location, last_id)
    return LoadOutcome(
        table=table, fresh=fresh,
        quarantine=rejected.filter(F.col("reason") != "unresolved").drop("missing_column"),
        unresolved=rejected.filter(F.col("reason") == "unresolved").select(
            "table_name", "feed_date", "code", "missing_column"),
        changes=changes, code=spec.code, known=None if previous is None else previous.select(spec.code),
        history=history, batches=batches)


def write_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return a frame reading it back."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _merge(spec: TableLoad, latest: DataFrame, previous: DataFrame | None, location: str, last_id: int | None):
    """Upsert the latest rows into the previous table and give new codes ids."""
    spark = latest.sparkSession
    values = [F.col("_row")[c].alias(c) for c in spec.columns]
    columns = [spec.id_column, *spec.columns]
    if previous is None:
        fresh = latest.select(*values, F.col("_first").alias("_loaded_on"))
        numbered = assign_surrogate_keys(fresh, spec.id_column, ["_loaded_on", spec.code],
                                         0, f"{location}/_fresh")
        # All rows are new, so the numbered ones are the table already.
        table = numbered.select(*columns)
        fresh = numbered.select(spec.code, "_loaded_on")
        changes = fresh.select(F.col(spec.code).alias("code"), F.lit("inserted").alias("change"))
        return table, fresh, changes

    old = previous.select(spec.id_column, spec.code, F.struct(*spec.columns).alias("_old"))
    # Rows that no delivery touches are only copied.  A small batch can be sent to them, so that they need no shuffle.
    carried = F.col("_first").isNotNull()
    chosen = F.when(carried, F.col("_row")).otherwise(F.col("_old"))
    existing = old.join(latest, spec.code, "left").select(spec.id_column, *[chosen[c].alias(c) for c in spec.columns])
    start = last_id
    if start is None:
        start = previous.agg(F.coalesce(F.max(spec.id_column), F.lit(0)).cast("long")).first()[0]
    fresh = latest.join(previous.select(spec.code), spec.code, "left_anti").select(
        *values, F.col("_first").alias("_loaded_on"))
    numbered = assign_surrogate_keys(fresh, spec.id_column, ["_loaded_on", spec.code],
                                     start, f"{location}/_fresh")
    table = write_read(existing.unionByName(numbered.select(*columns)), f"{location}/table")
    fresh = numbered.select(spec.code, "_loaded_on")

    changed = null_safe_differs(
        [F.col("_old")[c] for c in spec.columns], [F.col("_row")[c] for c in spec.columns])
    changes = old.join(latest, spec.code).select(
        F.col(spec.code).alias("code"), F.when(changed, F.lit("updated")).otherwise(F.lit("unchanged")).alias("change"))
    changes = changes.unionByName(fresh.select(F.col(spec.code).alias("code"), F.lit("inserted").alias("change")))
    return table, fresh, changes
