"""What became of every delivered feed row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.deliveries import LoadOutcome
from lodgeflow.plans.operational import OperationalLoad, assignment_rows

C = F.col


def _fates(outcome: LoadOutcome, table: str) -> list[DataFrame]:
    """Rows per delivery and fate, from what the load noted of its rows; kept rows are current in the last delivery that kept their code."""
    rejected = (outcome.quarantine.select("feed_date", F.lit("quarantined").alias("fate"), F.lit(1).alias("rows"))
                .unionByName(outcome.unresolved.select("feed_date", F.lit("unresolved").alias("fate"), F.lit(1).alias("rows"))))
    kept = outcome.batches.filter("not _conflict").select(
        "feed_date", F.when(C("_last"), "current").otherwise("superseded").alias("fate"), C("_times").alias("rows"))
    return [df.groupBy("feed_date", "fate").agg(F.sum("rows").alias("rows")).select(F.lit(table).alias("table_name"), "feed_date", "fate", "rows")
            for df in (rejected, kept)]


def reconcile_load(load: OperationalLoad, feeds: dict[str, DataFrame]) -> DataFrame:
    """Feed rows per target table, delivery and fate, for every row of the five feeds.

    A row that set a table's present values is current, and superseded if a later delivery
    replaced them.  Rows with a missing parent are unresolved, rows that break a rule or
    contradict another are quarantined, and events with an unknown tag are ignored.
    Per table and delivery, fates add up to the delivered rows.
    """
    events = feeds["housing_events"]
    parts = [part for table, outcome in load.outcomes.items() for part in _fates(outcome, table)]
    # The load skips payments of rows without an assignment, since their parent is missing.
    unpaid = assignment_rows(events).filter(C("assignment_code").isNull())
    ignored = events.filter(~F.coalesce(C("row_type").isin("assignment", "maintenance"), F.lit(False)))
    parts += [df.groupBy("feed_date").count().select(F.lit(table).alias("table_name"), "feed_date", F.lit(fate).alias("fate"), C("count").alias("rows"))
              for df, table, fate in [(unpaid, "payments", "unresolved"), (ignored, "none", "ignored")]]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("table_name", "feed_date", "fate").agg(F.sum("rows").alias("rows"))
