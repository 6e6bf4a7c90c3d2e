"""Incremental runs: one new delivery, id stability, same-day versioning and
the room versions a single refresh opens or closes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.operators.deliveries import apply_deliveries
from lodgeflow.operators.merge import scd2_apply
from lodgeflow.plans import warehouse as wh
from lodgeflow.plans.operational import (
    candidates,
    load_operational,
    select_deliveries,
    table_specs,
)

C = F.col


def previous_delivery(feeds: dict[str, DataFrame], delivery: dt.date) -> dt.date | None:
    """The latest delivery date before ``delivery`` across the feeds (one value)."""
    latest = None
    for df in feeds.values():
        value = df.filter(C("feed_date") < F.lit(delivery)).agg(F.max("feed_date")).first()[0]
        if value is not None and (latest is None or value > latest):
            latest = value
    return latest


def apply_single_delivery(feeds: dict[str, DataFrame], delivery: dt.date,
                          location: str) -> DataFrame:
    """Load every delivery before ``delivery``, then apply that one alone.

    Returns, per table, the codes it inserted, the existing codes it changed
    and those it touched without changing anything.  Both states are written
    under ``location``.
    """
    before = load_operational(select_deliveries(feeds, through=delivery - dt.timedelta(days=1)),
                              f"{location}/before")
    only = {n: df.filter(C("feed_date") == F.lit(delivery)) for n, df in feeds.items()}
    after = load_operational(only, f"{location}/after", previous=before.tables)
    parts = []
    for name in schemas.OPERATIONAL_ORDER:
        changes = after.outcomes[name].changes
        parts.append(changes.agg(
            F.count_if(C("change") == "inserted").alias("inserted_rows"),
            F.count_if(C("change") == "updated").alias("updated_rows"),
            F.count_if(C("change") == "unchanged").alias("unchanged_rows"))
            .select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def id_stability(student_feed: DataFrame, cutoff: dt.date, location: str) -> DataFrame:
    """Student ids after a first run up to ``cutoff`` and after continuing past it.

    (student_code, first_id, final_id): first_id is NULL for codes loaded only
    in the second run.
    """
    spec = table_specs()["students"]
    feeds = {"student_feed": student_feed}
    first = apply_deliveries(spec, candidates("students", select_deliveries(feeds, through=cutoff)),
                             {}, None, f"{location}/first")
    later = candidates("students", select_deliveries(feeds, after=cutoff))
    final = apply_deliveries(spec, later, {}, first.table, f"{location}/final")
    return (final.table.select("student_code", C("student_id").alias("final_id"))
            .join(first.table.select("student_code", C("student_id").alias("first_id")),
                  "student_code", "left")
            .select("student_code", "first_id", "final_id"))


def same_day_versions(room_history: DataFrame, dorm_history: DataFrame,
                      cutoffs: list[dt.date], as_of: dt.date, location: str) -> DataFrame:
    """Apply room versioning once per cutoff, every time with the same run date."""
    spark = room_history.sparkSession
    dim = wh.empty_table(spark, "dim_room")
    for i, cutoff in enumerate(cutoffs):
        source = wh.room_versions_source(wh.rooms_as_of(room_history, cutoff),
                                         wh.dormitories_as_of(dorm_history, cutoff))
        dim = scd2_apply(dim, source, "room_code", wh.ROOM_TRACKED, as_of, "room_key",
                         f"{location}/step{i}/_keys")
        dim.write.parquet(f"{location}/step{i}/dim_room")
        dim = spark.read.schema(dim.schema).parquet(f"{location}/step{i}/dim_room")
    return dim


def refresh_after_delivery(feeds: dict[str, DataFrame], delivery: dt.date, location: str) -> DataFrame:
    """Load one delivery, refresh the warehouse, and list the room versions that changed.

    The previous warehouse has the room versions of a refresh after every earlier
    delivery.  It is an input of the new one, so keys and history carry over, and it
    stays readable.  Both are written under ``location``.
    """
    earlier = previous_delivery(feeds, delivery)
    before = load_operational(select_deliveries(feeds, through=delivery - dt.timedelta(days=1)), f"{location}/before")
    previous = None
    if earlier is not None:
        previous = dict(wh.refresh_warehouse(before.tables, earlier, f"{location}/warehouse-before").tables)
        versions = wh.replay_room_versions(before.outcomes["rooms"].history, before.outcomes["dormitories"].history,
                                           f"{location}/_replay", through=earlier)
        versions.write.parquet(f"{location}/room-versions")
        previous["dim_room"] = versions.sparkSession.read.schema(versions.schema).parquet(f"{location}/room-versions")
    only = {n: df.filter(C("feed_date") == F.lit(delivery)) for n, df in feeds.items()}
    loaded = load_operational(only, f"{location}/after", previous=before.tables)
    after = wh.refresh_warehouse(loaded.tables, delivery, f"{location}/warehouse", previous)["dim_room"]
    opened = after.filter(C("is_current") & (C("effective_start_date") == F.lit(delivery)))
    changes = opened.select("room_code", "effective_start_date", F.lit("opened").alias("change"))
    if previous is None:
        return changes
    was_current = previous["dim_room"].filter(C("is_current")).select("room_key")
    closed = after.filter(~C("is_current")).join(was_current, "room_key", "left_semi")
    return changes.unionByName(closed.select("room_code", "effective_start_date", F.lit("closed").alias("change")))
