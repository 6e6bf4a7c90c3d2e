"""The monthly occupancy fact, kept current by writing only what each delivery changes.

The fact is stored as a log with one folder per delivery.  It holds the room-months that
the delivery added, changed or removed; all others stay as they are.  The fact of any day
is the last entry of each room-month up to then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.functions import month_start
from lodgeflow.plans import warehouse as wh
from lodgeflow.sources.store import write_by

C = F.col

MEASURES = [c for c, _ in schemas.WAREHOUSE_COLUMNS["fact_occupancy"] if c not in ("date_key", "room_code")]


def _spans(history: DataFrame, code: str) -> DataFrame:
    """Each loaded row with the deliveries from which (day) and until which (until) it held."""
    return history.withColumnRenamed("feed_date", "day").withColumn(
        "until", F.lead("day").over(Window.partitionBy(code).orderBy("day")))


def _steps(spans: DataFrame, keys: list[str], sums: dict[str, str]) -> DataFrame:
    """What is added to the ``sums`` of each key when rows begin to hold, and taken off when they end."""
    ends = F.inline(F.array(*[F.struct(C(day).alias("day"), *[(C(value) * sign).alias(name) for name, value in sums.items()])
                              for day, sign in (("day", 1), ("until", -1))]))
    return spans.select(*keys, ends).filter(C("day").isNotNull()).groupBy(*keys, "day").agg(*[F.sum(s).alias(s) for s in sums])


def _month_switches(stays: DataFrame) -> list:
    """When a month gains its first stay or loses its last: (month, day, active), bounded by the calendar."""
    by_month = Window.partitionBy("month").orderBy("day")
    counted = _steps(stays.withColumn("one", F.lit(1)), ["month"], {"stays": "one"})
    active = counted.select("month", "day", (F.sum("stays").over(by_month) > 0).alias("active"))
    turns = active.withColumn("_before", F.lag("active", 1, False).over(by_month)).filter(C("active") != C("_before"))
    return turns.orderBy("month", "day").collect()


def _events(history: dict[str, DataFrame]) -> DataFrame:
    """All that can change a room-month: payments of stays, the room's own data, and the month's first or last stay."""
    stays = _spans(history["room_assignments"].select("feed_date", "assignment_code", "room_code", month_start(C("assigned_from")).alias("month")),
                   "assignment_code").filter(C("month").isNotNull())
    payments = _spans(history["payments"].select("feed_date", "payment_code", "assignment_code", "amount_paid"), "payment_code")
    # A payment counts for the stay's room and month while both rows hold.
    paid = (stays.withColumnsRenamed({"day": "_from", "until": "_to"}).join(payments, "assignment_code")
            .select("month", "room_code", F.greatest("_from", "day").alias("day"), F.least("_to", "until").alias("until"),
                    F.lit(1).alias("bed"), F.coalesce("amount_paid", F.lit(0)).alias("paid"))
            .filter(C("until").isNull() | (C("day") < C("until"))))
    move_ins = _steps(paid, ["month", "room_code"], {"occupied_beds": "bed", "monthly_revenue": "paid"})

    switches = _month_switches(stays)
    months = F.array(*[F.lit(m) for m in sorted({s.month for s in switches})]).cast("array<date>")
    turns = F.array(*[F.struct(F.lit(s.month).alias("month"), F.lit(s.day).alias("day"), F.lit(s.active).alias("active")) for s in switches]) \
        .cast("array<struct<month:date,day:date,active:boolean>>")
    by_room = Window.partitionBy("room_code").orderBy("feed_date")
    room = F.struct("dorm_code", "capacity")
    rooms = history["rooms"].select("feed_date", "room_code", room.alias("room"), F.lag(room).over(by_room).alias("_before")) \
        .filter(~C("room").eqNullSafe(C("_before")))
    grid = rooms.select("room_code", C("feed_date").alias("day"), "room", F.explode(months).alias("month"))
    opened = rooms.select("room_code").distinct().select("room_code", F.inline(turns))
    return move_ins.unionByName(grid, allowMissingColumns=True).unionByName(opened, allowMissingColumns=True)


def occupancy_changes(history: dict[str, DataFrame], after: dt.date | None = None) -> DataFrame:
    """The room-months that each delivery (later than ``after``) added, changed or removed.

    ``history`` has every row that deliveries loaded into rooms, room_assignments and
    payments.  All deliveries are replayed at once: running sums over a room-month's events
    give its state after each of them.  With ``after``, only room-months with a later event
    are computed.  A state whose rate does not fit the fact is marked ``quarantined``.
    """
    events = _events(history)
    if after is not None:
        touched = events.filter(C("day") > F.lit(after)).select("month", "room_code").distinct()
        events = events.join(touched, ["month", "room_code"], "left_semi")
    # One exchange serves both the sums per day and the running state.
    daily = events.repartition("month", "room_code").groupBy("month", "room_code", "day").agg(
        F.sum("occupied_beds").alias("beds"), F.sum("monthly_revenue").alias("revenue"), F.max("room").alias("room"), F.max("active").alias("active"))
    in_order = Window.partitionBy("month", "room_code").orderBy("day")
    states = daily.select(
        "month", "room_code", "day", F.coalesce(F.sum("beds").over(in_order), F.lit(0)).alias("occupied_beds"),
        F.coalesce(F.sum("revenue").over(in_order), F.lit(0)).alias("monthly_revenue"),
        F.last("room", ignorenulls=True).over(in_order).alias("room"), F.last("active", ignorenulls=True).over(in_order).alias("active"))
    measured = wh.occupancy_measures(states.select("*", "room.dorm_code", "room.capacity"), "day", F.coalesce(C("active") & C("room").isNotNull(), F.lit(False)).alias("exists"))
    fits = C("occupancy_rate").isNull() | (C("occupancy_rate") < wh.RATE_LIMIT)
    by_key = Window.partitionBy("date_key", "room_code").orderBy("day")
    state = F.when(C("exists"), F.struct(*MEASURES))
    compared = measured.withColumns({"stored": C("exists") & fits, "quarantined": C("exists") & ~fits}).select(
        "*", state.alias("_now"), F.lag(state).over(by_key).alias("_before"), F.lag("stored", 1, False).over(by_key).alias("_was_stored"))
    change = F.when(C("stored") & ~C("_was_stored"), "added").when(C("stored"), "changed").when(C("_was_stored"), "removed")
    out = compared.filter(~C("_now").eqNullSafe(C("_before"))).select(
        C("day").alias("feed_date"), "date_key", "room_code", change.alias("change"), "quarantined", *MEASURES)
    return out if after is None else out.filter(C("feed_date") > F.lit(after))


def update_fact(history: dict[str, DataFrame], location: str, log: DataFrame | None = None) -> DataFrame:
    """Write the changes of all deliveries later than those in ``log`` to a new folder; returns the whole log."""
    after = None if log is None else log.agg(F.max("feed_date")).first()[0]
    new = write_by(occupancy_changes(history, after), "feed_date", location)
    return new if log is None else log.unionByName(new)


def fact_as_of(log: DataFrame, day: dt.date) -> DataFrame:
    """The occupancy fact after the deliveries up to ``day``."""
    last = log.filter(C("feed_date") <= F.lit(day)).groupBy("date_key", "room_code").agg(
        F.max_by(F.struct("change", *MEASURES), "feed_date").alias("_row"))
    rows = last.filter(C("_row.change").isin("added", "changed")).select("date_key", "room_code", *[C("_row")[c].alias(c) for c in MEASURES])
    return rows.select(*[C(name).cast(kind).alias(name) for name, kind in schemas.WAREHOUSE_COLUMNS["fact_occupancy"]])


def changes_by_month(log: DataFrame) -> DataFrame:
    """How many rows of the fact each delivery added, changed and removed in each month."""
    return log.filter(C("change").isNotNull()).groupBy("feed_date", "date_key").agg(
        *[F.count_if(C("change") == kind).alias(f"{kind}_rows") for kind in ("added", "changed", "removed")])
