"""The warehouse refresh: operational tables into a star schema.

Dimensions are updated incrementally (date and feature are append-only,
dormitory and staff overwrite by code, room is versioned type 2); the two
facts and the bridge are rebuilt in full on every refresh.  Facts bind to the
current room version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.functions import date_key, month_start, null_safe_differs, rounded_ratio, title_case
from lodgeflow.operators.deliveries import write_read
from lodgeflow.operators.keys import assign_surrogate_keys
from lodgeflow.operators.merge import insert_if_absent, scd2_apply, upsert
from lodgeflow.plans.operational import table_specs, with_parents

C = F.col

ROOM_TRACKED = ["dorm_name", "room_type_name", "capacity", "monthly_price", "room_status"]

# Feature lists the refresh assigns to rooms: every room has Wi-Fi and a desk,
# and room R101 also a private bath.  The rooms feed's own lists are not used.
DEFAULT_FEATURES = "WIFI|DESK"
R101_FEATURES = "WIFI|DESK|PRIVATE_BATH"
# Feature codes linked to every current room in the bridge table.
BRIDGE_CODES = ("WIFI", "DESK")

# occupancy_rate is stored as DECIMAL(5,2): a rate of 1000 or more does not fit.
RATE_LIMIT = 1000


def default_feature_list(room_code: Column) -> Column:
    """The pipe-separated feature list the refresh gives a room."""
    return F.when(room_code == F.lit("R101"), F.lit(R101_FEATURES)).otherwise(
        F.lit(DEFAULT_FEATURES))


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], schemas.warehouse_schema(table))


def _conform(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[C(n).cast(t).alias(n) for n, t in schemas.WAREHOUSE_COLUMNS[table]])


# --- dimensions -----------------------------------------------------------

def dim_date_rows(applications: DataFrame, assignments: DataFrame,
                  requests: DataFrame) -> DataFrame:
    """Calendar rows for application dates, assignment starts (and their month
    starts) and request dates; nothing from end, payment or completion dates."""
    dates = (applications.select(C("application_date").alias("full_date"))
             .union(assignments.select(C("assigned_from").alias("full_date")))
             .union(assignments.select(month_start(C("assigned_from")).alias("full_date")))
             .union(requests.select(C("request_date").alias("full_date")))
             .filter(C("full_date").isNotNull())
             .distinct())
    return _conform(dates.select(
        date_key(C("full_date")).alias("date_key"), "full_date",
        F.month("full_date").alias("month_number"),
        F.quarter("full_date").alias("quarter_number"),
        F.year("full_date").alias("year_number")), "dim_date")


def build_dim_date(previous: DataFrame, applications: DataFrame, assignments: DataFrame,
                   requests: DataFrame) -> DataFrame:
    """Append unseen dates; the dimension never shrinks."""
    rows = dim_date_rows(applications, assignments, requests)
    return _conform(insert_if_absent(previous, rows, ["date_key"]), "dim_date")


def build_dim_dormitory(previous: DataFrame, dormitories: DataFrame, location: str) -> DataFrame:
    """Overwrite code, name, city and district by dorm_code; the address is dropped."""
    source = dormitories.select("dorm_code", "dorm_name", "city", "district")
    return _conform(upsert(previous, source, ["dorm_code"], "dormitory_key", location),
                    "dim_dormitory")


def build_dim_staff(previous: DataFrame, staff: DataFrame, location: str) -> DataFrame:
    """Staff with full_name = first name, one space, last name (NULL if either is)."""
    source = staff.select(
        "staff_code", F.concat(C("first_name"), F.lit(" "), C("last_name")).alias("full_name"),
        "position_name")
    return _conform(upsert(previous, source, ["staff_code"], "staff_key", location),
                    "dim_staff")


def room_versions_source(rooms: DataFrame, dormitories: DataFrame) -> DataFrame:
    """Each room's tracked values: its dormitory's name and its own attributes."""
    names = dormitories.select("dorm_code", "dorm_name")
    return rooms.join(names, "dorm_code", "inner").select("room_code", *ROOM_TRACKED)


def build_dim_room(previous: DataFrame, rooms: DataFrame, dormitories: DataFrame,
                   as_of: dt.date, location: str) -> DataFrame:
    """Version rooms on their tracked values as of the run date."""
    source = room_versions_source(rooms, dormitories)
    return _conform(scd2_apply(previous, source, "room_code", ROOM_TRACKED, as_of,
                               "room_key", location), "dim_room")


def feature_tokens(lists: DataFrame, list_column: str = "features") -> DataFrame:
    """Split pipe-separated lists into distinct non-empty tokens (kept untrimmed)."""
    tokens = lists.select(F.explode(F.split(C(list_column), "[|]")).alias("feature_code"))
    return tokens.filter(C("feature_code") != "").distinct()


def feature_name(code: Column) -> Column:
    """Readable name: underscores become spaces, then words are title-cased."""
    return title_case(F.replace(code, F.lit("_"), F.lit(" ")))


def build_dim_feature(previous: DataFrame, rooms: DataFrame, location: str,
                      list_for: Callable[[Column], Column] = default_feature_list) -> DataFrame:
    """Append features named in the lists the refresh assigns to rooms."""
    lists = rooms.select(list_for(C("room_code")).alias("features"))
    rows = feature_tokens(lists).select(
        "feature_code", feature_name(C("feature_code")).alias("feature_name"))
    return _conform(insert_if_absent(previous, rows, ["feature_code"], "feature_key", location),
                    "dim_feature")


# --- facts and bridge -----------------------------------------------------

def monthly_move_ins(assignments: DataFrame, payments: DataFrame) -> DataFrame:
    """Move-in beds and revenue per (month, room_code).

    A move-in counts once per payment of its assignment (none counts zero, two
    count two) in the month it starts; ``assigned_to`` is ignored.  Revenue sums
    those payments, any status.
    """
    starts = assignments.select("assignment_code", "room_code",
                                month_start(C("assigned_from")).alias("month"))
    paid = payments.select("assignment_code", "amount_paid")
    return (starts.join(paid, "assignment_code", "inner")
            .groupBy("month", "room_code")
            .agg(F.count(F.lit(1)).alias("occupied_beds"),
                 F.sum("amount_paid").alias("monthly_revenue")))


def moved_in_room_months(rooms: DataFrame, move_ins: DataFrame) -> DataFrame:
    """The rows of ``occupancy_room_months`` that have move-ins, without building its grid."""
    return (rooms.select("room_code", "dorm_code", "capacity")
            .join(move_ins, "room_code", "inner"))


def occupancy_room_months(rooms: DataFrame, assignments: DataFrame,
                          move_ins: DataFrame) -> DataFrame:
    """Every room in every month some stay starts, with move-in beds and revenue.

    ``rooms`` has room_code, dorm_code and capacity, ``move_ins`` the rows of
    ``monthly_move_ins``.  A room meets all its months with move-ins at once and
    is expanded over the months afterwards, so the grid itself is never shuffled.
    """
    # One date per month in which a stay starts: a calendar-bounded list.
    starts = assignments.select(month_start(C("assigned_from")).alias("month")).distinct().collect()
    months = F.array(*[F.lit(m) for m in sorted(r.month for r in starts if r.month is not None)]).cast("array<date>")
    row = F.struct("month", "occupied_beds", F.coalesce("monthly_revenue", F.lit(0)).cast(schemas.MONEY_SUM).alias("monthly_revenue"))
    by_room = move_ins.filter(C("month").isNotNull()).groupBy("room_code").agg(F.collect_list(row).alias("_moved"))
    moved = F.coalesce("_moved", F.array().cast(by_room.schema["_moved"].dataType))
    empty = F.transform(F.array_except(months, F.transform(moved, lambda m: m["month"])), lambda month: F.struct(
        month.alias("month"), F.lit(0).cast("long").alias("occupied_beds"), F.lit(0).cast(schemas.MONEY_SUM).alias("monthly_revenue")))
    return (rooms.select("room_code", "dorm_code", "capacity").join(by_room, "room_code", "left")
            .select("room_code", "dorm_code", "capacity", F.inline(F.concat(moved, empty)))
            .select("month", "room_code", "dorm_code", "capacity", "occupied_beds", "monthly_revenue"))


def occupancy_measures(room_months: DataFrame, *keep: str) -> DataFrame:
    """Add free beds and the rate (exact, rounded half away from zero); other columns to ``keep`` come last."""
    rate = rounded_ratio(C("occupied_beds") * 100, C("capacity"), 2, schemas.MEAN)
    return room_months.select(
        date_key(C("month")).alias("date_key"), "dorm_code", "room_code",
        C("occupied_beds").cast("int").alias("occupied_beds"),
        C("capacity").alias("room_capacity"),
        F.greatest(C("capacity") - C("occupied_beds"), F.lit(0)).cast("int").alias("available_beds"),
        rate.alias("occupancy_rate"),
        C("monthly_revenue").cast(schemas.MONEY_SUM).alias("monthly_revenue"), *keep)


def current_rooms(dim_room: DataFrame, rooms: DataFrame) -> DataFrame:
    """Loaded rooms bound to their current version: code, dormitory and capacity."""
    current = dim_room.filter(C("is_current")).select("room_code", "capacity")
    return rooms.select("room_code", "dorm_code").join(current, "room_code", "inner")


def build_fact_occupancy(dim_room: DataFrame, rooms: DataFrame, assignments: DataFrame,
                         payments: DataFrame, location: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(fact rows, overflowing rows): rates of 1000 or more do not fit the fact.

    Only room-months with move-ins can overflow, so those rows need no grid.  With a
    ``location`` (a new folder) the move-ins that both results need are written there once.
    """
    move_ins = monthly_move_ins(assignments, payments)
    if location is not None:
        move_ins = write_read(move_ins, location)
    current = current_rooms(dim_room, rooms)
    measured = occupancy_measures(occupancy_room_months(current, assignments, move_ins))
    moved_in = occupancy_measures(moved_in_room_months(current, move_ins))
    fits = C("occupancy_rate").isNull() | (C("occupancy_rate") < RATE_LIMIT)
    return _conform(measured.filter(fits), "fact_occupancy"), moved_in.filter(~fits)


def build_fact_maintenance(dim_room: DataFrame, rooms: DataFrame,
                           requests: DataFrame) -> DataFrame:
    """Daily repair facts per dormitory (the room's), room, staff member and issue."""
    room_dorm = current_rooms(dim_room, rooms).select("room_code", "dorm_code")
    days = F.datediff(C("completed_date"), C("request_date"))
    facts = (requests.join(room_dorm, "room_code", "inner")
             .groupBy("request_date", "dorm_code", "room_code", "staff_code", "issue_type")
             .agg(F.count(F.lit(1)).alias("requests_count"),
                  F.count_if(C("maintenance_status") == "Completed").alias("completed_requests"),
                  F.sum("repair_cost").alias("repair_cost"),
                  rounded_ratio(F.sum(days), F.count(days), 2, schemas.MEAN)
                  .alias("avg_completion_days")))
    return _conform(facts.withColumn("date_key", date_key(C("request_date"))),
                    "fact_maintenance")


def build_bridge(dim_room: DataFrame, dim_feature: DataFrame,
                 codes: tuple[str, ...] = BRIDGE_CODES) -> DataFrame:
    """Link every current room version to each dimension feature in ``codes``.

    Each room expands over the (parameter-bounded) code list, then an equi-join
    keeps codes present in the feature dimension.
    """
    wanted = dim_feature.filter(C("feature_code").isin(*codes)).select("feature_code")
    rooms = dim_room.filter(C("is_current")).select(
        "room_code", F.explode(F.array(*[F.lit(c) for c in dict.fromkeys(codes)]))
        .alias("feature_code"))
    return _conform(rooms.join(wanted, "feature_code", "inner"), "bridge_room_feature")


# --- the refresh ----------------------------------------------------------

@dataclass
class Warehouse:
    """The warehouse tables, plus occupancy rows that did not fit (None without that fact)."""

    tables: dict[str, DataFrame]
    overflow: DataFrame | None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


# Unique codes of the tables that a refresh reads, and the codes that refer to them.
REQUIRED_KEYS = {"dormitories": "dorm_code", "rooms": "room_code", "staff": "staff_code", "applications": "application_code",
                 "room_assignments": "assignment_code", "payments": "payment_code", "maintenance_requests": "maintenance_code"}
REQUIRED_REFERENCES = [("rooms", "dorm_code", "dormitories"), ("staff", "dorm_code", "dormitories"),
                       ("room_assignments", "room_code", "rooms"), ("room_assignments", "staff_code", "staff"),
                       ("payments", "assignment_code", "room_assignments"), ("maintenance_requests", "room_code", "rooms"),
                       ("maintenance_requests", "staff_code", "staff")]


# What each warehouse table is built from: operational tables, and dimensions of the same refresh.
SOURCES = {"dim_date": ["applications", "room_assignments", "maintenance_requests"], "dim_dormitory": ["dormitories"],
           "dim_staff": ["staff"], "dim_room": ["rooms", "dormitories"], "dim_feature": ["rooms"],
           "fact_occupancy": ["dim_room", "rooms", "room_assignments", "payments"],
           "fact_maintenance": ["dim_room", "rooms", "maintenance_requests"], "bridge_room_feature": ["dim_room", "dim_feature"]}


def with_sources(*names: str) -> tuple[set[str], set[str]]:
    """The named warehouse tables with the dimensions they need, and the operational tables that all these need."""
    tables = set(names).union(*(SOURCES[name] for name in names)) & SOURCES.keys()
    return tables, with_parents(*(source for name in tables for source in SOURCES[name] if source not in SOURCES))


class InvalidInput(ValueError):
    """Tables that would give a wrong warehouse."""


def check_refresh_input(operational: dict[str, DataFrame], dim_room: DataFrame, needed: set[str]) -> None:
    """Raise ``InvalidInput`` unless keys, references and row rules of the ``needed`` tables hold.

    ``dim_room`` is the previous room dimension: a room may have one current
    version there.  References are counted per value before they are looked up.
    """
    def repeated(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).count().filter((C("count") > 1) | C(key).isNull())

    checks = {f"{table}.{key} is null or repeated": repeated(operational[table], key) for table, key in REQUIRED_KEYS.items() if table in needed}
    checks |= {f"{table}.{column} is not in {parent}": operational[table].groupBy(column).count().join(
        operational[parent].select(C(REQUIRED_KEYS[parent]).alias(column)), column, "left_anti")
        for table, column, parent in REQUIRED_REFERENCES if table in needed}
    # A rule whose outcome is null holds, as in a table's own constraints.
    checks |= {f"{table} break a rule": operational[table].filter(F.greatest(
        *[~F.coalesce(rule.holds, F.lit(True)) for rule in spec.rules], F.lit(False)))
        for table, spec in table_specs().items() if table in REQUIRED_KEYS and table in needed}
    checks["dim_room has several current versions of a room"] = repeated(dim_room.filter("is_current"), "room_code")
    with ThreadPoolExecutor(max_workers=4) as pool:
        broken = [name for name, bad in zip(checks, pool.map(lambda df: not df.isEmpty(), checks.values()), strict=True) if bad]
    if broken:
        raise InvalidInput("; ".join(broken))


def refresh_warehouse(operational: dict[str, DataFrame], as_of: dt.date, location: str,
                      previous: dict[str, DataFrame] | None = None,
                      list_for: Callable[[Column], Column] = default_feature_list,
                      bridge_codes: tuple[str, ...] = BRIDGE_CODES,
                      wanted: set[str] | None = None, done: Warehouse | None = None) -> Warehouse:
    """Refresh the star schema from the operational tables and write it to ``location``.

    Dimensions are materialised first (facts read them); facts and the bridge
    are rebuilt in full.  ``location`` must be a new folder.  Nothing is written
    if a key, reference or rule is broken; ``previous`` stays as it is.  Only the
    ``wanted`` tables and the dimensions they need are refreshed (all if None), from
    the operational tables that these need.  Those ``done`` by an earlier call for
    the same tables and date are taken over.
    """
    spark = next(iter(operational.values())).sparkSession
    prev = previous or {t: empty_table(spark, t) for t in schemas.WAREHOUSE_ORDER}
    ops = operational
    written: dict[str, DataFrame] = dict(done.tables) if done else {}
    new = with_sources(*(wanted or SOURCES))[0] - written.keys()
    check_refresh_input(ops, prev["dim_room"], with_sources(*new)[1])

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{location}/{name}")
        written[name] = spark.read.parquet(f"{location}/{name}")
        return written[name]

    dimensions = {
        "dim_date": lambda: build_dim_date(prev["dim_date"], ops["applications"],
                                           ops["room_assignments"], ops["maintenance_requests"]),
        "dim_dormitory": lambda: build_dim_dormitory(prev["dim_dormitory"], ops["dormitories"],
                                                     f"{location}/_keys/dim_dormitory"),
        "dim_staff": lambda: build_dim_staff(prev["dim_staff"], ops["staff"],
                                             f"{location}/_keys/dim_staff"),
        "dim_room": lambda: build_dim_room(prev["dim_room"], ops["rooms"], ops["dormitories"],
                                           as_of, f"{location}/_keys/dim_room"),
        "dim_feature": lambda: build_dim_feature(prev["dim_feature"], ops["rooms"],
                                                 f"{location}/_keys/dim_feature", list_for),
    }
    # The dimensions are independent of each other: build them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(dimensions)) as pool:
        list(pool.map(lambda name: write(name, dimensions[name]()), [name for name in dimensions if name in new]))
    facts = {
        "fact_maintenance": lambda: write("fact_maintenance", build_fact_maintenance(
            written["dim_room"], ops["rooms"], ops["maintenance_requests"])),
        "bridge_room_feature": lambda: write("bridge_room_feature", build_bridge(
            written["dim_room"], written["dim_feature"], bridge_codes)),
    }
    facts = {name: build for name, build in facts.items() if name in new}
    overflow_at = f"{location}/_quarantine/fact_occupancy"
    if "fact_occupancy" in new:
        fact, overflow = build_fact_occupancy(written["dim_room"], ops["rooms"], ops["room_assignments"],
                                              ops["payments"], f"{location}/_move_ins")
        facts["fact_occupancy"] = lambda: write("fact_occupancy", fact)
        facts["overflow"] = lambda: overflow.write.parquet(overflow_at)
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda name: facts[name](), facts))
    return Warehouse({t: written[t] for t in schemas.WAREHOUSE_ORDER if t in written},
                     spark.read.parquet(overflow_at) if "fact_occupancy" in new else done and done.overflow)


def summary(warehouse: Warehouse) -> DataFrame:
    """One row per warehouse table with its row count."""
    parts = [warehouse[t].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), C("row_count").cast("long"))
             for t in schemas.WAREHOUSE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- room versions replayed over deliveries ---------------------------------

def replay_room_versions(room_history: DataFrame, dorm_history: DataFrame,
                         location: str, through: dt.date | None = None) -> DataFrame:
    """The room dimension as if a refresh ran after every delivery.

    ``room_history`` holds every kept (room, delivery) row of the rooms load and
    ``dorm_history`` every kept (dormitory, delivery) row.  A room's tracked
    values can change only on a delivery that changed the room or renamed its
    dormitory, so those are the only candidate run dates; each candidate takes
    the room's latest row and its dormitory's latest name on or before it
    (an as-of join), and a version opens wherever the values differ from the
    previous candidate.  This equals running ``scd2_apply`` once per delivery.
    """
    if through is not None:
        room_history = room_history.filter(C("feed_date") <= F.lit(through))
        dorm_history = dorm_history.filter(C("feed_date") <= F.lit(through))
    per_room = Window.partitionBy("room_code").orderBy("feed_date")
    spans = room_history.select(
        "room_code", "dorm_code", "room_type_name", "capacity", "monthly_price",
        "room_status", C("feed_date").alias("from_date"),
        F.lead("feed_date").over(per_room).alias("to_date"))
    renames = dorm_history.select("dorm_code", C("feed_date").alias("renamed_on"))
    # Dormitory deliveries inside a span are extra candidate dates for its rooms.
    inside = spans.join(renames, "dorm_code", "inner").filter(
        (C("renamed_on") > C("from_date"))
        & (C("to_date").isNull() | (C("renamed_on") < C("to_date"))))
    attrs = ["room_code", "dorm_code", "room_type_name", "capacity", "monthly_price",
             "room_status"]
    points = (spans.select(*attrs, C("from_date").alias("run_date"))
              .unionByName(inside.select(*attrs, C("renamed_on").alias("run_date"))))
    names = dorm_history.select("dorm_code", C("feed_date").alias("named_on"), "dorm_name")
    as_of = (points.join(names, "dorm_code", "inner")
             .filter(C("named_on") <= C("run_date"))
             .groupBy("room_code", "run_date")
             .agg(F.max_by(F.struct(*attrs[2:], "dorm_name"), "named_on").alias("_v")))
    tracked = as_of.select("room_code", "run_date",
                           *[C("_v")[c].alias(c) for c in ROOM_TRACKED])
    by_room = Window.partitionBy("room_code").orderBy("run_date")
    flagged = tracked.withColumn(
        "_opens",
        F.lag("run_date").over(by_room).isNull()
        | null_safe_differs([F.lag(c).over(by_room) for c in ROOM_TRACKED],
                            [C(c) for c in ROOM_TRACKED]))
    opens = flagged.filter("_opens").drop("_opens")
    versions = opens.select(
        "room_code", *ROOM_TRACKED, C("run_date").alias("effective_start_date"),
        F.date_sub(F.lead("run_date").over(by_room), 1).alias("effective_end_date"),
        F.lead("run_date").over(by_room).isNull().alias("is_current"))
    numbered = assign_surrogate_keys(versions, "room_key",
                                     ["effective_start_date", "room_code"], 0, location)
    return _conform(numbered, "dim_room")


def rooms_as_of(room_history: DataFrame, through: dt.date) -> DataFrame:
    """The rooms table as loaded up to and including delivery ``through``."""
    upto = room_history.filter(C("feed_date") <= F.lit(through))
    latest = upto.groupBy("room_code").agg(
        F.max_by(F.struct(*[c for c in upto.columns if c not in ("room_code", "feed_date")]),
                 "feed_date").alias("_r"))
    return latest.select("room_code", "_r.*")


def dormitories_as_of(dorm_history: DataFrame, through: dt.date) -> DataFrame:
    """The dormitories table as loaded up to and including delivery ``through``."""
    upto = dorm_history.filter(C("feed_date") <= F.lit(through))
    latest = upto.groupBy("dorm_code").agg(
        F.max_by(F.struct(*[c for c in upto.columns if c not in ("dorm_code", "feed_date")]),
                 "feed_date").alias("_r"))
    return latest.select("dorm_code", "_r.*")
