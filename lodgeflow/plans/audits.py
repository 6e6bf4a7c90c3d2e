"""Feed audits: checks run on raw feeds before (or beside) the load.

They report what the load would quarantine or drop, so a delivery can be
inspected before it is applied.  All are aggregations over whole feeds.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.operators import quality as q
from lodgeflow.plans.operational import assignment_rows, maintenance_rows
from lodgeflow.plans.warehouse import feature_name

C = F.col


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _feed_columns(feed: str) -> list[str]:
    return [f.name for f in schemas.FEEDS[feed].fields if f.name != "feed_date"]


def check_not_null(feeds: dict[str, DataFrame]) -> DataFrame:
    """Nulls in every feed column its target table requires."""
    ev = feeds["housing_events"]
    is_assignment = C("row_type") == "assignment"
    with_room = is_assignment & C("assignment_code").isNotNull()
    is_maintenance = C("row_type") == "maintenance"
    room_required = [c for c in _feed_columns("room_feed") if c != "feature_codes"]
    return _union([
        q.count_nulls(feeds["student_feed"], "student_feed", _feed_columns("student_feed")),
        q.count_nulls(feeds["dorm_feed"], "dorm_feed", _feed_columns("dorm_feed")),
        q.count_nulls(feeds["room_feed"], "room_feed", room_required),
        q.count_nulls(feeds["staff_feed"], "staff_feed", _feed_columns("staff_feed")),
        q.count_nulls(ev, "housing_events",
                      ["application_code", "student_code", "preferred_room_type",
                       "application_date", "application_status"], is_assignment),
        q.count_nulls(ev, "housing_events",
                      ["room_code", "assigned_from", "assigned_to", "assigned_by_staff_code",
                       "payment_code", "payment_month", "amount_paid", "payment_status"],
                      with_room),
        q.count_nulls(ev, "housing_events",
                      ["maintenance_code", "reported_by_student_code", "reported_room_code",
                       "issue_type", "request_date", "maintenance_status", "repair_cost",
                       "maintenance_staff_code"], is_maintenance),
    ])


def row_rules() -> dict[str, tuple[str, str | None, Column]]:
    """The thirteen row rules: name -> (feed, event tag or None, condition)."""
    return {
        "students_study_year": ("student_feed", None, C("study_year").between(1, 6)),
        "rooms_floor": ("room_feed", None, C("floor_number") > 0),
        "rooms_capacity": ("room_feed", None, C("capacity") > 0),
        "room_types_capacity": ("room_feed", None, C("capacity") > 0),
        "rooms_price": ("room_feed", None, C("monthly_price") >= 0),
        "rooms_status": ("room_feed", None, C("room_status").isin(*schemas.ROOM_STATUSES)),
        "applications_status": ("housing_events", "assignment",
                                C("application_status").isin(*schemas.APPLICATION_STATUSES)),
        "assignments_dates": ("housing_events", "assignment",
                              C("assigned_to") >= C("assigned_from")),
        "payments_amount": ("housing_events", "assignment", C("amount_paid") >= 0),
        "payments_status": ("housing_events", "assignment",
                            C("payment_status").isin(*schemas.PAYMENT_STATUSES)),
        "maintenance_status": ("housing_events", "maintenance",
                               C("maintenance_status").isin(*schemas.MAINTENANCE_STATUSES)),
        "maintenance_cost": ("housing_events", "maintenance", C("repair_cost") >= 0),
        "maintenance_dates": ("housing_events", "maintenance",
                              C("completed_date") >= C("request_date")),
    }


def check_row_rules(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each row rule, one aggregation pass per feed."""
    rules = row_rules()
    frames = []
    for feed in ("student_feed", "room_feed", "housing_events"):
        mine = {n: (cond if tag is None else F.when(C("row_type") == tag, cond))
                for n, (f, tag, cond) in rules.items() if f == feed}
        frames.append(q.count_rule_violations(feeds[feed], mine))
    return _union(frames)


def check_type_fit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Feed text longer than its target column allows, per limited feed column."""
    frames = []
    for feed in schemas.FEEDS:
        limits = {c: schemas.TEXT_LIMITS[c] for c in _feed_columns(feed)
                  if c in schemas.TEXT_LIMITS}
        frames.append(q.count_overlong(feeds[feed], feed, limits))
    return _union(frames)


def _keys(df: DataFrame, column: str) -> DataFrame:
    return df.select(C(column).alias("key"))


def check_foreign_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    """References naming no code anywhere in the parent feed (any delivery)."""
    dorms = _keys(feeds["dorm_feed"], "dorm_code")
    rooms = _keys(feeds["room_feed"], "room_code")
    types = _keys(feeds["room_feed"], "room_type_name")
    students = _keys(feeds["student_feed"], "student_code")
    staff = _keys(feeds["staff_feed"], "staff_code")
    asg = assignment_rows(feeds["housing_events"])
    mnt = maintenance_rows(feeds["housing_events"])
    return _union([
        q.orphans(feeds["room_feed"], "room_feed", "dorm_code", dorms),
        q.orphans(feeds["staff_feed"], "staff_feed", "dorm_code", dorms),
        q.orphans(asg, "housing_events", "student_code", students),
        q.orphans(asg, "housing_events", "preferred_room_type", types),
        q.orphans(asg, "housing_events", "room_code", rooms),
        q.orphans(asg, "housing_events", "assigned_by_staff_code", staff),
        q.orphans(mnt, "housing_events", "reported_room_code", rooms),
        q.orphans(mnt, "housing_events", "reported_by_student_code", students),
        q.orphans(mnt, "housing_events", "maintenance_staff_code", staff),
    ])


def check_batch_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    """Codes one delivery carries with two or more different rows (before lookups)."""
    ev = feeds["housing_events"]
    asg = assignment_rows(ev)
    event_cols = [f.name for f in schemas.EVENT_FEED.fields]
    room_types = feeds["room_feed"].filter(C("capacity").isNotNull())
    return _union([
        q.batch_conflicts(feeds["student_feed"], "students", "student_code",
                          _feed_columns("student_feed")),
        q.batch_conflicts(feeds["dorm_feed"], "dormitories", "dorm_code",
                          _feed_columns("dorm_feed")),
        q.batch_conflicts(feeds["staff_feed"], "staff", "staff_code",
                          _feed_columns("staff_feed")),
        q.batch_conflicts(feeds["room_feed"], "rooms", "room_code",
                          _feed_columns("room_feed")),
        q.batch_conflicts(room_types, "room_types", "room_type_name", ["capacity"]),
        q.batch_conflicts(asg, "applications", "application_code", event_cols[1:6]),
        q.batch_conflicts(asg, "room_assignments", "assignment_code",
                          ["application_code", *event_cols[6:11]]),
        q.batch_conflicts(asg, "payments", "payment_code",
                          ["assignment_code", *event_cols[11:15]]),
        q.batch_conflicts(maintenance_rows(ev), "maintenance_requests", "maintenance_code",
                          event_cols[15:24]),
    ])


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values breaking the operational tables' unique rules, zero counts included."""
    rules = [("students", "student_code"), ("students", "email"), ("students", "phone"),
             ("dormitories", "dorm_code"), ("room_types", "room_type_name"),
             ("rooms", "room_code"), ("staff", "staff_code"), ("staff", "phone"),
             ("applications", "application_code"),
             ("room_assignments", "assignment_code"),
             ("room_assignments", "application_code"),
             ("payments", "payment_code"), ("maintenance_requests", "maintenance_code")]
    return _union([q.duplicated_values(tables[t], t, c) for t, c in rules])


def validation_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """One pass/fail line per check and table over all feed checks."""
    rules = row_rules()
    rule_feed = F.create_map(*[x for n, (f, _, _) in rules.items() for x in (F.lit(n), F.lit(f))])
    parts = [
        check_not_null(feeds).groupBy("table_name")
        .agg(F.sum("null_rows").alias("violations")).withColumn("check_name", F.lit("not_null")),
        check_foreign_keys(feeds).groupBy("table_name")
        .agg(F.sum("orphan_rows").alias("violations"))
        .withColumn("check_name", F.lit("foreign_key")),
        check_row_rules(feeds).groupBy(rule_feed[C("rule_name")].alias("table_name"))
        .agg(F.sum("violating_rows").alias("violations"))
        .withColumn("check_name", F.lit("row_rule")),
        check_type_fit(feeds).groupBy("table_name")
        .agg(F.sum("overlong_rows").alias("violations"))
        .withColumn("check_name", F.lit("type_fit")),
        check_batch_keys(feeds).groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("check_name", F.lit("batch_key")),
    ]
    return _union(parts).select(
        "check_name", "table_name", C("violations").cast("long").alias("violations"),
        (C("violations") == 0).alias("passed"))


def dedupe_feed_resends(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact resends per feed and delivery."""
    frames = []
    for name, df in feeds.items():
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(grouped.groupBy("feed_date").agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(name).alias("table_name"), "feed_date", "rows", "distinct_rows",
                    (C("rows") - C("distinct_rows")).alias("resent_rows")))
    return _union(frames)


def distinct_deliveries(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each feed's rows once per delivery (exact resends removed)."""
    return {name: df.distinct() for name, df in feeds.items()}


def _months(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def late_delivery_rows(events: DataFrame) -> DataFrame:
    """Months between the business event and the delivery carrying it, per route."""
    assignment_date = F.when(C("payment_code").isNotNull(), C("payment_month")) \
        .otherwise(C("application_date"))
    maintenance_date = F.coalesce(C("completed_date"), C("request_date"))
    tagged = events.filter(C("row_type").isin("assignment", "maintenance")).select(
        C("row_type").alias("route"), "feed_date",
        F.when(C("row_type") == "assignment", assignment_date)
        .otherwise(maintenance_date).alias("event_date"))
    return (tagged.filter(C("event_date").isNotNull())
            .groupBy("route", (_months(C("feed_date")) - _months(C("event_date")))
                     .cast("int").alias("lag_months"))
            .agg(F.count(F.lit(1)).alias("rows")))


def route_events(events: DataFrame) -> DataFrame:
    """Assignment and maintenance rows by their exact tag; other tags are ignored."""
    return events.filter(C("row_type").isin("assignment", "maintenance")).select(
        C("row_type").alias("route"),
        F.when(C("row_type") == "assignment", C("application_code"))
        .otherwise(C("maintenance_code")).alias("record_code"),
        "feed_date")


def sync_maintenance_requests(requests: DataFrame, events: DataFrame,
                              cutoff: dt.date) -> DataFrame:
    """Keep requests whose code is in the maintenance snapshot delivered since ``cutoff``.

    The snapshot is taken before lookups and rules, so a row with an unknown
    room or a broken rule still keeps its code.
    """
    from lodgeflow.operators.merge import delete_missing
    snapshot = maintenance_rows(events).filter(C("feed_date") >= F.lit(cutoff)).select(
        "maintenance_code").filter(C("maintenance_code").isNotNull())
    return delete_missing(requests, snapshot, ["maintenance_code"])


def feature_catalog(room_history: DataFrame, room_feed: DataFrame) -> DataFrame:
    """Features the rooms feed declares for loaded rooms, with how many rooms list each.

    Each room contributes the list of the feed row that won for it (the latest
    kept delivery); tokens are kept exactly as written.
    """
    wins = room_history.groupBy("room_code").agg(F.max("feed_date").alias("feed_date"))
    row_cols = [c for c in room_history.columns if c not in ("feed_date",)]
    winning = room_history.join(wins, ["room_code", "feed_date"], "left_semi")
    feed_rows = room_feed.select(*[C(c).alias(f"_f_{c}") for c in row_cols],
                                 C("feed_date").alias("_f_feed_date"), "feature_codes")
    same = reduce(lambda a, b: a & b,
                  [winning[c].eqNullSafe(feed_rows[f"_f_{c}"]) for c in row_cols[1:]],
                  (winning["room_code"] == feed_rows["_f_room_code"])
                  & (winning["feed_date"] == feed_rows["_f_feed_date"]))
    lists = (winning.join(feed_rows, same, "inner")
             .groupBy("room_code").agg(F.min("feature_codes").alias("features")))
    tokens = (lists.select("room_code",
                           F.explode(F.split(C("features"), "[|]")).alias("feature_code"))
              .filter(C("feature_code") != "").distinct())
    return tokens.groupBy("feature_code").agg(F.count(F.lit(1)).alias("rooms")).select(
        "feature_code", feature_name(C("feature_code")).alias("feature_name"), "rooms")
