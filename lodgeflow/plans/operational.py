"""The operational load: five feeds into nine validated, normalised tables.

Tables load parents first (students, dormitories, room types, rooms, staff,
applications, room assignments, payments, maintenance requests).  Each applies
all of its pending deliveries in one set-based pass (see
``lodgeflow.operators.deliveries``) and is checkpointed before its children
read it, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.operators.deliveries import (
    LoadOutcome,
    Parent,
    Rule,
    TableLoad,
    apply_deliveries,
    max_length,
    not_null,
    one_of,
)

C = F.col
L = schemas.TEXT_LIMITS

def table_specs() -> dict[str, TableLoad]:
    """Load rules of the nine tables: keys, parents (in lookup order) and rules."""
    return {
        "students": TableLoad(
            "students", "student_code", "student_id",
            ["student_code", "first_name", "last_name", "email", "phone",
             "study_program", "study_year", "enrolled_at"],
            rules=[*not_null("student_code", "first_name", "last_name", "email", "phone",
                             "study_program", "study_year", "enrolled_at"),
                   Rule("range:study_year", C("study_year").between(1, 6)),
                   *max_length({c: L[c] for c in ["student_code", "first_name", "last_name",
                                                  "email", "phone", "study_program"]})]),
        "dormitories": TableLoad(
            "dormitories", "dorm_code", "dormitory_id",
            ["dorm_code", "dorm_name", "city", "address", "district"],
            rules=[*not_null("dorm_code", "dorm_name", "city", "address", "district"),
                   *max_length({c: L[c] for c in ["dorm_code", "dorm_name", "city",
                                                  "address", "district"]})],
            keep_history=True),
        "room_types": TableLoad(
            "room_types", "room_type_name", "room_type_id",
            ["room_type_name", "capacity"],
            rules=[*not_null("room_type_name", "capacity"),
                   *max_length({"room_type_name": L["room_type_name"]}),
                   Rule("range:capacity", C("capacity") > 0)],
            few_codes=True),
        "rooms": TableLoad(
            "rooms", "room_code", "room_id",
            ["room_code", "dorm_code", "room_type_name", "floor_number", "capacity",
             "monthly_price", "room_status"],
            parents=[Parent("dorm_code", "dormitories", "dorm_code"),
                     Parent("room_type_name", "room_types", "room_type_name")],
            rules=[*not_null("room_code", "floor_number", "capacity", "monthly_price",
                             "room_status"),
                   Rule("range:floor_number", C("floor_number") >= 1),
                   Rule("range:capacity", C("capacity") >= 1),
                   Rule("range:monthly_price", C("monthly_price") >= 0),
                   one_of("room_status", schemas.ROOM_STATUSES),
                   *max_length({"room_code": L["room_code"]})],
            keep_history=True),
        "staff": TableLoad(
            "staff", "staff_code", "staff_id",
            ["staff_code", "first_name", "last_name", "position_name", "dorm_code", "phone"],
            parents=[Parent("dorm_code", "dormitories", "dorm_code")],
            rules=[*not_null("staff_code", "first_name", "last_name", "position_name", "phone"),
                   *max_length({c: L[c] for c in ["staff_code", "first_name", "last_name",
                                                  "position_name", "phone"]})]),
        "applications": TableLoad(
            "applications", "application_code", "application_id",
            ["application_code", "student_code", "preferred_room_type",
             "application_date", "application_status"],
            parents=[Parent("student_code", "students", "student_code"),
                     Parent("preferred_room_type", "room_types", "preferred_room_type")],
            rules=[*not_null("application_code", "application_date", "application_status"),
                   one_of("application_status", schemas.APPLICATION_STATUSES),
                   *max_length({"application_code": L["application_code"]})]),
        "room_assignments": TableLoad(
            "room_assignments", "assignment_code", "assignment_id",
            ["assignment_code", "application_code", "room_code", "staff_code",
             "assigned_from", "assigned_to"],
            parents=[Parent("application_code", "applications", "application_code"),
                     Parent("room_code", "rooms", "room_code"),
                     Parent("staff_code", "staff", "assigned_by_staff_code")],
            rules=[*not_null("assignment_code", "assigned_from", "assigned_to"),
                   Rule("order:assigned_to", C("assigned_to") >= C("assigned_from")),
                   *max_length({"assignment_code": L["assignment_code"]})]),
        "payments": TableLoad(
            "payments", "payment_code", "payment_id",
            ["payment_code", "assignment_code", "payment_month", "amount_paid",
             "payment_status"],
            parents=[Parent("assignment_code", "room_assignments", "assignment_code")],
            rules=[*not_null("payment_code", "payment_month", "amount_paid", "payment_status"),
                   Rule("range:amount_paid", C("amount_paid") >= 0),
                   one_of("payment_status", schemas.PAYMENT_STATUSES),
                   *max_length({"payment_code": L["payment_code"]})]),
        "maintenance_requests": TableLoad(
            "maintenance_requests", "maintenance_code", "maintenance_id",
            ["maintenance_code", "room_code", "student_code", "staff_code", "issue_type",
             "request_date", "completed_date", "maintenance_status", "repair_cost"],
            parents=[Parent("room_code", "rooms", "reported_room_code"),
                     Parent("student_code", "students", "reported_by_student_code"),
                     Parent("staff_code", "staff", "maintenance_staff_code")],
            rules=[*not_null("maintenance_code", "issue_type", "request_date",
                             "maintenance_status", "repair_cost"),
                   one_of("maintenance_status", schemas.MAINTENANCE_STATUSES),
                   Rule("range:repair_cost", C("repair_cost") >= 0),
                   Rule("order:completed_date", C("completed_date") >= C("request_date")),
                   *max_length({"maintenance_code": L["maintenance_code"],
                                "issue_type": L["issue_type"]})]),
    }


def assignment_rows(events: DataFrame) -> DataFrame:
    """Rows of the events feed tagged exactly 'assignment'."""
    return events.filter(C("row_type") == "assignment")


def maintenance_rows(events: DataFrame) -> DataFrame:
    """Rows of the events feed tagged exactly 'maintenance'."""
    return events.filter(C("row_type") == "maintenance")


def candidates(table: str, feeds: dict[str, DataFrame]) -> DataFrame:
    """The feed rows that one table's batches are built from, renamed to its columns."""
    events = feeds.get("housing_events")
    if table == "students":
        return feeds["student_feed"]
    if table == "dormitories":
        return feeds["dorm_feed"]
    if table == "room_types":
        return feeds["room_feed"].select("feed_date", "room_type_name", "capacity")
    if table == "rooms":
        return feeds["room_feed"]
    if table == "staff":
        return feeds["staff_feed"]
    if table == "applications":
        return assignment_rows(events)
    if table == "room_assignments":
        return assignment_rows(events).withColumnRenamed("assigned_by_staff_code", "staff_code")
    if table == "payments":
        return assignment_rows(events).filter(C("assignment_code").isNotNull())
    if table == "maintenance_requests":
        return maintenance_rows(events).select(
            "feed_date", "maintenance_code",
            C("reported_room_code").alias("room_code"),
            C("reported_by_student_code").alias("student_code"),
            C("maintenance_staff_code").alias("staff_code"),
            "issue_type", "request_date", "completed_date", "maintenance_status",
            "repair_cost")
    raise KeyError(table)


@dataclass
class OperationalLoad:
    """The nine tables after a load, with the rows set aside along the way."""

    outcomes: dict[str, LoadOutcome]

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: out.table for name, out in self.outcomes.items()}

    def table(self, name: str) -> DataFrame:
        return self.outcomes[name].table

    @property
    def quarantine(self) -> DataFrame:
        frames = [o.quarantine for o in self.outcomes.values()]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    @property
    def unresolved(self) -> DataFrame:
        """Event rows dropped for a missing parent; plain applications lack no assignment."""
        frames = [self.outcomes[t].unresolved for t in
                  ("applications", "room_assignments", "payments", "maintenance_requests")]
        frames[1] = frames[1].filter(C("code").isNotNull())
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.withColumnRenamed("code", "record_code")


# Load order: each level's parents are all in earlier levels.
LOAD_LEVELS = [["students", "dormitories", "room_types"],
               ["rooms", "staff", "applications"],
               ["room_assignments", "maintenance_requests"],
               ["payments"]]


def select_deliveries(feeds: dict[str, DataFrame], after: dt.date | None = None,
                      through: dt.date | None = None) -> dict[str, DataFrame]:
    """Restrict every feed to deliveries in (after, through]; pushed to the scan."""
    out = {}
    for name, df in feeds.items():
        if after is not None:
            df = df.filter(C("feed_date") > F.lit(after))
        if through is not None:
            df = df.filter(C("feed_date") <= F.lit(through))
        out[name] = df
    return out


def with_parents(*names: str) -> set[str]:
    """The named tables and all tables that their codes refer to."""
    specs, found, waiting = table_specs(), set(), list(names)
    while waiting:
        name = waiting.pop()
        if name not in found:
            found.add(name)
            waiting += [parent.table for parent in specs[name].parents]
    return found


def load_operational(feeds: dict[str, DataFrame], location: str,
                     previous: dict[str, DataFrame] | None = None,
                     wanted: set[str] | None = None,
                     done: dict[str, LoadOutcome] | None = None, history: bool = False) -> OperationalLoad:
    """Apply every delivery in ``feeds`` to ``previous`` (or to empty tables).

    ``feeds`` should hold only deliveries not yet applied to ``previous``.
    Each table is written under ``location/<table>`` (a new folder) before its
    children read it.  Only the ``wanted`` tables are loaded (all if None); their
    parents must be among them or ``done`` by an earlier load of the same feeds.
    With ``history`` all tables keep every row that a delivery loaded, not just two.
    """
    specs = {name: replace(spec, keep_history=history or spec.keep_history) for name, spec in table_specs().items()}
    outcomes: dict[str, LoadOutcome] = dict(done or {})
    loaded: dict[str, DataFrame] = {name: outcome.loaded() for name, outcome in outcomes.items()}

    def run(name: str) -> LoadOutcome:
        prior = previous[name] if previous is not None else None
        return apply_deliveries(specs[name], candidates(name, feeds), loaded, prior,
                                f"{location}/{name}")

    # Tables whose parents are all loaded run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(len(level) for level in LOAD_LEVELS)) as pool:
        for level in LOAD_LEVELS:
            level = [name for name in level if name not in outcomes and (wanted is None or name in wanted)]
            for name, outcome in zip(level, pool.map(run, level)):
                outcomes[name] = outcome
                loaded[name] = outcome.loaded()
    outcomes = {name: outcomes[name] for name in schemas.OPERATIONAL_ORDER if name in outcomes}
    return OperationalLoad(outcomes)


def summary(load: OperationalLoad, quarantine: DataFrame | None = None) -> DataFrame:
    """One row per table: final row count and quarantined feed rows."""
    spark = next(iter(load.outcomes.values())).table.sparkSession
    q = quarantine if quarantine is not None else load.quarantine
    counts = None
    for name in schemas.OPERATIONAL_ORDER:
        part = load.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    per_table = q.groupBy("table_name").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    names = spark.createDataFrame([(n,) for n in schemas.OPERATIONAL_ORDER], "table_name string")
    return (names.join(counts, "table_name", "left")
            .join(per_table, "table_name", "left")
            .select("table_name", F.col("row_count").cast("long"),
                    F.coalesce("quarantined_rows", F.lit(0)).cast("long").alias("quarantined_rows")))
