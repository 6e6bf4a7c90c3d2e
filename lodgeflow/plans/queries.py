"""Named jobs over a folder of feeds: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler calls.  Defaults for run dates are the
documented report dates; every function reads the whole feeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.plans import audits, fact_updates, incremental, operational, reconcile, reports, stays
from lodgeflow.plans import warehouse as wh
from lodgeflow.plans.operational import summary as operational_summary
from lodgeflow.plans.pipeline import pipeline_for
from lodgeflow.session import scratch_location
from lodgeflow.sources.parts import PartitionedTables

C = F.col

# Default report and run dates.
CURRENT_OCCUPANCY_DATE = dt.date(2024, 3, 15)
WAREHOUSE_AS_OF = dt.date(2026, 12, 3)


def _op_table(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return pipeline_for(spark, folder).operational(name).table(name)
    run.__name__ = f"load_{name}"
    run.__doc__ = f"The operational {name} table after applying every delivery."
    return run


load_students = _op_table("students")
load_dormitories = _op_table("dormitories")
load_room_types = _op_table("room_types")
load_rooms = _op_table("rooms")
load_staff = _op_table("staff")
load_applications = _op_table("applications")
load_room_assignments = _op_table("room_assignments")
load_payments = _op_table("payments")
load_maintenance_requests = _op_table("maintenance_requests")


def load_operational(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and quarantined feed rows per operational table."""
    return operational_summary(pipeline_for(spark, folder).operational())


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows the load set aside: rule breakers and conflicting codes."""
    q = pipeline_for(spark, folder).operational().quarantine
    return q.select("table_name", "feed_date", "code", "reason")


def unresolved_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows dropped because a parent code did not resolve."""
    return pipeline_for(spark, folder).operational().unresolved


def _warehouse(spark: SparkSession, folder: str, *names: str) -> wh.Warehouse:
    return pipeline_for(spark, folder).warehouse(WAREHOUSE_AS_OF, *names)


def _wh_table(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return _warehouse(spark, folder, name)[name]
    run.__name__ = f"build_{name}"
    run.__doc__ = f"The warehouse {name} table after a refresh of it and of what it is built from."
    return run


build_dim_date = _wh_table("dim_date")
build_dim_dormitory = _wh_table("dim_dormitory")
build_dim_staff = _wh_table("dim_staff")
build_dim_feature = _wh_table("dim_feature")
build_fact_occupancy = _wh_table("fact_occupancy")
build_fact_maintenance = _wh_table("fact_maintenance")
build_bridge_room_feature = _wh_table("bridge_room_feature")


def build_dim_room(spark: SparkSession, folder: str) -> DataFrame:
    """Room versions as if the warehouse were refreshed after every delivery."""
    return pipeline_for(spark, folder).room_replay()


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Row count per warehouse table after a full refresh."""
    return wh.summary(_warehouse(spark, folder))


def current_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    ops = pipeline_for(spark, folder).operational("room_assignments")
    return reports.current_occupancy(ops.table("rooms"), ops.table("dormitories"),
                                     ops.table("room_assignments"), CURRENT_OCCUPANCY_DATE)


def payments_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payments_by_month(pipeline_for(spark, folder).operational("payments").table("payments"))


def maintenance_completion(spark: SparkSession, folder: str) -> DataFrame:
    ops = pipeline_for(spark, folder).operational("maintenance_requests")
    return reports.maintenance_completion(ops.table("maintenance_requests"))


def monthly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return reports.monthly_occupancy(w["fact_occupancy"], w["dim_dormitory"])


def occupancy_view(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return reports.publish_views(w["fact_occupancy"], w["fact_maintenance"],
                                 w["dim_dormitory"])[reports.OCCUPANCY_VIEW]


def maintenance_view(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return reports.publish_views(w["fact_occupancy"], w["fact_maintenance"],
                                 w["dim_dormitory"])[reports.MAINTENANCE_VIEW]


def maintenance_cost(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder)
    return reports.maintenance_cost(w["fact_maintenance"], w["dim_dormitory"])


def room_features(spark: SparkSession, folder: str) -> DataFrame:
    w = _warehouse(spark, folder, "bridge_room_feature")
    return reports.room_features(w["dim_room"], w["bridge_room_feature"], w["dim_feature"])


# --- audits ---------------------------------------------------------------------

SYNC_CUTOFF = dt.date(2024, 1, 3)


def _feeds(spark: SparkSession, folder: str):
    return pipeline_for(spark, folder).feeds


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_not_null(_feeds(spark, folder))


def check_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_row_rules(_feeds(spark, folder))


def check_type_fit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_type_fit(_feeds(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_foreign_keys(_feeds(spark, folder))


def check_batch_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_batch_keys(_feeds(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_unique(pipeline_for(spark, folder).operational().tables)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.validation_report(_feeds(spark, folder))


def dedupe_feed_resends(spark: SparkSession, folder: str) -> DataFrame:
    return audits.dedupe_feed_resends(_feeds(spark, folder))


def late_delivery_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_delivery_rows(_feeds(spark, folder)["housing_events"])


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    return audits.route_events(_feeds(spark, folder)["housing_events"])


def sync_maintenance_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the requests that the latest snapshot still holds as a new table."""
    p = pipeline_for(spark, folder)
    kept = audits.sync_maintenance_requests(
        p.operational("maintenance_requests").table("maintenance_requests"), p.feeds["housing_events"], SYNC_CUTOFF)
    location = scratch_location(spark, "maintenance-requests")
    kept.write.parquet(location)
    return spark.read.schema(kept.schema).parquet(location)


def feature_catalog_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    p = pipeline_for(spark, folder)
    return audits.feature_catalog(p.operational("rooms").outcomes["rooms"].history,
                                  p.feeds["room_feed"])


def overbooked_room_months(spark: SparkSession, folder: str) -> DataFrame:
    """Room-months whose move-in beds exceed capacity; overflow marks those too
    large to store in the fact."""
    p = pipeline_for(spark, folder)
    ops, w = p.operational(), _warehouse(spark, folder)
    months = wh.occupancy_measures(wh.moved_in_room_months(
        wh.current_rooms(w["dim_room"], ops.table("rooms")),
        wh.monthly_move_ins(ops.table("room_assignments"), ops.table("payments"))))
    return months.filter(C("occupied_beds") > C("room_capacity")).select(
        "date_key", "dorm_code", "room_code", "occupied_beds", "room_capacity",
        (C("occupancy_rate") >= wh.RATE_LIMIT).alias("overflow"))


def approx_current_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    ops = pipeline_for(spark, folder).operational("room_assignments")
    return reports.approx_current_occupancy(
        ops.table("rooms"), ops.table("dormitories"), ops.table("room_assignments"),
        CURRENT_OCCUPANCY_DATE)


# --- stays and reconciliation -----------------------------------------------

def bed_day_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """How full the dormitories are each month, from every day of every stay."""
    ops = pipeline_for(spark, folder).operational("room_assignments")
    return stays.bed_day_occupancy(ops.table("rooms"), ops.table("dormitories"), ops.table("room_assignments"))


def stays_by_room_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each stay under the terms that its room had when it began."""
    p = pipeline_for(spark, folder)
    return stays.stays_by_room_version(p.operational("room_assignments").table("room_assignments"), p.room_replay())


def allocate_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """A room for each waiting student, on the day of the latest events delivery."""
    p = pipeline_for(spark, folder)
    ops = p.operational("room_assignments")
    as_of = p.feeds["housing_events"].agg(F.max("feed_date")).first()[0] or WAREHOUSE_AS_OF
    return stays.allocate_rooms(ops.table("applications"), ops.table("room_assignments"), ops.table("rooms"), as_of,
                                scratch_location(spark, "allocation"))


def reconcile_load(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every delivered feed row."""
    p = pipeline_for(spark, folder)
    return reconcile.reconcile_load(p.operational(), p.feeds)


# --- incremental runs ---------------------------------------------------------

SINGLE_DELIVERY = dt.date(2025, 6, 3)
FIRST_RUN_CUTOFF = dt.date(2021, 12, 3)
SAME_DAY_CUTOFFS = [dt.date(2020, 1, 3), dt.date(2022, 1, 3), dt.date(2024, 1, 3)]
SAME_DAY_RUN = dt.date(2024, 4, 1)


def load_single_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted, changed and untouched-but-seen codes when one delivery is applied."""
    return incremental.apply_single_delivery(
        _feeds(spark, folder), SINGLE_DELIVERY, scratch_location(spark, "single-delivery"))


def stable_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Student ids after a first run and after continuing it: they never change."""
    return incremental.id_stability(_feeds(spark, folder)["student_feed"], FIRST_RUN_CUTOFF,
                                    scratch_location(spark, "stable-ids"))


def scd2_same_day_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Room versioning applied three times on one run date."""
    outcomes = pipeline_for(spark, folder).operational("rooms").outcomes
    return incremental.same_day_versions(
        outcomes["rooms"].history, outcomes["dormitories"].history, SAME_DAY_CUTOFFS,
        SAME_DAY_RUN, scratch_location(spark, "same-day"))


def refresh_after_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Room versions opened and closed by the refresh after one delivery."""
    return incremental.refresh_after_delivery(
        pipeline_for(spark, folder).feeds, SINGLE_DELIVERY, scratch_location(spark, "refresh-after"))


def update_fact_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the monthly occupancy fact that each delivery added, changed and removed."""
    location = scratch_location(spark, "fact-updates")
    loaded = operational.load_operational(_feeds(spark, folder), f"{location}/load", wanted=operational.with_parents("payments"), history=True)
    log = fact_updates.update_fact({name: outcome.history for name, outcome in loaded.outcomes.items()}, f"{location}/log")
    return fact_updates.changes_by_month(log)


def rewrite_changed_parts(spark: SparkSession, folder: str, delivery: dt.date = SINGLE_DELIVERY, parts: int = 64) -> DataFrame:
    """Which parts of the stored operational tables one delivery rewrites."""
    feeds, location = _feeds(spark, folder), scratch_location(spark, "parts")
    before, now = delivery - dt.timedelta(days=1), operational.select_deliveries(feeds, through=delivery)
    store = PartitionedTables(spark, f"{location}/store")
    store.create(operational.load_operational(operational.select_deliveries(feeds, through=before), f"{location}/load").tables, parts)
    return store.apply(operational.select_deliveries(now, after=before))


def end_to_end_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load, refresh and publish: row count of every written table."""
    p = pipeline_for(spark, folder)
    ops, w = p.operational(), _warehouse(spark, folder)
    reports.publish_views(w["fact_occupancy"], w["fact_maintenance"], w["dim_dormitory"])
    counts = operational_summary(ops).select("table_name", "row_count")
    return counts.unionByName(wh.summary(w))
