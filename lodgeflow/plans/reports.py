"""Reports over the operational tables and the star schema, and the two views.

Reports group by dormitory name, which is not unique: namesake dormitories
merge.  Warehouse averages are plain means of the already rounded per-row
values (not totals over totals), rounded again to two places.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.functions import rounded_mean_2dp, rounded_ratio

C = F.col

OCCUPANCY_VIEW = "vw_powerbi_occupancy"
MAINTENANCE_VIEW = "vw_powerbi_maintenance"


def _report_money(col: str) -> F.Column:
    return F.sum(col).cast(schemas.REPORT_MONEY)


# --- operational reports --------------------------------------------------

def current_occupancy(rooms: DataFrame, dormitories: DataFrame,
                      assignments: DataFrame, as_of: dt.date) -> DataFrame:
    """Rooms, assignments active on ``as_of`` and beds per dormitory name and room type.

    A room is paired with each assignment covering ``as_of`` (both ends
    inclusive) or once with none, and its capacity is summed over the pairs:
    a room with n active assignments counts its beds max(n, 1) times.  Active
    assignments are counted per room first, so the pairs are never formed.
    """
    day = F.lit(as_of).cast("date")
    active = (assignments.filter((C("assigned_from") <= day) & (day <= C("assigned_to")))
              .groupBy("room_code").agg(F.count(F.lit(1)).alias("active")))
    names = dormitories.select("dorm_code", "dorm_name")
    per_room = (rooms.select("room_code", "dorm_code", "room_type_name", "capacity")
                .join(names, "dorm_code", "inner")
                .join(active, "room_code", "left")
                .withColumn("active", F.coalesce("active", F.lit(0))))
    return (per_room.groupBy("dorm_name", "room_type_name")
            .agg(F.count(F.lit(1)).alias("rooms_count"),  # one row per room here
                 F.sum("active").cast("long").alias("active_assignments"),
                 F.sum(C("capacity") * F.greatest(C("active"), F.lit(1))).cast("long")
                 .alias("total_beds"))
            .orderBy("dorm_name", "room_type_name"))


def payments_by_month(payments: DataFrame) -> DataFrame:
    """Payment count and total per stored payment month and status."""
    return (payments.groupBy("payment_month", "payment_status")
            .agg(F.count(F.lit(1)).alias("payments_count"),
                 _report_money("amount_paid").alias("total_amount"))
            .orderBy("payment_month", "payment_status"))


def completion_days():
    return F.datediff(C("completed_date"), C("request_date"))


def maintenance_completion(requests: DataFrame) -> DataFrame:
    """Volume, completions and mean days to complete per issue type, busiest first.

    Completions count status 'Completed'; the mean covers every request with a
    completion date, whatever its status.
    """
    days = completion_days()
    return (requests.groupBy("issue_type")
            .agg(F.count(F.lit(1)).alias("requests_count"),
                 F.count_if(C("maintenance_status") == "Completed").cast("long")
                 .alias("completed_requests"),
                 rounded_ratio(F.sum(days), F.count(days), 2, schemas.MEAN)
                 .alias("avg_completion_days"))
            .orderBy(C("requests_count").desc(), "issue_type"))


# --- warehouse reports and views ----------------------------------------------

def _occupancy_by_month(fact: DataFrame, dim_dormitory: DataFrame) -> DataFrame:
    names = dim_dormitory.select("dorm_code", "dorm_name")
    month = F.to_date(C("date_key").cast("string"), "yyyyMMdd")
    return (fact.join(names, "dorm_code", "inner")
            .groupBy(month.alias("full_date"), "dorm_name")
            .agg(F.sum("occupied_beds").cast("long").alias("occupied_beds"),
                 F.sum("room_capacity").cast("long").alias("room_capacity"),
                 rounded_mean_2dp(C("occupancy_rate")).alias("avg_occupancy_rate"),
                 _report_money("monthly_revenue").alias("monthly_revenue")))


def occupancy_view(fact_occupancy: DataFrame, dim_dormitory: DataFrame) -> DataFrame:
    """Monthly occupancy per dormitory name with the month's date; unordered."""
    out = _occupancy_by_month(fact_occupancy, dim_dormitory)
    return out.select("full_date", F.month("full_date").alias("month_number"),
                      F.year("full_date").alias("year_number"), "dorm_name",
                      "occupied_beds", "room_capacity", "avg_occupancy_rate",
                      "monthly_revenue")


def monthly_occupancy(fact_occupancy: DataFrame, dim_dormitory: DataFrame) -> DataFrame:
    """Flagship report: occupancy per month and dormitory name, in calendar order."""
    out = occupancy_view(fact_occupancy, dim_dormitory)
    return (out.select("year_number", "month_number", "dorm_name", "occupied_beds",
                       "room_capacity", "avg_occupancy_rate", "monthly_revenue")
            .orderBy("year_number", "month_number", "dorm_name"))


def _maintenance_measures():
    return [F.sum("requests_count").cast("long").alias("requests_count"),
            F.sum("completed_requests").cast("long").alias("completed_requests"),
            _report_money("repair_cost").alias("repair_cost"),
            rounded_mean_2dp(C("avg_completion_days")).alias("avg_completion_days")]


def maintenance_cost(fact_maintenance: DataFrame, dim_dormitory: DataFrame) -> DataFrame:
    """All-time cost and completion per dormitory name and issue, most expensive first."""
    names = dim_dormitory.select("dorm_code", "dorm_name")
    return (fact_maintenance.join(names, "dorm_code", "inner")
            .groupBy("dorm_name", "issue_type").agg(*_maintenance_measures())
            .orderBy(C("repair_cost").desc(), "dorm_name", "issue_type"))


def maintenance_view(fact_maintenance: DataFrame, dim_dormitory: DataFrame) -> DataFrame:
    """Maintenance per request day, dormitory name and issue; unordered."""
    names = dim_dormitory.select("dorm_code", "dorm_name")
    day = F.to_date(C("date_key").cast("string"), "yyyyMMdd")
    out = (fact_maintenance.join(names, "dorm_code", "inner")
           .groupBy(day.alias("full_date"), "dorm_name", "issue_type")
           .agg(*_maintenance_measures()))
    return out.select("full_date", F.month("full_date").alias("month_number"),
                      F.year("full_date").alias("year_number"), "dorm_name", "issue_type",
                      "requests_count", "completed_requests", "repair_cost",
                      "avg_completion_days")


def room_features(dim_room: DataFrame, bridge: DataFrame, dim_feature: DataFrame) -> DataFrame:
    """Each current room's feature names, sorted by code point and joined with ', '.

    The names per room are bounded by the bridge's feature list.
    """
    current = dim_room.filter(C("is_current")).select("room_code", "room_type_name")
    names = dim_feature.select("feature_code", "feature_name")
    linked = bridge.join(names, "feature_code", "inner")
    return (current.join(linked, "room_code", "inner")
            .groupBy("room_code", "room_type_name")
            .agg(F.array_join(F.array_sort(F.collect_list("feature_name")), ", ")
                 .alias("features"))
            .orderBy("room_code"))


def publish_views(fact_occupancy: DataFrame, fact_maintenance: DataFrame,
                  dim_dormitory: DataFrame) -> dict[str, DataFrame]:
    """Register the two reporting views under replaceable names for BI tools."""
    views = {OCCUPANCY_VIEW: occupancy_view(fact_occupancy, dim_dormitory),
             MAINTENANCE_VIEW: maintenance_view(fact_maintenance, dim_dormitory)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def approx_current_occupancy(rooms: DataFrame, dormitories: DataFrame,
                             assignments: DataFrame, as_of: dt.date,
                             relative_error: float = 0.01) -> DataFrame:
    """current_occupancy with mergeable sketches for the two distinct counts.

    Rooms and active assignments are estimated with HyperLogLog++ sketches
    (relative standard error ``relative_error``), which combine map-side and
    never gather a group's values; total beds stay exact.
    """
    day = F.lit(as_of).cast("date")
    active = assignments.filter((C("assigned_from") <= day) & (day <= C("assigned_to"))) \
        .select("room_code", "assignment_code")
    names = dormitories.select("dorm_code", "dorm_name")
    pairs = (rooms.select("room_code", "dorm_code", "room_type_name", "capacity")
             .join(names, "dorm_code", "inner")
             .join(active, "room_code", "left"))
    return (pairs.groupBy("dorm_name", "room_type_name")
            .agg(F.approx_count_distinct("room_code", relative_error).cast("double")
                 .alias("rooms_estimate"),
                 F.approx_count_distinct("assignment_code", relative_error).cast("double")
                 .alias("active_estimate"),
                 F.sum("capacity").cast("long").alias("total_beds")))
