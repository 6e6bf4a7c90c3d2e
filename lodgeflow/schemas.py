"""Declared schemas of the five feeds and of the operational and warehouse tables.

Feeds are read by position under these schemas and never inferred.  Every
feed column is nullable; the delivery date ``feed_date`` is always present.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(12, 2)
REPORT_MONEY = T.DecimalType(22, 2)
MEAN = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)


def _struct(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in ddl])


S, I, D = T.StringType(), T.IntegerType(), T.DateType()

STUDENT_FEED = _struct([
    ("student_code", S), ("first_name", S), ("last_name", S), ("email", S),
    ("phone", S), ("study_program", S), ("study_year", I), ("enrolled_at", D),
    ("feed_date", D),
])

DORM_FEED = _struct([
    ("dorm_code", S), ("dorm_name", S), ("city", S), ("address", S),
    ("district", S), ("feed_date", D),
])

ROOM_FEED = _struct([
    ("room_code", S), ("dorm_code", S), ("room_type_name", S),
    ("floor_number", I), ("capacity", I), ("monthly_price", MONEY),
    ("room_status", S), ("feature_codes", S), ("feed_date", D),
])

STAFF_FEED = _struct([
    ("staff_code", S), ("first_name", S), ("last_name", S),
    ("position_name", S), ("dorm_code", S), ("phone", S), ("feed_date", D),
])

# The mixed events feed: column 1 is the tag, columns 2-15 describe an
# application with its assignment and payment, columns 16-24 a repair request.
EVENT_FEED = _struct([
    ("row_type", S),
    ("application_code", S), ("student_code", S), ("preferred_room_type", S),
    ("application_date", D), ("application_status", S),
    ("assignment_code", S), ("room_code", S), ("assigned_from", D),
    ("assigned_to", D), ("assigned_by_staff_code", S),
    ("payment_code", S), ("payment_month", D), ("amount_paid", MONEY),
    ("payment_status", S),
    ("maintenance_code", S), ("reported_by_student_code", S),
    ("reported_room_code", S), ("issue_type", S), ("request_date", D),
    ("completed_date", D), ("maintenance_status", S), ("repair_cost", MONEY),
    ("maintenance_staff_code", S),
    ("feed_date", D),
])

FEEDS: dict[str, T.StructType] = {
    "student_feed": STUDENT_FEED,
    "dorm_feed": DORM_FEED,
    "room_feed": ROOM_FEED,
    "staff_feed": STAFF_FEED,
    "housing_events": EVENT_FEED,
}

# Column ranges of the events feed by record kind (1-based positions).
ASSIGNMENT_COLUMNS = [f.name for f in EVENT_FEED.fields[1:15]]
MAINTENANCE_COLUMNS = [f.name for f in EVENT_FEED.fields[15:24]]

# Maximum text lengths of the target columns, by feed column name.  These are
# the VARCHAR sizes of the operational tables.
TEXT_LIMITS: dict[str, int] = {
    "student_code": 20, "dorm_code": 20, "room_code": 20, "staff_code": 20,
    "application_code": 20, "assignment_code": 20, "payment_code": 20,
    "maintenance_code": 20,
    "phone": 30, "room_status": 30, "application_status": 30,
    "payment_status": 30, "maintenance_status": 30,
    "first_name": 50, "last_name": 50, "room_type_name": 50, "issue_type": 50,
    "position_name": 60,
    "city": 80, "district": 80,
    "study_program": 100, "dorm_name": 100,
    "email": 120, "address": 120,
}

# Accepted values of the status columns (exact text).
ROOM_STATUSES = ("Available", "Maintenance")
APPLICATION_STATUSES = ("Approved", "Rejected", "Pending")
PAYMENT_STATUSES = ("Paid", "Pending")
MAINTENANCE_STATUSES = ("Open", "Completed")

# Operational table columns, in output order (ids first).
OPERATIONAL_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "students": [
        ("student_id", T.LongType()), ("student_code", S), ("first_name", S),
        ("last_name", S), ("email", S), ("phone", S), ("study_program", S),
        ("study_year", I), ("enrolled_at", D)],
    "dormitories": [
        ("dormitory_id", T.LongType()), ("dorm_code", S), ("dorm_name", S),
        ("city", S), ("address", S), ("district", S)],
    "room_types": [
        ("room_type_id", T.LongType()), ("room_type_name", S), ("capacity", I)],
    "rooms": [
        ("room_id", T.LongType()), ("room_code", S), ("dorm_code", S),
        ("room_type_name", S), ("floor_number", I), ("capacity", I),
        ("monthly_price", MONEY), ("room_status", S)],
    "staff": [
        ("staff_id", T.LongType()), ("staff_code", S), ("first_name", S),
        ("last_name", S), ("position_name", S), ("dorm_code", S), ("phone", S)],
    "applications": [
        ("application_id", T.LongType()), ("application_code", S),
        ("student_code", S), ("preferred_room_type", S),
        ("application_date", D), ("application_status", S)],
    "room_assignments": [
        ("assignment_id", T.LongType()), ("assignment_code", S),
        ("application_code", S), ("room_code", S), ("staff_code", S),
        ("assigned_from", D), ("assigned_to", D)],
    "payments": [
        ("payment_id", T.LongType()), ("payment_code", S),
        ("assignment_code", S), ("payment_month", D),
        ("amount_paid", MONEY), ("payment_status", S)],
    "maintenance_requests": [
        ("maintenance_id", T.LongType()), ("maintenance_code", S),
        ("room_code", S), ("student_code", S), ("staff_code", S),
        ("issue_type", S), ("request_date", D), ("completed_date", D),
        ("maintenance_status", S), ("repair_cost", MONEY)],
}

OPERATIONAL_ORDER = list(OPERATIONAL_COLUMNS)


def operational_schema(table: str) -> T.StructType:
    return _struct(OPERATIONAL_COLUMNS[table])


WAREHOUSE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "dim_date": [
        ("date_key", I), ("full_date", D), ("month_number", I),
        ("quarter_number", I), ("year_number", I)],
    "dim_dormitory": [
        ("dormitory_key", T.LongType()), ("dorm_code", S), ("dorm_name", S),
        ("city", S), ("district", S)],
    "dim_room": [
        ("room_key", T.LongType()), ("room_code", S), ("dorm_name", S),
        ("room_type_name", S), ("capacity", I), ("monthly_price", MONEY),
        ("room_status", S), ("effective_start_date", D),
        ("effective_end_date", D), ("is_current", T.BooleanType())],
    "dim_staff": [
        ("staff_key", T.LongType()), ("staff_code", S), ("full_name", S),
        ("position_name", S)],
    "dim_feature": [
        ("feature_key", T.LongType()), ("feature_code", S), ("feature_name", S)],
    "fact_occupancy": [
        ("date_key", I), ("dorm_code", S), ("room_code", S),
        ("occupied_beds", I), ("room_capacity", I), ("available_beds", I),
        ("occupancy_rate", RATE), ("monthly_revenue", MONEY_SUM)],
    "fact_maintenance": [
        ("date_key", I), ("dorm_code", S), ("room_code", S), ("staff_code", S),
        ("issue_type", S), ("requests_count", I), ("completed_requests", I),
        ("repair_cost", MONEY_SUM), ("avg_completion_days", MEAN)],
    "bridge_room_feature": [("room_code", S), ("feature_code", S)],
}

WAREHOUSE_ORDER = list(WAREHOUSE_COLUMNS)


def warehouse_schema(table: str) -> T.StructType:
    return _struct(WAREHOUSE_COLUMNS[table])
