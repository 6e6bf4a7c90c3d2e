"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over the five feeds registered as views
under their own names.  The tests run these in DuckDB and compare them with
the Spark jobs.  The delivery rules are written row by row here, independently
of the Spark code: a row resolves when each parent code was first kept on or
before the row's delivery; rule breakers and conflicting codes are set aside;
the latest kept delivery wins; ids follow (first delivery, code).
Rounding uses integers: for n / d >= 0 the hundredths are (200n + d) // (2d).
"""

from __future__ import annotations


def _load(name: str, source: str, code: str, cols: list[str],
          parents: list[tuple[str, str, str]], rule: str) -> str:
    """CTEs loading one table: <name>_rows, _good, _kept, _latest, <name>, <name>_loaded."""
    joins, missing = [], []
    for i, (col, parent, feed_col) in enumerate(parents):
        joins.append(f"LEFT JOIN {parent}_loaded p{i} ON c.{col} = p{i}.code")
        missing.append(f"WHEN p{i}.loaded_on IS NULL OR p{i}.loaded_on > c.feed_date "
                       f"THEN '{feed_col}'")
    miss = f"CASE {' '.join(missing)} END" if missing else "CAST(NULL AS VARCHAR)"
    col_list = ", ".join(cols)
    return f"""
{name}_rows AS (
  SELECT c.feed_date, {', '.join('c.' + x for x in cols)}, {miss} AS missing,
         NOT coalesce({rule}, TRUE) AS broken
  FROM ({source}) c {' '.join(joins)}
),
{name}_good AS (SELECT DISTINCT feed_date, {col_list} FROM {name}_rows
                WHERE missing IS NULL AND NOT broken),
{name}_kept AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY {code}, feed_date) AS n
                 FROM {name}_good) WHERE n = 1
),
{name}_latest AS (
  SELECT * FROM (
    SELECT *, min(feed_date) OVER (PARTITION BY {code}) AS first_loaded,
           row_number() OVER (PARTITION BY {code} ORDER BY feed_date DESC) AS rn
    FROM {name}_kept) WHERE rn = 1
),
{name}_conflicts AS (
  SELECT r.feed_date, r.{code} AS code FROM {name}_rows r
  WHERE r.missing IS NULL AND NOT r.broken AND EXISTS (
    SELECT 1 FROM {name}_good g WHERE g.{code} = r.{code} AND g.feed_date = r.feed_date
    GROUP BY g.{code}, g.feed_date HAVING count(*) > 1)
),
{name}_quarantine AS (
  SELECT '{name}' AS table_name, feed_date, CAST({code} AS VARCHAR) AS code, 'rule' AS reason
  FROM {name}_rows WHERE missing IS NULL AND broken
  UNION ALL
  SELECT '{name}', feed_date, code, 'conflict' FROM {name}_conflicts
),
{name}_unresolved AS (
  SELECT '{name}' AS table_name, feed_date, CAST({code} AS VARCHAR) AS record_code,
         missing AS missing_column
  FROM {name}_rows WHERE missing IS NOT NULL
),
{name}_loaded AS (SELECT {code} AS code, first_loaded AS loaded_on FROM {name}_latest),
{name}_final AS (
  SELECT row_number() OVER (ORDER BY first_loaded, {code}) AS id, {col_list}
  FROM {name}_latest
)"""


_ASSIGNMENT = "SELECT * FROM housing_events WHERE row_type = 'assignment'"

OPERATIONAL_CTES = ",".join([
    _load("students", "SELECT * FROM student_feed", "student_code",
          ["student_code", "first_name", "last_name", "email", "phone", "study_program",
           "study_year", "enrolled_at"], [],
          "student_code IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL "
          "AND email IS NOT NULL AND phone IS NOT NULL AND study_program IS NOT NULL "
          "AND study_year IS NOT NULL AND enrolled_at IS NOT NULL "
          "AND study_year BETWEEN 1 AND 6 AND length(student_code) <= 20 "
          "AND length(first_name) <= 50 AND length(last_name) <= 50 "
          "AND length(email) <= 120 AND length(phone) <= 30 AND length(study_program) <= 100"),
    _load("dormitories", "SELECT * FROM dorm_feed", "dorm_code",
          ["dorm_code", "dorm_name", "city", "address", "district"], [],
          "dorm_code IS NOT NULL AND dorm_name IS NOT NULL AND city IS NOT NULL "
          "AND address IS NOT NULL AND district IS NOT NULL AND length(dorm_code) <= 20 "
          "AND length(dorm_name) <= 100 AND length(city) <= 80 AND length(address) <= 120 "
          "AND length(district) <= 80"),
    _load("room_types", "SELECT feed_date, room_type_name, capacity FROM room_feed",
          "room_type_name", ["room_type_name", "capacity"], [],
          "room_type_name IS NOT NULL AND capacity IS NOT NULL "
          "AND length(room_type_name) <= 50 AND capacity > 0"),
    _load("rooms", "SELECT * FROM room_feed", "room_code",
          ["room_code", "dorm_code", "room_type_name", "floor_number", "capacity",
           "monthly_price", "room_status"],
          [("dorm_code", "dormitories", "dorm_code"),
           ("room_type_name", "room_types", "room_type_name")],
          "room_code IS NOT NULL AND floor_number IS NOT NULL AND capacity IS NOT NULL "
          "AND monthly_price IS NOT NULL AND room_status IS NOT NULL AND floor_number >= 1 "
          "AND capacity >= 1 AND monthly_price >= 0 "
          "AND room_status IN ('Available', 'Maintenance') AND length(room_code) <= 20"),
    _load("staff", "SELECT * FROM staff_feed", "staff_code",
          ["staff_code", "first_name", "last_name", "position_name", "dorm_code", "phone"],
          [("dorm_code", "dormitories", "dorm_code")],
          "staff_code IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL "
          "AND position_name IS NOT NULL AND phone IS NOT NULL AND length(staff_code) <= 20 "
          "AND length(first_name) <= 50 AND length(last_name) <= 50 "
          "AND length(position_name) <= 60 AND length(phone) <= 30"),
    _load("applications", _ASSIGNMENT, "application_code",
          ["application_code", "student_code", "preferred_room_type", "application_date",
           "application_status"],
          [("student_code", "students", "student_code"),
           ("preferred_room_type", "room_types", "preferred_room_type")],
          "application_code IS NOT NULL AND application_date IS NOT NULL "
          "AND application_status IS NOT NULL "
          "AND application_status IN ('Approved', 'Rejected', 'Pending') "
          "AND length(application_code) <= 20"),
    _load("room_assignments",
          "SELECT *, assigned_by_staff_code AS staff_code FROM housing_events "
          "WHERE row_type = 'assignment'",
          "assignment_code",
          ["assignment_code", "application_code", "room_code", "staff_code", "assigned_from",
           "assigned_to"],
          [("application_code", "applications", "application_code"),
           ("room_code", "rooms", "room_code"),
           ("staff_code", "staff", "assigned_by_staff_code")],
          "assignment_code IS NOT NULL AND assigned_from IS NOT NULL "
          "AND assigned_to IS NOT NULL AND assigned_to >= assigned_from "
          "AND length(assignment_code) <= 20"),
    _load("payments",
          "SELECT * FROM housing_events WHERE row_type = 'assignment' "
          "AND assignment_code IS NOT NULL",
          "payment_code",
          ["payment_code", "assignment_code", "payment_month", "amount_paid", "payment_status"],
          [("assignment_code", "room_assignments", "assignment_code")],
          "payment_code IS NOT NULL AND payment_month IS NOT NULL AND amount_paid IS NOT NULL "
          "AND payment_status IS NOT NULL AND amount_paid >= 0 "
          "AND payment_status IN ('Paid', 'Pending') AND length(payment_code) <= 20"),
    _load("maintenance_requests",
          "SELECT *, reported_room_code AS room_code, "
          "reported_by_student_code AS student_code, maintenance_staff_code AS staff_code "
          "FROM (SELECT * EXCLUDE (room_code, student_code) FROM housing_events "
          "WHERE row_type = 'maintenance')",
          "maintenance_code",
          ["maintenance_code", "room_code", "student_code", "staff_code", "issue_type",
           "request_date", "completed_date", "maintenance_status", "repair_cost"],
          [("room_code", "rooms", "reported_room_code"),
           ("student_code", "students", "reported_by_student_code"),
           ("staff_code", "staff", "maintenance_staff_code")],
          "maintenance_code IS NOT NULL AND issue_type IS NOT NULL AND request_date IS NOT NULL "
          "AND maintenance_status IS NOT NULL AND repair_cost IS NOT NULL "
          "AND maintenance_status IN ('Open', 'Completed') AND repair_cost >= 0 "
          "AND coalesce(completed_date >= request_date, TRUE) "
          "AND length(maintenance_code) <= 20 AND length(issue_type) <= 50"),
])

_TABLES = ["students", "dormitories", "room_types", "rooms", "staff", "applications",
           "room_assignments", "payments", "maintenance_requests"]
_IDS = {"students": "student_id", "dormitories": "dormitory_id", "room_types": "room_type_id",
        "rooms": "room_id", "staff": "staff_id", "applications": "application_id",
        "room_assignments": "assignment_id", "payments": "payment_id",
        "maintenance_requests": "maintenance_id"}


def _with(body: str) -> str:
    return f"WITH {OPERATIONAL_CTES},\n{body}"


def _table(name: str) -> str:
    return _with(f"out AS (SELECT CAST(id AS BIGINT) AS {_IDS[name]}, * EXCLUDE (id) "
                 f"FROM {name}_final)\nSELECT * FROM out")


LOAD_STUDENTS = _table("students")
LOAD_DORMITORIES = _table("dormitories")
LOAD_ROOM_TYPES = _table("room_types")
LOAD_ROOMS = _table("rooms")
LOAD_STAFF = _table("staff")
LOAD_APPLICATIONS = _table("applications")
LOAD_ROOM_ASSIGNMENTS = _table("room_assignments")
LOAD_PAYMENTS = _table("payments")
LOAD_MAINTENANCE_REQUESTS = _table("maintenance_requests")

QUARANTINE = " UNION ALL ".join(f"SELECT * FROM {t}_quarantine" for t in _TABLES)

LOAD_OPERATIONAL = _with(
    "q AS (" + QUARANTINE + "),\n"
    + "counts AS (" + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}_final" for t in _TABLES)
    + ")\nSELECT c.table_name, CAST(c.row_count AS BIGINT) AS row_count, "
      "CAST((SELECT count(*) FROM q WHERE q.table_name = c.table_name) AS BIGINT) "
      "AS quarantined_rows FROM counts c")

QUARANTINE_BAD_ROWS = _with("q AS (" + QUARANTINE + ")\nSELECT * FROM q")

UNRESOLVED_EVENT_ROWS = _with(
    "u AS (" + " UNION ALL ".join(
        f"SELECT * FROM {t}_unresolved" for t in
        ["applications", "room_assignments", "payments", "maintenance_requests"])
    + ")\nSELECT * FROM u WHERE NOT (table_name = 'room_assignments' AND record_code IS NULL)")

# --- warehouse --------------------------------------------------------------

WAREHOUSE_CTES = """
dim_dormitory AS (
  SELECT CAST(row_number() OVER (ORDER BY dorm_code) AS BIGINT) AS dormitory_key,
         dorm_code, dorm_name, city, district FROM dormitories_final),
dim_staff AS (
  SELECT CAST(row_number() OVER (ORDER BY staff_code) AS BIGINT) AS staff_key, staff_code,
         first_name || ' ' || last_name AS full_name, position_name FROM staff_final),
dim_room AS (
  SELECT CAST(row_number() OVER (ORDER BY r.room_code) AS BIGINT) AS room_key, r.room_code,
         d.dorm_name, r.room_type_name, r.capacity, r.monthly_price, r.room_status,
         DATE '2026-12-03' AS effective_start_date, CAST(NULL AS DATE) AS effective_end_date,
         TRUE AS is_current
  FROM rooms_final r JOIN dormitories_final d ON r.dorm_code = d.dorm_code),
dim_date_days AS (
  SELECT application_date AS d FROM applications_final
  UNION SELECT assigned_from FROM room_assignments_final
  UNION SELECT CAST(date_trunc('month', assigned_from) AS DATE) FROM room_assignments_final
  UNION SELECT request_date FROM maintenance_requests_final),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(month(d) AS INTEGER) AS month_number, CAST(quarter(d) AS INTEGER) AS quarter_number,
         CAST(year(d) AS INTEGER) AS year_number
  FROM dim_date_days WHERE d IS NOT NULL),
feature_codes AS (
  SELECT DISTINCT unnest(string_split(CASE WHEN room_code = 'R101'
         THEN 'WIFI|DESK|PRIVATE_BATH' ELSE 'WIFI|DESK' END, '|')) AS feature_code
  FROM rooms_final),
dim_feature AS (
  SELECT CAST(row_number() OVER (ORDER BY feature_code) AS BIGINT) AS feature_key, feature_code,
         CASE feature_code WHEN 'WIFI' THEN 'Wifi' WHEN 'DESK' THEN 'Desk'
              WHEN 'PRIVATE_BATH' THEN 'Private Bath' END AS feature_name
  FROM feature_codes WHERE feature_code <> ''),
months AS (
  SELECT DISTINCT CAST(date_trunc('month', assigned_from) AS DATE) AS m
  FROM room_assignments_final),
moves AS (
  SELECT CAST(date_trunc('month', a.assigned_from) AS DATE) AS m, a.room_code,
         count(*) AS occupied, sum(p.amount_paid) AS revenue
  FROM room_assignments_final a JOIN payments_final p ON p.assignment_code = a.assignment_code
  GROUP BY ALL),
room_months AS (
  SELECT m.m, r.room_code, r.dorm_code, r.capacity,
         coalesce(v.occupied, 0) AS occupied, coalesce(v.revenue, 0) AS revenue,
         (200 * 100 * coalesce(v.occupied, 0) + r.capacity) // (2 * r.capacity) AS rate_h
  FROM months m CROSS JOIN rooms_final r
  LEFT JOIN moves v ON v.m = m.m AND v.room_code = r.room_code),
fact_occupancy AS (
  SELECT CAST(strftime(m, '%Y%m%d') AS INTEGER) AS date_key, dorm_code, room_code,
         CAST(occupied AS INTEGER) AS occupied_beds, capacity AS room_capacity,
         CAST(greatest(capacity - occupied, 0) AS INTEGER) AS available_beds,
         CAST(rate_h AS DECIMAL(18,0)) / 100 AS occupancy_rate_raw,
         CAST(revenue AS DECIMAL(12,2)) AS monthly_revenue, rate_h
  FROM room_months WHERE rate_h < 100000),
fact_maintenance AS (
  SELECT CAST(strftime(q.request_date, '%Y%m%d') AS INTEGER) AS date_key, r.dorm_code,
         q.room_code, q.staff_code, q.issue_type,
         CAST(count(*) AS INTEGER) AS requests_count,
         CAST(count(*) FILTER (WHERE q.maintenance_status = 'Completed') AS INTEGER)
           AS completed_requests,
         CAST(sum(q.repair_cost) AS DECIMAL(12,2)) AS repair_cost,
         CASE WHEN count(q.completed_date) > 0 THEN
           CAST((200 * sum(q.completed_date - q.request_date) + count(q.completed_date))
                // (2 * count(q.completed_date)) AS DECIMAL(18,0)) / 100 END AS days_raw,
         CASE WHEN count(q.completed_date) > 0 THEN
           (200 * sum(q.completed_date - q.request_date) + count(q.completed_date))
                // (2 * count(q.completed_date)) END AS days_h
  FROM maintenance_requests_final q JOIN rooms_final r ON q.room_code = r.room_code
  GROUP BY q.request_date, r.dorm_code, q.room_code, q.staff_code, q.issue_type),
bridge AS (
  SELECT d.room_code, f.feature_code FROM dim_room d
  JOIN dim_feature f ON f.feature_code IN ('WIFI', 'DESK') WHERE d.is_current)"""


def _warehouse(body: str) -> str:
    return _with(WAREHOUSE_CTES + ",\n" + body)


BUILD_DIM_DATE = _warehouse("out AS (SELECT * FROM dim_date)\nSELECT * FROM out")
BUILD_DIM_DORMITORY = _warehouse("out AS (SELECT * FROM dim_dormitory)\nSELECT * FROM out")
BUILD_DIM_STAFF = _warehouse("out AS (SELECT * FROM dim_staff)\nSELECT * FROM out")
BUILD_DIM_FEATURE = _warehouse("out AS (SELECT * FROM dim_feature)\nSELECT * FROM out")
BUILD_FACT_OCCUPANCY = _warehouse(
    "out AS (SELECT date_key, dorm_code, room_code, occupied_beds, room_capacity, "
    "available_beds, CAST(occupancy_rate_raw AS DECIMAL(5,2)) AS occupancy_rate, "
    "monthly_revenue FROM fact_occupancy)\nSELECT * FROM out")
BUILD_FACT_MAINTENANCE = _warehouse(
    "out AS (SELECT date_key, dorm_code, room_code, staff_code, issue_type, requests_count, "
    "completed_requests, repair_cost, CAST(days_raw AS DECIMAL(10,2)) AS avg_completion_days "
    "FROM fact_maintenance)\nSELECT * FROM out")
BUILD_BRIDGE_ROOM_FEATURE = _warehouse("out AS (SELECT * FROM bridge)\nSELECT * FROM out")

REFRESH_WAREHOUSE = _warehouse(
    "out AS (" + " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
        for n, t in [("dim_date", "dim_date"), ("dim_dormitory", "dim_dormitory"),
                     ("dim_room", "dim_room"), ("dim_staff", "dim_staff"),
                     ("dim_feature", "dim_feature"), ("fact_occupancy", "fact_occupancy"),
                     ("fact_maintenance", "fact_maintenance"),
                     ("bridge_room_feature", "bridge")])
    + ")\nSELECT * FROM out")

_OCCUPANCY_GROUPS = """
occ AS (
  SELECT f.date_key, d.dorm_name, sum(f.occupied_beds) AS beds, sum(f.room_capacity) AS cap,
         sum(f.rate_h) AS rate_sum, count(*) AS n, sum(f.monthly_revenue) AS revenue
  FROM fact_occupancy f JOIN dim_dormitory d ON f.dorm_code = d.dorm_code GROUP BY ALL),
occ_out AS (
  SELECT strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS full_date, dorm_name,
         CAST(beds AS BIGINT) AS occupied_beds, CAST(cap AS BIGINT) AS room_capacity,
         CAST(CAST((2 * rate_sum + n) // (2 * n) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2))
           AS avg_occupancy_rate,
         CAST(revenue AS DECIMAL(22,2)) AS monthly_revenue
  FROM occ)"""

MONTHLY_OCCUPANCY = _warehouse(
    _OCCUPANCY_GROUPS.lstrip("\n") + """,
out AS (SELECT CAST(year(full_date) AS INTEGER) AS year_number,
        CAST(month(full_date) AS INTEGER) AS month_number, dorm_name, occupied_beds,
        room_capacity, avg_occupancy_rate, monthly_revenue FROM occ_out)
SELECT * FROM out ORDER BY year_number, month_number, dorm_name""")

OCCUPANCY_VIEW = _warehouse(
    _OCCUPANCY_GROUPS.lstrip("\n") + """,
out AS (SELECT full_date, CAST(month(full_date) AS INTEGER) AS month_number,
        CAST(year(full_date) AS INTEGER) AS year_number, dorm_name, occupied_beds,
        room_capacity, avg_occupancy_rate, monthly_revenue FROM occ_out)
SELECT * FROM out""")

_MAINTENANCE_GROUPS = """
mg AS (
  SELECT {keys}, CAST(sum(f.requests_count) AS BIGINT) AS requests_count,
         CAST(sum(f.completed_requests) AS BIGINT) AS completed_requests,
         CAST(sum(f.repair_cost) AS DECIMAL(22,2)) AS repair_cost,
         CASE WHEN count(f.days_h) > 0 THEN CAST(CAST((2 * sum(f.days_h) + count(f.days_h))
              // (2 * count(f.days_h)) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) END
           AS avg_completion_days
  FROM fact_maintenance f JOIN dim_dormitory d ON f.dorm_code = d.dorm_code
  GROUP BY {keys})"""

MAINTENANCE_COST = _warehouse(
    _MAINTENANCE_GROUPS.format(keys="d.dorm_name, f.issue_type").lstrip("\n")
    + ",\nout AS (SELECT dorm_name, issue_type, requests_count, completed_requests, "
      "repair_cost, avg_completion_days FROM mg)\nSELECT * FROM out")

MAINTENANCE_VIEW = _warehouse(
    _MAINTENANCE_GROUPS.format(keys="f.date_key, d.dorm_name, f.issue_type").lstrip("\n")
    + ",\nout AS (SELECT strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS full_date, "
      "CAST(month(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS INTEGER) AS month_number, "
      "CAST(year(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS INTEGER) AS year_number, "
      "dorm_name, issue_type, requests_count, completed_requests, repair_cost, "
      "avg_completion_days FROM mg)\nSELECT * FROM out")

ROOM_FEATURES = _warehouse(
    "out AS (SELECT d.room_code, d.room_type_name, "
    "string_agg(f.feature_name, ', ' ORDER BY f.feature_name) AS features "
    "FROM dim_room d JOIN bridge b ON b.room_code = d.room_code "
    "JOIN dim_feature f ON f.feature_code = b.feature_code WHERE d.is_current "
    "GROUP BY d.room_code, d.room_type_name)\nSELECT * FROM out")

OVERBOOKED_ROOM_MONTHS = _warehouse(
    "out AS (SELECT CAST(strftime(m, '%Y%m%d') AS INTEGER) AS date_key, dorm_code, room_code, "
    "CAST(occupied AS INTEGER) AS occupied_beds, capacity AS room_capacity, "
    "rate_h >= 100000 AS overflow FROM room_months WHERE occupied > capacity)\n"
    "SELECT * FROM out")

CURRENT_OCCUPANCY = _with("""
active AS (
  SELECT * FROM room_assignments_final
  WHERE assigned_from <= DATE '2024-03-15' AND DATE '2024-03-15' <= assigned_to),
pairs AS (
  SELECT d.dorm_name, r.room_type_name, r.room_code, a.assignment_code, r.capacity
  FROM rooms_final r JOIN dormitories_final d ON r.dorm_code = d.dorm_code
  JOIN room_types_final t ON t.room_type_name = r.room_type_name
  LEFT JOIN active a ON a.room_code = r.room_code),
out AS (
  SELECT dorm_name, room_type_name, CAST(count(DISTINCT room_code) AS BIGINT) AS rooms_count,
         CAST(count(assignment_code) AS BIGINT) AS active_assignments,
         CAST(sum(capacity) AS BIGINT) AS total_beds
  FROM pairs GROUP BY ALL)
SELECT * FROM out""")

PAYMENTS_BY_MONTH = _with("""
out AS (
  SELECT payment_month, payment_status, CAST(count(*) AS BIGINT) AS payments_count,
         CAST(sum(amount_paid) AS DECIMAL(22,2)) AS total_amount
  FROM payments_final GROUP BY ALL)
SELECT * FROM out""")

MAINTENANCE_COMPLETION = _with("""
out AS (
  SELECT issue_type, CAST(count(*) AS BIGINT) AS requests_count,
         CAST(count(*) FILTER (WHERE maintenance_status = 'Completed') AS BIGINT)
           AS completed_requests,
         CASE WHEN count(completed_date) > 0 THEN CAST(CAST(
           (200 * sum(completed_date - request_date) + count(completed_date))
           // (2 * count(completed_date)) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) END
           AS avg_completion_days
  FROM maintenance_requests_final GROUP BY issue_type)
SELECT * FROM out""")

SYNC_MAINTENANCE_REQUESTS = _with("""
out AS (
  SELECT CAST(id AS BIGINT) AS maintenance_id, * EXCLUDE (id) FROM maintenance_requests_final m
  WHERE m.maintenance_code IN (
    SELECT maintenance_code FROM housing_events
    WHERE row_type = 'maintenance' AND feed_date >= DATE '2024-01-03'))
SELECT * FROM out""")

# --- feed audits (no load needed) -------------------------------------------

ROUTE_EVENTS = """
SELECT row_type AS route,
       CASE WHEN row_type = 'assignment' THEN application_code ELSE maintenance_code END
         AS record_code,
       feed_date
FROM housing_events WHERE row_type IN ('assignment', 'maintenance')"""

LATE_DELIVERY_ROWS = """
WITH t AS (
  SELECT row_type AS route, feed_date,
         CASE WHEN row_type = 'assignment'
              THEN CASE WHEN payment_code IS NOT NULL THEN payment_month ELSE application_date END
              ELSE coalesce(completed_date, request_date) END AS event_date
  FROM housing_events WHERE row_type IN ('assignment', 'maintenance'))
SELECT route,
       CAST((year(feed_date) * 12 + month(feed_date))
            - (year(event_date) * 12 + month(event_date)) AS INTEGER) AS lag_months,
       CAST(count(*) AS BIGINT) AS rows
FROM t WHERE event_date IS NOT NULL GROUP BY ALL"""

DEDUPE_FEED_RESENDS = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, feed_date, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS resent_rows
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY feed_date"""
    for t in ["student_feed", "dorm_feed", "room_feed", "staff_feed", "housing_events"])

CHECK_ROW_RULES = """
SELECT 'students_study_year' AS rule_name,
       CAST(count(*) FILTER (WHERE NOT coalesce(study_year BETWEEN 1 AND 6, TRUE)) AS BIGINT)
         AS violating_rows FROM student_feed
UNION ALL SELECT 'rooms_floor', count(*) FILTER (WHERE floor_number <= 0) FROM room_feed
UNION ALL SELECT 'rooms_capacity', count(*) FILTER (WHERE capacity <= 0) FROM room_feed
UNION ALL SELECT 'room_types_capacity', count(*) FILTER (WHERE capacity <= 0) FROM room_feed
UNION ALL SELECT 'rooms_price', count(*) FILTER (WHERE monthly_price < 0) FROM room_feed
UNION ALL SELECT 'rooms_status',
  count(*) FILTER (WHERE room_status NOT IN ('Available', 'Maintenance')) FROM room_feed
UNION ALL SELECT 'applications_status', count(*) FILTER (
  WHERE application_status NOT IN ('Approved', 'Rejected', 'Pending'))
  FROM housing_events WHERE row_type = 'assignment'
UNION ALL SELECT 'assignments_dates', count(*) FILTER (WHERE assigned_to < assigned_from)
  FROM housing_events WHERE row_type = 'assignment'
UNION ALL SELECT 'payments_amount', count(*) FILTER (WHERE amount_paid < 0)
  FROM housing_events WHERE row_type = 'assignment'
UNION ALL SELECT 'payments_status', count(*) FILTER (
  WHERE payment_status NOT IN ('Paid', 'Pending'))
  FROM housing_events WHERE row_type = 'assignment'
UNION ALL SELECT 'maintenance_status', count(*) FILTER (
  WHERE maintenance_status NOT IN ('Open', 'Completed'))
  FROM housing_events WHERE row_type = 'maintenance'
UNION ALL SELECT 'maintenance_cost', count(*) FILTER (WHERE repair_cost < 0)
  FROM housing_events WHERE row_type = 'maintenance'
UNION ALL SELECT 'maintenance_dates', count(*) FILTER (WHERE completed_date < request_date)
  FROM housing_events WHERE row_type = 'maintenance'"""

_ORPHAN = """SELECT '{t}' AS table_name, '{c}' AS column_name,
  CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT x.{c}) AS BIGINT) AS orphan_values
FROM (SELECT {c} FROM {t} {w}) x
WHERE x.{c} IS NOT NULL AND x.{c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""

_A = "WHERE row_type = 'assignment'"
_M = "WHERE row_type = 'maintenance'"
CHECK_FOREIGN_KEYS = " UNION ALL ".join(_ORPHAN.format(t=t, c=c, w=w, p=p, pc=pc) for t, c, w, p, pc in [
    ("room_feed", "dorm_code", "", "dorm_feed", "dorm_code"),
    ("staff_feed", "dorm_code", "", "dorm_feed", "dorm_code"),
    ("housing_events", "student_code", _A, "student_feed", "student_code"),
    ("housing_events", "preferred_room_type", _A, "room_feed", "room_type_name"),
    ("housing_events", "room_code", _A, "room_feed", "room_code"),
    ("housing_events", "assigned_by_staff_code", _A, "staff_feed", "staff_code"),
    ("housing_events", "reported_room_code", _M, "room_feed", "room_code"),
    ("housing_events", "reported_by_student_code", _M, "student_feed", "student_code"),
    ("housing_events", "maintenance_staff_code", _M, "staff_feed", "staff_code"),
])

_BATCH = """SELECT '{name}' AS table_name, feed_date, {code} AS code,
  CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT DISTINCT feed_date, {code}, {cols} FROM {src} WHERE {code} IS NOT NULL {extra})
GROUP BY feed_date, {code} HAVING count(*) > 1"""

CHECK_BATCH_KEYS = " UNION ALL ".join(_BATCH.format(**k) for k in [
    dict(name="students", code="student_code", src="student_feed", extra="",
         cols="first_name, last_name, email, phone, study_program, study_year, enrolled_at"),
    dict(name="dormitories", code="dorm_code", src="dorm_feed", extra="",
         cols="dorm_name, city, address, district"),
    dict(name="staff", code="staff_code", src="staff_feed", extra="",
         cols="first_name, last_name, position_name, dorm_code, phone"),
    dict(name="rooms", code="room_code", src="room_feed", extra="",
         cols="dorm_code, room_type_name, floor_number, capacity, monthly_price, room_status, "
              "feature_codes"),
    dict(name="room_types", code="room_type_name", src="room_feed",
         extra="AND capacity IS NOT NULL", cols="capacity"),
    dict(name="applications", code="application_code", src="housing_events",
         extra="AND row_type = 'assignment'",
         cols="student_code, preferred_room_type, application_date, application_status"),
    dict(name="room_assignments", code="assignment_code", src="housing_events",
         extra="AND row_type = 'assignment'",
         cols="application_code, room_code, assigned_from, assigned_to, assigned_by_staff_code"),
    dict(name="payments", code="payment_code", src="housing_events",
         extra="AND row_type = 'assignment'",
         cols="assignment_code, payment_month, amount_paid, payment_status"),
    dict(name="maintenance_requests", code="maintenance_code", src="housing_events",
         extra="AND row_type = 'maintenance'",
         cols="reported_by_student_code, reported_room_code, issue_type, request_date, "
              "completed_date, maintenance_status, repair_cost, maintenance_staff_code"),
])

CHECK_UNIQUE = _with("out AS (" + " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
  CAST(count(*) AS BIGINT) AS duplicated_values, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_involved
FROM (SELECT {c}, count(*) AS n FROM {t}_final WHERE {c} IS NOT NULL GROUP BY {c}
      HAVING count(*) > 1)"""
    for t, c in [("students", "student_code"), ("students", "email"), ("students", "phone"),
                 ("dormitories", "dorm_code"), ("room_types", "room_type_name"),
                 ("rooms", "room_code"), ("staff", "staff_code"), ("staff", "phone"),
                 ("applications", "application_code"),
                 ("room_assignments", "assignment_code"),
                 ("room_assignments", "application_code"),
                 ("payments", "payment_code"), ("maintenance_requests", "maintenance_code")])
    + ")\nSELECT * FROM out")


# --- stays and reconciliation -------------------------------------------------

# Every stay is expanded into days here.
BED_DAY_OCCUPANCY = _with("""
homes AS (SELECT r.room_code, r.capacity, d.dorm_name FROM rooms_final r JOIN dormitories_final d USING (dorm_code)),
days AS (
  SELECT room_code, CAST(unnest(generate_series(assigned_from::TIMESTAMP, assigned_to::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day
  FROM room_assignments_final),
levels AS (SELECT room_code, day, count(*) AS n FROM days GROUP BY ALL),
used AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, dorm_name, sum(n) AS stay_days,
         sum(greatest(n - capacity, 0)) AS excess_days
  FROM levels JOIN homes USING (room_code) GROUP BY ALL),
beds AS (SELECT dorm_name, sum(capacity) AS beds FROM homes GROUP BY dorm_name),
sized AS (SELECT *, CAST(beds * day(last_day(month)) AS BIGINT) AS bed_days FROM used JOIN beds USING (dorm_name))
SELECT month, dorm_name, CAST(stay_days AS BIGINT) AS stay_days, CAST(excess_days AS BIGINT) AS excess_days, bed_days,
       CAST(CAST((20000 * (stay_days - excess_days) + bed_days) // (2 * bed_days) AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2)) AS occupancy_rate
FROM sized""")

ALLOCATE_ROOMS = _with("""
as_of AS (SELECT max(feed_date) AS day FROM housing_events),
active AS (SELECT a.* FROM room_assignments_final a, as_of WHERE assigned_from <= day AND assigned_to >= day),
waiting AS (
  SELECT *, row_number() OVER (PARTITION BY student_code ORDER BY application_date DESC, application_code DESC) AS last
  FROM applications_final, as_of
  WHERE application_status = 'Pending' AND application_date <= day
    AND application_code NOT IN (SELECT application_code FROM room_assignments_final)
    AND student_code NOT IN (SELECT p.student_code FROM applications_final p JOIN active USING (application_code))),
queue AS (
  SELECT student_code, application_code, preferred_room_type AS room_type_name,
         row_number() OVER (PARTITION BY preferred_room_type ORDER BY application_date, application_code) AS queue_position
  FROM waiting WHERE last = 1),
free AS (
  SELECT room_type_name, room_code, capacity - (SELECT count(*) FROM active a WHERE a.room_code = r.room_code) AS n
  FROM rooms_final r WHERE room_status = 'Available'),
beds AS (
  SELECT room_type_name, room_code, row_number() OVER (PARTITION BY room_type_name ORDER BY room_code) AS queue_position
  FROM (SELECT room_type_name, room_code, unnest(range(greatest(n, 0))) AS bed FROM free))
SELECT student_code, application_code, room_type_name, CAST(queue_position AS BIGINT) AS queue_position, room_code
FROM queue LEFT JOIN beds USING (room_type_name, queue_position)""")


def _fate(name: str, code: str) -> str:
    """The fate of each row of one table, judged row by row."""
    return f"""SELECT '{name}' AS table_name, r.feed_date, CASE
      WHEN r.missing IS NOT NULL THEN 'unresolved'
      WHEN r.broken OR k.feed_date IS NULL THEN 'quarantined'
      WHEN k.feed_date = (SELECT max(feed_date) FROM {name}_kept l WHERE l.{code} = r.{code}) THEN 'current'
      ELSE 'superseded' END AS fate
    FROM {name}_rows r LEFT JOIN {name}_kept k ON k.{code} = r.{code} AND k.feed_date = r.feed_date"""


_CODES = {"students": "student_code", "dormitories": "dorm_code", "room_types": "room_type_name", "rooms": "room_code",
          "staff": "staff_code", "applications": "application_code", "room_assignments": "assignment_code",
          "payments": "payment_code", "maintenance_requests": "maintenance_code"}

RECONCILE_LOAD = _with("fates AS (" + "\n    UNION ALL ".join(_fate(name, code) for name, code in _CODES.items()) + """
    UNION ALL SELECT 'payments', feed_date, 'unresolved' FROM housing_events WHERE row_type = 'assignment' AND assignment_code IS NULL
    UNION ALL SELECT 'none', feed_date, 'ignored' FROM housing_events
      WHERE row_type IS NULL OR row_type NOT IN ('assignment', 'maintenance'))
SELECT table_name, feed_date, fate, CAST(count(*) AS BIGINT) AS rows FROM fates GROUP BY ALL""")
