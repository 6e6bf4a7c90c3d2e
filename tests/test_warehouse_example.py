"""A hand-worked example: expected values follow from the rules, not from running them."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lodgeflow.plans import reports
from lodgeflow.plans import warehouse as wh
from lodgeflow.sources.store import path_exists

AS_OF = dt.date(2024, 2, 15)


def _ops(spark):
    # Made-up operational rows: two dormitories, three rooms, three stays, four requests.
    d = dt.date
    return {
        "dormitories": spark.createDataFrame(
            [(1, "D1", "Alpha", "C", "addr", "x"), (2, "D2", "Beta", "C", "addr", "y")],
            "dormitory_id long, dorm_code string, dorm_name string, city string, "
            "address string, district string"),
        "staff": spark.createDataFrame(
            [(1, "EMP1", "Ann", "Lee", "Maintenance", "D1", "+1"),
             (2, "EMP2", "Bo", "Ng", "Maintenance", "D2", "+2")],
            "staff_id long, staff_code string, first_name string, last_name string, "
            "position_name string, dorm_code string, phone string"),
        "rooms": spark.createDataFrame(
            [(1, "R101", "D1", "Solo", 1, 1, D("300.00"), "Available"),
             (2, "R102", "D1", "Trio", 1, 3, D("100.00"), "Available"),
             (3, "R201", "D2", "Trio", 2, 3, D("120.00"), "Maintenance")],
            "room_id long, room_code string, dorm_code string, room_type_name string, "
            "floor_number int, capacity int, monthly_price decimal(10,2), room_status string"),
        "applications": spark.createDataFrame(
            [(i, f"APP{i}", "ST", "Solo", day, "Approved") for i, day in
             [(1, d(2023, 12, 20)), (2, d(2023, 12, 20)), (3, d(2024, 2, 20)),
              (4, d(2024, 2, 21))]],
            "application_id long, application_code string, student_code string, "
            "preferred_room_type string, application_date date, application_status string"),
        "room_assignments": spark.createDataFrame(
            [(1, "ASG1", "APP1", "R101", "EMP1", d(2024, 1, 10), d(2024, 6, 30)),
             (2, "ASG2", "APP2", "R101", "EMP1", d(2024, 1, 20), d(2024, 2, 15)),
             (3, "ASG3", "APP3", "R102", "EMP1", d(2024, 3, 5), d(2024, 8, 31))],
            "assignment_id long, assignment_code string, application_code string, "
            "room_code string, staff_code string, assigned_from date, assigned_to date"),
        "payments": spark.createDataFrame(
            [(1, "PAY1", "ASG1", d(2024, 1, 1), D("300.00"), "Paid"),
             (2, "PAY2", "ASG2", d(2024, 1, 1), D("300.00"), "Pending"),
             (3, "PAY3", "ASG3", d(2024, 4, 1), D("100.00"), "Paid")],
            "payment_id long, payment_code string, assignment_code string, "
            "payment_month date, amount_paid decimal(10,2), payment_status string"),
        "maintenance_requests": spark.createDataFrame(
            [(1, "REQ1", "R101", "ST", "EMP1", "Plumbing", d(2024, 2, 1), d(2024, 2, 2),
              "Completed", D("10.00")),
             (2, "REQ2", "R101", "ST", "EMP1", "Plumbing", d(2024, 2, 1), d(2024, 2, 3),
              "Completed", D("20.00")),
             (3, "REQ3", "R102", "ST", "EMP1", "Plumbing", d(2024, 2, 5), d(2024, 2, 11),
              "Completed", D("30.00")),
             (4, "REQ4", "R201", "ST", "EMP2", "Heating", d(2024, 2, 5), None, "Open",
              D("0.00"))],
            "maintenance_id long, maintenance_code string, room_code string, "
            "student_code string, staff_code string, issue_type string, request_date date, "
            "completed_date date, maintenance_status string, repair_cost decimal(10,2)"),
    }


def test_worked_example(spark, scratch):
    ops = _ops(spark)
    w = wh.refresh_warehouse(ops, AS_OF, scratch)
    counts = {r.table_name: r.row_count for r in wh.summary(w).collect()}
    assert counts == {"dim_date": 10, "dim_dormitory": 2, "dim_room": 3, "dim_staff": 2,
                      "dim_feature": 3, "fact_occupancy": 6, "fact_maintenance": 3,
                      "bridge_room_feature": 6}
    occ = {(r.date_key, r.room_code): r for r in w["fact_occupancy"].collect()}
    jan = occ[(20240101, "R101")]
    assert (jan.occupied_beds, jan.room_capacity, jan.available_beds, jan.occupancy_rate,
            jan.monthly_revenue) == (2, 1, 0, D("200.00"), D("600.00"))
    mar = occ[(20240301, "R102")]
    assert (mar.occupied_beds, mar.available_beds, mar.occupancy_rate) == (1, 2, D("33.33"))

    r4 = [tuple(r) for r in reports.monthly_occupancy(w["fact_occupancy"],
                                                      w["dim_dormitory"]).collect()]
    assert r4 == [(2024, 1, "Alpha", 2, 4, D("100.00"), D("600.00")),
                  (2024, 1, "Beta", 0, 3, D("0.00"), D("0.00")),
                  (2024, 3, "Alpha", 1, 4, D("16.67"), D("100.00")),
                  (2024, 3, "Beta", 0, 3, D("0.00"), D("0.00"))]
    r5 = [tuple(r) for r in reports.maintenance_cost(w["fact_maintenance"],
                                                     w["dim_dormitory"]).collect()]
    assert r5 == [("Alpha", "Plumbing", 3, 3, D("60.00"), D("3.75")),
                  ("Beta", "Heating", 1, 0, D("0.00"), None)]
    r3 = [tuple(r) for r in reports.maintenance_completion(ops["maintenance_requests"]).collect()]
    assert r3 == [("Plumbing", 3, 3, D("3.00")), ("Heating", 1, 0, None)]
    r1 = [tuple(r) for r in reports.current_occupancy(
        ops["rooms"], ops["dormitories"], ops["room_assignments"], AS_OF).collect()]
    assert r1 == [("Alpha", "Solo", 1, 2, 2), ("Alpha", "Trio", 1, 0, 3), ("Beta", "Trio", 1, 0, 3)]
    r6 = {r.features for r in reports.room_features(w["dim_room"], w["bridge_room_feature"],
                                                    w["dim_feature"]).collect()}
    assert r6 == {"Desk, Wifi"}


def test_overflowing_rates_are_set_aside(spark, scratch):
    ops = _ops(spark)
    d = dt.date
    # Made-up overbooking: ten paid move-ins to the one-bed room in one month.
    extra = [(10 + i, f"X{i}", f"APP{i}", "R101", "EMP1", d(2024, 1, 5), d(2024, 1, 9))
             for i in range(10)]
    ops["room_assignments"] = ops["room_assignments"].unionByName(
        spark.createDataFrame(extra, ops["room_assignments"].schema))
    ops["payments"] = ops["payments"].unionByName(spark.createDataFrame(
        [(10 + i, f"XP{i}", f"X{i}", d(2024, 1, 1), D("1.00"), "Paid") for i in range(10)],
        ops["payments"].schema))
    w = wh.refresh_warehouse(ops, AS_OF, scratch)
    assert [(r.room_code, r.occupied_beds) for r in w.overflow.collect()] == [("R101", 12)]
    assert w["fact_occupancy"].filter("room_code = 'R101' AND date_key = 20240101").count() == 0


def test_damaged_input_is_refused_before_anything_is_written(spark, scratch):
    ops = _ops(spark)
    previous = wh.refresh_warehouse(ops, AS_OF, f"{scratch}/good")
    repeated = ops["rooms"].unionByName(ops["rooms"].filter("room_code = 'R101'").withColumn("room_id", F.lit(9).cast("long")))
    unknown = ops["rooms"].withColumn("dorm_code", F.when(F.col("room_code") == "R201", "D9").otherwise(F.col("dorm_code")))
    for rooms, message in [(repeated, "rooms.room_code is null or repeated"), (unknown, "rooms.dorm_code is not in dormitories")]:
        with pytest.raises(wh.InvalidInput, match=message):
            wh.refresh_warehouse({**ops, "rooms": rooms}, AS_OF, f"{scratch}/bad", previous.tables)
        assert not path_exists(spark, f"{scratch}/bad")
    assert previous["dim_room"].count() == 3


def test_a_second_refresh_keeps_keys_and_room_history(spark, scratch):
    ops = _ops(spark)
    first = wh.refresh_warehouse(ops, AS_OF, f"{scratch}/first")
    dearer = ops["rooms"].withColumn("monthly_price", F.when(F.col("room_code") == "R102", D("150.00")).otherwise(F.col("monthly_price"))
                                     .cast("decimal(10,2)"))
    later = AS_OF + dt.timedelta(days=30)
    second = wh.refresh_warehouse({**ops, "rooms": dearer}, later, f"{scratch}/second", first.tables)
    before = {r.room_code: r.room_key for r in first["dim_room"].collect()}
    after = {(r.room_code, r.is_current): (r.room_key, r.effective_end_date) for r in second["dim_room"].collect()}
    assert after["R101", True] == (before["R101"], None)
    assert after["R102", False] == (before["R102"], later - dt.timedelta(days=1))
    assert after["R102", True][0] == max(before.values()) + 1
