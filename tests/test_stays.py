"""Stay reports on small made-up tables, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from lodgeflow.operators.intervals import as_of_join, levels
from lodgeflow.operators.keys import number_within
from lodgeflow.plans import stays

d = dt.date
ASSIGNMENT = "assignment_code string, application_code string, room_code string, assigned_from date, assigned_to date"
ROOM = "room_code string, dorm_code string, room_type_name string, capacity int, room_status string"


def test_levels_and_bed_days(spark):
    rows = [("A1", "P1", "R1", d(2024, 1, 30), d(2024, 2, 2)), ("A2", "P2", "R1", d(2024, 2, 2), d(2024, 2, 2)),
            ("A3", "P3", "R2", d(2024, 2, 29), d(2024, 2, 29))]
    frame = spark.createDataFrame(rows, ASSIGNMENT)
    found = sorted(tuple(r) for r in levels(frame, "room_code", "assigned_from", "assigned_to").collect())
    assert found == [("R1", d(2024, 1, 30), d(2024, 2, 2), 1), ("R1", d(2024, 2, 2), d(2024, 2, 3), 2), ("R2", d(2024, 2, 29), d(2024, 3, 1), 1)]
    rooms = spark.createDataFrame([("R1", "D1", "Single", 1, "Available"), ("R2", "D2", "Single", 1, "Maintenance"), ("R3", "D1", "Twin", 2, "")], ROOM)
    homes = spark.createDataFrame([("D1", "Alpha"), ("D2", "Alpha")], "dorm_code string, dorm_name string")
    report = sorted(tuple(r) for r in stays.bed_day_occupancy(rooms, homes, frame).collect())
    # Four beds: 124 bed days in January, 116 in February of a leap year.
    assert report == [(d(2024, 1, 1), "Alpha", 2, 0, 124, D("1.61")), (d(2024, 2, 1), "Alpha", 4, 1, 116, D("2.59"))]


def test_last_row_is_carried_forward(spark):
    left = spark.createDataFrame([("k", 1, d(2024, 1, 1)), ("k", 2, d(2024, 1, 5)), ("k", 3, d(2024, 1, 5)), ("k", 4, d(2023, 1, 1)), ("x", 5, d(2024, 1, 1)),
                                  ("k", 6, None)], "key string, id int, day date")
    right = spark.createDataFrame([("k", d(2024, 1, 1), "a"), ("k", d(2024, 1, 4), None), ("k", d(2024, 1, 6), "c")], "key string, since date, value string")
    found = as_of_join(left, right, "key", "day", "since", ["since", "value"])
    assert sorted((r.id, r.since, r.value) for r in found.collect()) == [
        (1, d(2024, 1, 1), "a"), (2, d(2024, 1, 4), None), (3, d(2024, 1, 4), None), (4, None, None), (5, None, None), (6, None, None)]


def test_stays_keep_the_terms_of_their_time(spark):
    versions = spark.createDataFrame(
        [("R1", "Alpha", "Single", 1, D("100"), d(2024, 1, 1), d(2024, 5, 31), False), ("R1", "Alpha", "Single", 1, D("150"), d(2024, 6, 1), None, True)],
        "room_code string, dorm_name string, room_type_name string, capacity int, monthly_price decimal(10,2), effective_start_date date, "
        "effective_end_date date, is_current boolean")
    days = [d(2023, 12, 31), d(2024, 1, 1), d(2024, 5, 31), d(2024, 6, 1)]
    frame = spark.createDataFrame([(f"A{k}", "P", "R1", day, day) for k, day in enumerate(days)], ASSIGNMENT)
    found = stays.stays_by_room_version(frame, versions).orderBy("assignment_code").collect()
    assert [r.monthly_price for r in found] == [None, D("100"), D("100"), D("150")]
    assert [r.dorm_name for r in found] == [None, "Alpha", "Alpha", "Alpha"] and {r.current_price for r in found} == {D("150")}


def test_earliest_applications_get_the_free_beds(spark, scratch):
    waiting = [("P1", "S1", "Twin", d(2024, 1, 3), "Pending"), ("P2", "S2", "Twin", d(2024, 1, 2), "Pending"), ("P3", "S3", "Twin", d(2024, 1, 2), "Pending"),
               ("P4", "S4", "Single", d(2024, 1, 1), "Pending"), ("P5", "S1", "Single", d(2024, 1, 1), "Pending"), ("P6", "S6", "Twin", d(2024, 1, 1), "Rejected"),
               ("P7", "S7", "Twin", d(2024, 1, 1), "Approved"), ("P8", "S7", "Twin", d(2024, 1, 1), "Pending"), ("P9", "S9", "Twin", d(2024, 3, 1), "Pending")]
    applications = spark.createDataFrame(waiting, "application_code string, student_code string, preferred_room_type string, application_date date, "
                                         "application_status string")
    assignments = spark.createDataFrame([("A1", "P7", "R1", d(2024, 1, 1), d(2024, 3, 1))], ASSIGNMENT)
    rooms = spark.createDataFrame([("R1", "D", "Twin", 2, "Available"), ("R2", "D", "Twin", 1, "Available"), ("R3", "D", "Twin", 2, "Maintenance")], ROOM)
    found = stays.allocate_rooms(applications, assignments, rooms, d(2024, 2, 1), scratch).collect()
    assert sorted(tuple(r) for r in found if r.room_code) == [("S2", "P2", "Twin", 1, "R1"), ("S3", "P3", "Twin", 2, "R2")]
    assert sorted(tuple(r) for r in found if not r.room_code) == [("S1", "P1", "Twin", 3, None), ("S4", "P4", "Single", 1, None)]


def test_numbers_within_a_group_that_holds_nearly_all_rows(spark, scratch):
    frame = spark.range(5000).selectExpr("if(id % 1000 = 0, 'b', 'a') AS kind", "id").repartition(7)
    found = number_within(frame, "kind", ["id"], "n", scratch).collect()
    for kind in "ab":
        rows = sorted((r.id, r.n) for r in found if r.kind == kind)
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))
