"""Tables in parts: which files a delivery writes anew, and what readers see."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.plans.operational import load_operational
from lodgeflow.session import scratch_location
from lodgeflow.sources import parts as parts_module
from lodgeflow.sources.parts import PartitionedTables

JAN, FEB = dt.date(2024, 1, 3), dt.date(2024, 2, 3)


def frames(spark, dorms=(), rooms=(), students=()):
    # Made-up deliveries; the other feeds are empty.
    rows = {
        "dorm_feed": [{"feed_date": day, "dorm_code": code, "dorm_name": name, "city": "City", "address": "Street 1", "district": "North"} for day, code, name in dorms],
        "room_feed": [{"feed_date": day, "room_code": code, "dorm_code": dorm, "room_type_name": "Solo", "floor_number": 1, "capacity": 1,
                       "monthly_price": price, "room_status": "Available"} for day, code, dorm, price in rooms],
        "student_feed": [{"feed_date": day, "student_code": code, "first_name": name, "last_name": "L", "email": f"{code}@example.org", "phone": code,
                          "study_program": "Law", "study_year": 1, "enrolled_at": dt.date(2023, 9, 1)} for day, code, name in students]}
    return {name: spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows.get(name, [])], schema)
            for name, schema in schemas.FEEDS.items()}


def content(tables):
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in tables.items()}


def folders(store):
    return {(r.table_name, r.part): r.folder for r in store.manifest()}


def report(df):
    return {r.table_name: (r.row_count, r.changed_rows, r.rewritten_parts) for r in df.collect()}


@pytest.fixture(scope="module")
def first(spark):
    feeds = frames(spark, dorms=[(JAN, "D1", "Alpha"), (JAN, "D2", "Beta")], rooms=[(JAN, f"R{k}", "D1", D(100)) for k in range(30)],
                   students=[(JAN, f"S{k}", "Ann") for k in range(40)])
    return feeds, load_operational(feeds, scratch_location(spark, "first")).tables


def test_one_new_student_rewrites_one_part(spark, scratch, first):
    store = PartitionedTables(spark, scratch)
    with pytest.raises(LookupError):
        store.apply(first[0])
    store.create(first[1], parts=8)
    assert content(store.tables()) == content(first[1])
    before = folders(store)
    delivery = frames(spark, students=[(FEB, "S99", "Bo"), (FEB, "S1", "Ann"), (FEB, "S2", None)])
    done = report(store.apply(delivery))
    assert done.pop("students") == (41, 1, 1)
    assert all((changed, parts) == (0, 0) for _, changed, parts in done.values()) and done["rooms"][0] == 30
    after = folders(store)
    assert sum(before.get(part) != folder for part, folder in after.items()) == 1
    assert [r.student_id for r in store.tables()["students"].filter("student_code = 'S99'").collect()] == [41]
    assert report(store.apply(delivery))["students"] == (41, 0, 0) and folders(store) == after


def test_tables_equal_a_load_of_all_deliveries(spark, scratch, first):
    store = PartitionedTables(spark, f"{scratch}/store")
    store.create(first[1], parts=8)
    # R0 and R7 change; R50 and R51 are new, the second in a dormitory that comes with it; R52's dormitory is unknown.
    delivery = frames(spark, dorms=[(FEB, "D3", "Gamma")], rooms=[
        (FEB, "R0", "D2", D(100)), (FEB, "R7", "D1", D(90)), (FEB, "R8", "D1", D(100)), (FEB, "R50", "D2", D(1)), (FEB, "R51", "D3", D(1)), (FEB, "R52", "D9", D(1))])
    done = report(store.apply(delivery))
    assert done["rooms"][:2] == (32, 4) and 1 <= done["rooms"][2] <= 4 and done["dormitories"] == (3, 1, 1)
    both = {name: df.unionByName(delivery[name]) for name, df in first[0].items()}
    assert content(store.tables()) == content(load_operational(both, f"{scratch}/whole").tables)


def test_a_failed_delivery_leaves_the_old_tables(spark, scratch, first, monkeypatch):
    store = PartitionedTables(spark, scratch)
    store.create(first[1], parts=4)
    before = folders(store)

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(parts_module.PartitionedTables, "_publish", fail)
    with pytest.raises(OSError):
        store.apply(frames(spark, students=[(FEB, "S99", "Bo")]))
    assert folders(store) == before and store.tables()["students"].filter(F.col("student_code") == "S99").isEmpty()
