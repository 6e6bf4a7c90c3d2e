import datetime as dt

from lodgeflow.operators.merge import delete_missing, insert_if_absent, scd2_apply, upsert

DIM = ("room_key long, room_code string, price int, effective_start_date date, "
       "effective_end_date date, is_current boolean")


def test_upsert_replaces_whole_rows_including_nulls(spark, scratch):
    target = spark.createDataFrame([(1, "A", 10, "x"), (2, "B", 20, "y")],
                                   "id long, k string, v int, w string")
    source = spark.createDataFrame([("B", None, "z"), ("C", 30, None)], "k string, v int, w string")
    out = upsert(target, source, ["k"], "id", f"{scratch}/ids", marker="origin")
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "A", 10, "x", "target"), (2, "B", None, "z", "source"), (3, "C", 30, None, "source")]
    again = upsert(out.drop("origin"), source, ["k"], "id", f"{scratch}/ids2")
    assert sorted(again.collect()) == sorted(out.drop("origin").collect())


def test_insert_if_absent_keeps_existing_rows_and_tolerates_repeats(spark):
    target = spark.createDataFrame([("A", 1)], "k string, v int")
    source = spark.createDataFrame([("A", 9), ("B", 2), ("B", 2)], "k string, v int")
    assert sorted(tuple(r) for r in insert_if_absent(target, source, ["k"]).collect()) == [
        ("A", 1), ("B", 2)]


def test_delete_missing_keeps_only_snapshot_codes(spark):
    target = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    snapshot = spark.createDataFrame([("B",), ("Z",)], "k string")
    assert [tuple(r) for r in delete_missing(target, snapshot, ["k"]).collect()] == [("B", 2)]
    empty = spark.createDataFrame([], "k string")
    assert delete_missing(target, empty, ["k"]).count() == 0


def test_scd2_same_day_change_ends_the_day_before_it_starts(spark, scratch):
    day = dt.date(2024, 4, 1)
    dim = spark.createDataFrame([], DIM)
    steps = [[("R1", 100), ("R2", 50)], [("R1", 110)], [("R1", 120), ("R2", 50)]]
    for i, rows in enumerate(steps):
        source = spark.createDataFrame(rows, "room_code string, price int")
        dim = scd2_apply(dim, source, "room_code", ["price"], day, "room_key", f"{scratch}/{i}")
        dim = spark.createDataFrame(dim.collect(), DIM)
    rows = sorted((r.room_code, r.price, r.effective_end_date, r.is_current) for r in dim.collect())
    assert rows == [("R1", 100, dt.date(2024, 3, 31), False),
                    ("R1", 110, dt.date(2024, 3, 31), False),
                    ("R1", 120, None, True), ("R2", 50, None, True)]
    assert len({r.room_key for r in dim.collect()}) == 4


def test_insert_if_absent_adds_a_new_key_once(spark):
    target = spark.createDataFrame([("a", 1, "x")], "code string, price int, note string")
    source = spark.createDataFrame([("a", 9, "y"), ("b", 3, "z"), ("b", 2, None), ("b", 2, "q")],
                                   "code string, price int, note string")
    rows = sorted(tuple(r) for r in insert_if_absent(target, source, ["code"]).collect())
    assert rows == [("a", 1, "x"), ("b", 2, None)]
