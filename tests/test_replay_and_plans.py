"""Room-version replay against one refresh per delivery; plan shape checks."""

import os

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators.merge import scd2_apply
from lodgeflow.plans import warehouse as wh
from lodgeflow.plans.operational import select_deliveries
from lodgeflow.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def small(spark):
    from lodgeflow.session import scratch_location
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return Pipeline(spark, folder, scratch_location(spark, "replay"))


def test_replay_equals_refresh_after_every_delivery(spark, small, scratch):
    ops = small.operational()
    rooms, dorms = ops.outcomes["rooms"].history, ops.outcomes["dormitories"].history
    replay = small.room_replay()
    dates = sorted({r[0] for r in rooms.select("feed_date").union(
        dorms.select("feed_date")).distinct().collect()})
    dim = wh.empty_table(spark, "dim_room")
    for i, day in enumerate(dates):
        source = wh.room_versions_source(wh.rooms_as_of(rooms, day), wh.dormitories_as_of(dorms, day))
        dim = scd2_apply(dim, source, "room_code", wh.ROOM_TRACKED, day, "room_key",
                         f"{scratch}/{i}/keys")
        dim.write.parquet(f"{scratch}/{i}/dim")
        dim = spark.read.parquet(f"{scratch}/{i}/dim")
    assert sorted(dim.collect()) == sorted(replay.select(*dim.columns).collect())
    current = replay.filter("is_current").groupBy("room_code").count()
    assert current.filter("count > 1").count() == 0


def test_plans_have_no_python_udfs_and_push_filters(spark, small):
    w = small.warehouse()
    from lodgeflow.plans import reports
    plan = reports.monthly_occupancy(w["fact_occupancy"], w["dim_dormitory"])._jdf \
        .queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    feeds = select_deliveries(small.feeds, through=__import__("datetime").date(2020, 1, 3))
    scan = feeds["housing_events"].select("feed_date", "row_type")._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(feed_date), LessThanOrEqual(feed_date" in scan
    assert "ReadSchema: struct<row_type:string,feed_date:date>" in scan


def test_a_table_loads_with_its_parents_alone(spark, scratch):
    pipeline = Pipeline(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), scratch)
    events = pipeline.feeds.pop("housing_events")
    assert set(pipeline.operational("students").tables) == {"students"}
    rooms = pipeline.operational("rooms")
    assert set(rooms.tables) == {"dormitories", "room_types", "rooms"} and not rooms.table("rooms").isEmpty()
    pipeline.feeds["housing_events"] = events
    payments = pipeline.operational("payments")
    assert "maintenance_requests" not in payments.tables and not payments.table("payments").isEmpty()


def test_a_warehouse_table_is_built_from_its_sources_alone(spark, small, scratch):
    pipeline = Pipeline(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), scratch)
    events = pipeline.feeds.pop("housing_events")
    day = small.last_delivery()
    part = pipeline.warehouse(day, "bridge_room_feature")
    assert set(part.tables) == {"dim_room", "dim_feature", "bridge_room_feature"} and part.overflow is None
    pipeline.feeds["housing_events"] = events
    whole, expected = pipeline.warehouse(day), small.warehouse(day)
    assert whole["dim_room"].inputFiles() == part["dim_room"].inputFiles()
    for name, table in expected.tables.items():
        assert sorted(table.collect(), key=str) == sorted(whole[name].collect(), key=str), name
    assert sorted(whole.overflow.collect(), key=str) == sorted(expected.overflow.collect(), key=str)


def test_students_are_loaded_once_each(spark, small):
    ops = small.operational()
    loaded = ops.table("students").count()
    assert loaded == ops.table("students").select(F.countDistinct("student_code")).first()[0]
    assert loaded > 0
