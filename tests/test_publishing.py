"""Publishing a warehouse, refreshing it again, and loading deliveries from CSV files, on made-up rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.plans import publishing
from lodgeflow.plans import warehouse as wh
from tests.test_warehouse_example import AS_OF, _ops

d = dt.date


@pytest.fixture(scope="module")
def warehouse(spark):
    from lodgeflow.session import scratch_location
    return wh.refresh_warehouse(_ops(spark), AS_OF, scratch_location(spark, "warehouse")).tables


def broken(tables):
    return {(r.table_name, r.rule): r.violating_rows for r in publishing.check_warehouse(tables).collect() if r.violating_rows}


def test_each_rule_of_a_finished_warehouse(warehouse):
    assert publishing.check_warehouse(warehouse).count() == 25 and broken(warehouse) == {}
    rooms = warehouse["dim_room"]
    assert broken(warehouse | {"dim_room": rooms.unionByName(rooms.filter("room_code = 'R101'"))}) == {("dim_room", "unique"): 2}
    closed = rooms.filter("room_code = 'R101'").withColumn("is_current", F.lit(False)).withColumn("effective_end_date", F.lit(AS_OF))
    assert broken(warehouse | {"dim_room": rooms.unionByName(closed)}) == {}
    # R201 has one repair row, one row in each month of the grid, and two features.
    months = warehouse["fact_occupancy"].filter("room_code = 'R201'").count()
    assert broken(warehouse | {"dim_room": rooms.filter("room_code <> 'R201'")}) == {
        ("fact_occupancy", "references dim_room"): months, ("fact_maintenance", "references dim_room"): 1, ("bridge_room_feature", "references dim_room"): 2}
    assert broken(warehouse | {"dim_dormitory": warehouse["dim_dormitory"].withColumn("city", F.lit(None).cast("string"))}) == {("dim_dormitory", "not_null"): 2}


def test_a_damaged_warehouse_is_never_published(spark, warehouse, scratch):
    with pytest.raises(LookupError):
        publishing.published(spark, scratch)
    publishing.publish(warehouse, scratch)
    with pytest.raises(publishing.InvalidWarehouse, match="dim_staff"):
        publishing.publish(warehouse | {"dim_staff": warehouse["dim_staff"].limit(1)}, scratch)
    assert publishing.published(spark, scratch)["dim_staff"].count() == 2


@pytest.mark.parametrize("table, column, value", [("payments", "amount_paid", D("-1")), ("maintenance_requests", "maintenance_status", "Lost"),
                                                  ("room_assignments", "assigned_to", d(2000, 1, 1))])
def test_refresh_refuses_rows_that_break_a_rule(spark, scratch, table, column, value):
    ops = _ops(spark)
    ops[table] = ops[table].withColumn(column, F.lit(value).cast(ops[table].schema[column].dataType))
    with pytest.raises(wh.InvalidInput, match=f"{table} break a rule"):
        wh.refresh_warehouse(ops, AS_OF, scratch)


def csv_file(folder, name, rows):
    folder.mkdir(exist_ok=True)
    columns = [f.name for f in schemas.FEEDS[name] if f.name != "feed_date"]
    path = folder / f"{name}.csv"
    path.write_text("\n".join([",".join(columns), *rows, ""]), encoding="utf-8", newline="")
    return str(path)
