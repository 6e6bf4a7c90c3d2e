"""Checks of a finished warehouse, and its publication in one step.

Readers follow a small log to the last published version.  A version is entered there
only after all checks have passed, so a damaged one is never seen and the version
before it stays readable.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.sources.store import path_exists

C = F.col

# What identifies a row; of a room, only one version may be current.
TABLE_KEYS = {
    "dim_date": ["date_key"], "dim_dormitory": ["dorm_code"], "dim_staff": ["staff_code"], "dim_room": ["room_code"],
    "dim_feature": ["feature_code"], "fact_occupancy": ["date_key", "room_code"],
    "fact_maintenance": ["date_key", "dorm_code", "room_code", "staff_code", "issue_type"],
    "bridge_room_feature": ["room_code", "feature_code"],
}
OPTIONAL_COLUMNS = {"effective_end_date", "avg_completion_days"}
REFERENCES = {
    "fact_occupancy": {"dim_date": "date_key", "dim_dormitory": "dorm_code", "dim_room": "room_code"},
    "fact_maintenance": {"dim_date": "date_key", "dim_dormitory": "dorm_code", "dim_room": "room_code", "dim_staff": "staff_code"},
    "bridge_room_feature": {"dim_room": "room_code", "dim_feature": "feature_code"},
}


class InvalidWarehouse(ValueError):
    """A warehouse that breaks its own rules."""


def check_warehouse(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that break each rule of the eight tables: (table_name, rule, violating_rows), zeros included.

    Every required column is filled, keys do not repeat, and references lead to a row.
    References are counted per value before they are looked up, so that a frequent value
    costs one row.  A null reference breaks the first rule only.
    """
    parts = []

    def add(table: str, rule: str, counted: DataFrame) -> None:
        parts.append(counted.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                    F.coalesce("n", F.lit(0)).cast("long").alias("violating_rows")))

    for table, keys in TABLE_KEYS.items():
        df = tables[table]
        empty = F.greatest(*[C(c).isNull() for c, _ in schemas.WAREHOUSE_COLUMNS[table] if c not in OPTIONAL_COLUMNS])
        add(table, "not_null", df.agg(F.count_if(empty).alias("n")))
        rows = df.filter("is_current") if table == "dim_room" else df
        add(table, "unique", rows.groupBy(*keys).agg(F.count("*").alias("rows")).filter("rows > 1").agg(F.sum("rows").alias("n")))
        for parent, column in REFERENCES.get(table, {}).items():
            values = df.filter(C(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
            missing = values.join(tables[parent].select(column), column, "left_anti")
            add(table, f"references {parent}", missing.agg(F.sum("rows").alias("n")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish(tables: dict[str, DataFrame], root: str) -> str:
    """Write the tables to a new folder under ``root`` and make it the published version.

    Raises ``InvalidWarehouse`` if a rule is broken; what was published before stays so.
    """
    spark = tables["dim_room"].sparkSession
    version = len(_versions(spark, root)) + 1
    location = f"{root}/version-{version}-{spark.sparkContext.applicationId}-{spark.sql('SELECT uuid()').first()[0]}"
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda name: tables[name].write.parquet(f"{location}/{name}"), TABLE_KEYS))
    # What is checked is what readers will see.
    broken = check_warehouse(_read(spark, location)).filter("violating_rows > 0").orderBy("table_name", "rule").collect()
    if broken:
        raise InvalidWarehouse("; ".join(f"{r.table_name}: {r.rule} ({r.violating_rows} rows)" for r in broken))
    spark.createDataFrame([(version, location)], "version long, location string").coalesce(1).write.mode("append").json(f"{root}/_published")
    return location


def _versions(spark: SparkSession, root: str) -> list:
    """All published versions: one short row each."""
    if not path_exists(spark, f"{root}/_published"):
        return []
    return sorted(spark.read.schema("version long, location string").json(f"{root}/_published").collect())


def _read(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return {name: spark.read.schema(schemas.warehouse_schema(name)).parquet(f"{location}/{name}") for name in TABLE_KEYS}


def published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the last published version."""
    versions = _versions(spark, root)
    if not versions:
        raise LookupError("no warehouse has been published")
    return _read(spark, versions[-1].location)
