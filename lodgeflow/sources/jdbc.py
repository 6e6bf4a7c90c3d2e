"""Importing the operational tables from another relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow import schemas

# Each operational table and its numeric id column, used to split reads.
ID_COLUMNS = {
    "students": "student_id", "dormitories": "dormitory_id", "room_types": "room_type_id",
    "rooms": "room_id", "staff": "staff_id", "applications": "application_id",
    "room_assignments": "assignment_id", "payments": "payment_id",
    "maintenance_requests": "maintenance_id",
}


def import_tables(spark: SparkSession, url: str, location: str,
                  properties: dict[str, str], tables: list[str] | None = None,
                  partitions: int = 16) -> dict[str, DataFrame]:
    """Read an allow-list of operational tables in parallel and write them once.

    Each table is split into ``partitions`` range reads on its id column
    (bounds come from one MIN/MAX query per table).  Parallel JDBC reads do
    not share a snapshot, so each table is read once and written to
    ``location`` before the refresh uses it.  Credentials come from the
    caller's ``properties``.
    """
    out = {}
    for table in tables or schemas.OPERATIONAL_ORDER:
        id_col = ID_COLUMNS[table]
        bounds = (spark.read.jdbc(url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi "
                                       f"FROM {table}) b", properties=properties).first())
        if bounds is None or bounds.lo is None:
            df = spark.createDataFrame([], schemas.operational_schema(table))
        else:
            df = spark.read.jdbc(url, table, column=id_col, lowerBound=int(bounds.lo),
                                 upperBound=int(bounds.hi) + 1, numPartitions=partitions,
                                 properties=properties)
        columns = [f.name for f in schemas.operational_schema(table).fields]
        df.select(*columns).write.parquet(f"{location}/{table}")
        out[table] = spark.read.schema(schemas.operational_schema(table)).parquet(
            f"{location}/{table}")
    return out
