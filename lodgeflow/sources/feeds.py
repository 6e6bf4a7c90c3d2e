"""Reading the five feeds under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import schemas


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet feed, projected and cast to its declared schema.

    Columns are bound by name; a missing column fails the read.
    """
    schema = schemas.FEEDS[name]
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all five feeds from ``folder/<feed>.parquet``."""
    base = folder.rstrip("/")
    return {name: read_feed(spark, f"{base}/{name}.parquet", name) for name in schemas.FEEDS}
