"""Small helpers the corpus operators share: written tables and bounded samples."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import scratch_location


# Rows and bytes of text that a Python worker is handed at once; several workers share an executor.
BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000", "spark.sql.execution.arrow.maxBytesPerBatch": "8388608"}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python workers in small batches meanwhile."""
    before = {name: spark.conf.get(name, None) for name in BATCH_CONF}
    for name, value in BATCH_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back from there.

    This cuts the lineage: a lost executor costs the tasks that ran on it, not
    the stages before, since every executor can read the written files.
    """
    location = scratch_location(df.sparkSession, label)
    with small_batches(df.sparkSession):
        df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def learning_fold(key: str | Column, folds: int = 4, held_out: int = 2) -> Column:
    """True for rows to learn from, false for held-out rows, by checksum of the key.

    A null key counts as the empty text, so that every row has a side.
    """
    column = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(F.coalesce(column.cast("string"), F.lit(""))), F.lit(folds)) != held_out


def labelled_sample(df: DataFrame, label: str, key: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each label, chosen by hash of ``key``.

    Labels must be few (languages, classes): one count per label comes to the
    driver.  A column ``_order`` gives the rows a fixed pseudo-random order, and
    ``_share`` the part of its label's rows that the sample holds.
    """
    known = df.filter(F.col(label).isNotNull())
    counts = known.groupBy(label).count().collect()
    shares = [x for row in counts for x in (F.lit(row[0]), F.lit(min(1.0, rows_per_label / row["count"])))]
    share = F.element_at(F.create_map(*shares), F.col(label)) if shares else F.lit(0.0)
    return (known.withColumn("_order", F.xxhash64(F.col(key), F.lit("sample")))
            .withColumn("_share", share)
            .filter(F.pmod("_order", F.lit(1 << 20)) < F.col("_share") * (1 << 20)))
