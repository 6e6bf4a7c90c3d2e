"""Surrogate keys: dense, lasting BIGINT ids for new business keys.

A global ``row_number()`` window would run in a single task, and
``monotonically_increasing_id`` alone depends on partitioning.  Instead the new
rows are range-partitioned on the ordering key, sorted within partitions and
written once (range boundaries are sampled, so they must not be recomputed).
Each row's id is then

    start + (rows in earlier partitions) + (position within its partition) + 1

which equals a global ``row_number()`` over the same order, computed in
parallel.  Only one count per partition reaches the driver: a list bounded by
the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def assign_surrogate_keys(df: DataFrame, id_column: str, order_by: list[str | Column],
                          start: int, location: str,
                          num_partitions: int | None = None) -> DataFrame:
    """Return ``df`` with ``id_column`` numbering rows start+1, start+2, ... in order.

    The ordering must be total (unique per row) for ids to be repeatable.  The
    ranked rows are written to ``location`` (a new folder), so ids never change
    once computed, even if executors are lost later.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (df.repartitionByRange(parts, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ranked.write.mode("errorifexists").option("compression", "zstd").parquet(location)
    ranked = spark.read.schema(ranked.schema).parquet(location)
    sizes = dict(ranked.groupBy("_part").count().collect())  # <= parts rows
    offsets, running = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(part, 0)
    offset = (F.array(*[F.lit(o).cast("long") for o in offsets])[F.col("_part")]
              if offsets else F.lit(0).cast("long"))
    within = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    new_id = (F.lit(start).cast("long") + offset + within + F.lit(1)).cast("long")
    return ranked.withColumn(id_column, new_id).drop("_part", "_pos")


def number_within(df: DataFrame, group: str, order_by: list[str], number: str, location: str) -> DataFrame:
    """Number the rows of each group 1, 2, ... in order, even if few groups hold all rows.

    A window would bring a whole group into one task.  Here all rows are numbered in
    (group, order) with many tasks, and each group's first number is then taken off.
    The order must be total within a group, and groups are never null.
    """
    ranked = assign_surrogate_keys(df, "_rank", [group, *order_by], 0, location)
    first = ranked.groupBy(group).agg(F.min("_rank").alias("_first"))
    return ranked.join(first, group).withColumn(number, F.col("_rank") - F.col("_first") + 1).drop("_rank", "_first")
