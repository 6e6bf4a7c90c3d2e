"""Dense numbers for the rows of a written table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.tables import written


def numbered(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once, with a dense ``number`` from 0 in the order of its partitions.

    One count per partition comes to the driver; rows never do.
    """
    stored = written(df.withColumn("_row", F.monotonically_increasing_id()), label)
    part = F.shiftright("_row", 33)
    counts = sorted(stored.groupBy(part.alias("part")).count().collect())
    offsets, total = [], 0
    for at, count in counts:
        offsets.append((at, total))
        total += count
    before = df.sparkSession.createDataFrame(offsets, "_part long, _before long")
    return (stored.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn("number", F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_before", "_row"))
