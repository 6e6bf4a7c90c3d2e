"""Joins and counts over time intervals, without expanding them into days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, values: list[str]) -> DataFrame:
    """``left`` with the ``values`` of the key's last ``right`` row on or before its time.

    Both sides are merged in time order within each key, and the last row of
    ``right`` is carried forward.  Only the distinct times of ``left`` take part, so that
    one task gets at most a row for each date, however many rows a key has.  ``right`` has
    one row per key and time.  Without an earlier row, or with a null time, values are null.
    """
    points = left.select(key, F.col(left_time).alias("_at")).filter(F.col("_at").isNotNull()).distinct()
    marks = right.select(key, F.col(right_time).alias("_at"), F.struct(*values).alias("_row"))
    merged = points.withColumn("_row", F.lit(None).cast(marks.schema["_row"].dataType)).withColumn("_point", F.lit(True)) \
        .unionByName(marks.withColumn("_point", F.lit(False)))
    # On one date, rows of ``right`` come first.
    before = Window.partitionBy(key).orderBy("_at", "_point").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (merged.withColumn("_row", F.last("_row", ignorenulls=True).over(before)).filter("_point")
             .select(key, F.col("_at").alias(left_time), "_row"))
    return left.join(found, [key, left_time], "left").select(
        *left.columns, *[F.col("_row")[v].alias(v) for v in values])


def levels(intervals: DataFrame, key: str, first_day: str, last_day: str) -> DataFrame:
    """How many intervals (both ends included) cover each stretch of days, per key.

    Returns key, from_day, to_day (not included) and level, for stretches with at least
    one interval.  Starts and ends are added up per day before they meet in a running
    sum, so that one task gets at most a row for each date of a key.
    """
    changes = intervals.filter(F.col(first_day) <= F.col(last_day)).select(key, F.inline(F.array(
        F.struct(F.col(first_day).alias("from_day"), F.lit(1).alias("change")),
        F.struct(F.date_add(last_day, 1).alias("from_day"), F.lit(-1).alias("change")))))
    in_order = Window.partitionBy(key).orderBy("from_day")
    return (changes.groupBy(key, "from_day").agg(F.sum("change").alias("change"))
            .select(key, "from_day", F.lead("from_day").over(in_order).alias("to_day"), F.sum("change").over(in_order).alias("level"))
            .filter("level > 0"))


def split_by_month(stretches: DataFrame, from_day: str = "from_day", to_day: str = "to_day") -> DataFrame:
    """Each stretch of days cut at month ends: the ``month``'s first day, and the number of ``days`` in it."""
    months = F.sequence(F.trunc(from_day, "month"), F.trunc(F.date_sub(to_day, 1), "month"), F.expr("interval 1 month"))
    return stretches.withColumn("month", F.explode(months)).withColumn("days", F.datediff(
        F.least(F.col(to_day), F.add_months("month", 1)), F.greatest(F.col(from_day), F.col("month"))))


def covers(first_day: str, last_day: str, day: Column) -> Column:
    return (F.col(first_day) <= day) & (F.col(last_day) >= day)
