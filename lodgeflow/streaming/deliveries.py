"""Monthly deliveries as a Structured Streaming source, applied exactly once.

A landing folder receives each delivery as Parquet, one folder per feed
partitioned by ``feed_date``, and then a small marker file in ``_ready``
naming the delivery date once all five feeds are complete.  The stream reads
the markers; each micro-batch applies the complete deliveries in date order
through ``OperationalStore`` (set-based, one commit per batch).  A delivery that has
landed without its marker holds back all later ones, so none is ever skipped.

Exactly once: the store's commit log records the last applied delivery, so a
batch that is replayed after a failure loads nothing twice.  What follows a commit
(such as a report) leaves a record of its own and is repeated if that is missing.
A run that stops mid-write leaves an uncommitted folder that is never read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodgeflow import schemas
from lodgeflow.sources.store import OperationalStore, delivery_dates, feeds_after, path_exists

MARKER_SCHEMA = "feed_date date"


def landing_feeds(spark: SparkSession, landing: str) -> dict[str, DataFrame]:
    """The five feeds in a landing folder, with ``feed_date`` from the partition path."""
    return {name: spark.read.schema(schema).option("basePath", f"{landing}/{name}")
            .parquet(f"{landing}/{name}")
            for name, schema in schemas.FEEDS.items()}


def delivery_markers(spark: SparkSession, landing: str, per_batch: int | None = None) -> DataFrame:
    """Streaming frame of completed delivery dates."""
    reader = spark.readStream.schema(MARKER_SCHEMA)
    if per_batch:
        reader = reader.option("maxFilesPerTrigger", per_batch)
    return reader.json(f"{landing}/_ready")


def start_delivery_load(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                        per_batch: int | None = None,
                        after_batch: Callable[[OperationalStore], None] | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream that loads every completed delivery into ``store_root``.

    ``after_batch`` runs after each committed batch (for example to refresh
    the warehouse and a report).  With ``available_now`` the query processes
    what has landed and stops.
    """
    store = OperationalStore(spark, store_root)

    def apply_batch(markers: DataFrame, epoch_id: int) -> None:
        # Every marker that has arrived counts: earlier ones may have waited for these.
        # One date per delivery is a calendar-bounded list.
        marked = {r.feed_date for r in spark.read.schema(MARKER_SCHEMA).json(f"{landing}/_ready").distinct().collect()}
        feeds = landing_feeds(spark, landing)
        waiting = delivery_dates(feeds_after(feeds, store.last_delivery()).values())
        ready = list(takewhile(marked.__contains__, waiting))
        if ready:
            store.apply(feeds, through=ready[-1])
        commit = store.latest()
        if after_batch is not None and commit is not None and not path_exists(spark, f"{commit.location}/_followed"):
            after_batch(store)
            spark.range(1).write.parquet(f"{commit.location}/_followed")

    writer = (delivery_markers(spark, landing, per_batch).writeStream
              .foreachBatch(apply_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def write_delivery(feeds: dict[str, DataFrame], landing: str, delivery: dt.date) -> None:
    """Land one delivery of every feed, then its marker (the marker comes last)."""
    from pyspark.sql import functions as F
    spark = next(iter(feeds.values())).sparkSession
    for name, df in feeds.items():
        part = df.filter(F.col("feed_date") == F.lit(delivery))
        part.write.mode("append").partitionBy("feed_date").parquet(f"{landing}/{name}")
    spark.createDataFrame([(delivery,)], MARKER_SCHEMA).coalesce(1).write.mode("append") \
        .json(f"{landing}/_ready")
