"""A versioned folder of operational tables with a commit log.

Every run writes its tables to a new folder under the store root and only
then appends one line to ``_commits``.  A run that stops half way leaves a
folder nobody points to, so readers and the next run see the last committed
state: no delivery is ever half applied, and re-running after a stop resumes
from the delivery after the last committed one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.operators.deliveries import write_read
from lodgeflow.plans.operational import load_operational, select_deliveries

COMMIT_SCHEMA = "version long, location string, first_delivery date, last_delivery date"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def listed_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """The files at ``path`` with the times of their last change, without opening them.

    Names are as Spark reports them in a row's file path.  A missing path is an error.
    """
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(jpath, True)
    out = []
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            out.append((status.getPath().toUri().toString(), status.getModificationTime()))
    return out


def write_by(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write ``df`` to a new ``path`` with a folder per value of ``column``, and read it back.

    Rows of one value are brought together, so that there are few files; a very frequent
    value is spread over several tasks.
    """
    df.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class OperationalStore:
    """Committed versions of the nine operational tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list:
        """Committed runs, oldest first (a handful of rows per delivery at most)."""
        if not path_exists(self.spark, self.commit_log):
            return []
        rows = self.spark.read.schema(COMMIT_SCHEMA).json(self.commit_log).collect()
        return sorted(rows, key=lambda r: r.version)

    def latest(self):
        commits = self.commits()
        return commits[-1] if commits else None

    def last_delivery(self) -> dt.date | None:
        latest = self.latest()
        return latest.last_delivery if latest else None

    def tables(self, commit=None) -> dict[str, DataFrame]:
        commit = commit or self.latest()
        if commit is None:
            raise LookupError("the store has no committed run")
        return {t: self.spark.read.schema(schemas.operational_schema(t))
                .parquet(f"{commit.location}/{t}/table") for t in schemas.OPERATIONAL_ORDER}

    def rejected(self) -> DataFrame | None:
        """Quarantined and unresolved rows of every committed run."""
        frames = [self.spark.read.parquet(f"{c.location}/{t}/_rejected")
                  for c in self.commits() for t in schemas.OPERATIONAL_ORDER]
        if not frames:
            return None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def begin(self) -> str:
        """A new, uncommitted run folder."""
        return f"{self.root}/run-{uuid.uuid4().hex}"

    def commit(self, location: str, first: dt.date, last: dt.date) -> None:
        """Publish a fully written run; the single appended line is the commit."""
        latest = self.latest()
        version = (latest.version + 1) if latest else 1
        row = self.spark.createDataFrame([(version, location, first, last)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").json(self.commit_log)

    def apply(self, feeds: dict[str, DataFrame], through: dt.date | None = None):
        """Apply every delivery after the last committed one, up to ``through``.

        Returns the new commit, or the latest one when nothing was pending.
        """
        latest = self.latest()
        after = latest.last_delivery if latest else None
        pending = select_deliveries(feeds, after=after, through=through)
        dates = delivery_dates(pending.values())
        if not dates:
            return latest
        location = self.begin()
        previous = self.tables(latest) if latest else None
        loaded = load_operational(pending, location, previous)
        if previous is None:
            # Later runs read each table from a folder of its own.
            for name, table in loaded.tables.items():
                write_read(table, f"{location}/{name}/table")
        self.commit(location, dates[0], dates[-1])
        return self.latest()

    def load(self, feeds: dict[str, DataFrame], through: dt.date | None = None,
             deliveries_per_run: int | None = None):
        """Apply pending deliveries in runs of ``deliveries_per_run`` (all at once if None).

        Each run commits on its own, so a stop loses at most the run in progress,
        and calling ``load`` again resumes after the last commit.
        """
        after = self.last_delivery()
        pending = select_deliveries(feeds_after(feeds, after), through=through)
        dates = delivery_dates(pending.values())
        step = deliveries_per_run or max(len(dates), 1)
        for i in range(0, len(dates), step):
            self.apply(feeds, through=dates[min(i + step, len(dates)) - 1])
        return self.latest()

    def summary(self) -> DataFrame:
        """Row count per table and quarantined rows over every committed run."""
        tables = self.tables()
        rejected = self.rejected()
        counts = None
        for name in schemas.OPERATIONAL_ORDER:
            part = tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.col("row_count").cast("long"))
            counts = part if counts is None else counts.unionByName(part)
        quarantined = (rejected.filter(F.col("reason") != "unresolved")
                       .groupBy("table_name").agg(F.count(F.lit(1)).alias("quarantined_rows")))
        return counts.join(quarantined, "table_name", "left").select(
            "table_name", "row_count",
            F.coalesce("quarantined_rows", F.lit(0)).cast("long").alias("quarantined_rows"))


def feeds_after(feeds: dict[str, DataFrame], after: dt.date | None) -> dict[str, DataFrame]:
    if after is None:
        return feeds
    return {n: df.filter(F.col("feed_date") > F.lit(after)) for n, df in feeds.items()}


def delivery_dates(frames: Iterable[DataFrame]) -> list[dt.date]:
    """Distinct delivery dates across feeds, sorted.

    One value per delivery (a calendar-bounded list), so it is fine to bring
    to the driver for scheduling runs.
    """
    union = None
    for df in frames:
        part = df.select("feed_date")
        union = part if union is None else union.unionByName(part)
    if union is None:
        return []
    return sorted(r[0] for r in union.distinct().collect())
