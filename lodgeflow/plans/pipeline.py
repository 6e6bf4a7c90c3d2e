"""Feeds -> operational tables -> warehouse, written once per session and folder.

Every report reads the same operational load and warehouse refresh.  A
``Pipeline`` runs each stage once, writes it under a new folder inside the
shared work folder and hands out DataFrames that read those files, so later
reports start from the written tables instead of recomputing the load.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.operators.deliveries import LoadOutcome
from lodgeflow.plans import warehouse as wh
from lodgeflow.plans.operational import OperationalLoad, load_operational, with_parents
from lodgeflow.session import scratch_location
from lodgeflow.sources.feeds import read_feeds
from lodgeflow.sources.store import listed_files


class Pipeline:
    """The stages over one folder of feeds, computed on first use."""

    def __init__(self, spark: SparkSession, folder: str, workspace: str | None = None):
        self.spark = spark
        self.folder = folder
        self.workspace = workspace or scratch_location(spark, "pipeline")
        self.feeds = read_feeds(spark, folder)
        self._loaded: dict[str, LoadOutcome] = {}
        self._warehouses: dict[dt.date, wh.Warehouse] = {}
        self._replay: DataFrame | None = None
        self._lock = threading.Lock()

    def _new_folder(self, label: str) -> str:
        """A folder for one attempt, so that a failed one never blocks the next."""
        return f"{self.workspace}/{label}-{uuid.uuid4().hex}"

    def operational(self, *names: str) -> OperationalLoad:
        """The named tables with their parents, or all nine; each is loaded once."""
        with self._lock:
            wanted = with_parents(*(names or schemas.OPERATIONAL_ORDER))
            if not wanted <= self._loaded.keys():
                self._loaded = load_operational(self.feeds, self._new_folder("operational"), None, wanted,
                                                self._loaded).outcomes
            return OperationalLoad({name: outcome for name, outcome in self._loaded.items() if name in wanted})

    def last_delivery(self) -> dt.date:
        """The latest delivery date across the five feeds."""
        latest = None
        for df in self.feeds.values():
            value = df.agg(F.max("feed_date")).first()[0]
            if value is not None and (latest is None or value > latest):
                latest = value
        return latest

    def warehouse(self, as_of: dt.date | None = None, *names: str) -> wh.Warehouse:
        """The named warehouse tables with the dimensions they need, or all eight; each is built once."""
        as_of = as_of or self.last_delivery()
        wanted, sources = wh.with_sources(*(names or schemas.WAREHOUSE_ORDER))
        ops = self.operational(*sources)
        with self._lock:
            done = self._warehouses.get(as_of)
            if done is None or not wanted <= done.tables.keys():
                self._warehouses[as_of] = wh.refresh_warehouse(
                    ops.tables, as_of, self._new_folder(f"warehouse-{as_of.isoformat()}"), wanted=wanted, done=done)
            return self._warehouses[as_of]

    def room_replay(self) -> DataFrame:
        """The room dimension replayed over every delivery."""
        ops = self.operational("rooms")
        with self._lock:
            if self._replay is None:
                location = self._new_folder("dim_room_replay")
                self._replay = wh.replay_room_versions(
                    ops.outcomes["rooms"].history, ops.outcomes["dormitories"].history,
                    f"{location}/_keys")
            return self._replay


_PIPELINES: dict[tuple[str, str, frozenset[tuple[str, int]]], Pipeline] = {}
_GUARD = threading.Lock()


def pipeline_for(spark: SparkSession, folder: str) -> Pipeline:
    """The session's pipeline over the files now in ``folder`` (created on first use).

    Once files are added or replaced by others, a new pipeline reads them.
    """
    files = frozenset(f for feed in schemas.FEEDS for f in listed_files(spark, f"{folder.rstrip('/')}/{feed}.parquet"))
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), files)
    with _GUARD:
        if key not in _PIPELINES:
            _PIPELINES[key] = Pipeline(spark, folder)
        return _PIPELINES[key]
