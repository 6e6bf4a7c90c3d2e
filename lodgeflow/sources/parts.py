"""The operational tables in parts, so that a small delivery rewrites little.

Each table is split by a hash of its business key.  A manifest names the folder of every
part.  Applying a delivery reads and merges only the parts that its codes fall into, writes
those with a new or changed row to new folders, and then adds the next version of the
manifest in one step.  Readers see one version or the other; no file is ever changed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import schemas
from lodgeflow.operators.deliveries import ALWAYS_LOADED, TableLoad, apply_deliveries
from lodgeflow.plans.operational import LOAD_LEVELS, candidates, table_specs
from lodgeflow.sources.store import path_exists, write_by

C = F.col

MANIFEST = "version long, parts int, table_name string, part int, folder string, row_count long, last_id long"
_PART = "_part"


@dataclass(frozen=True)
class Rewrite:
    """What a delivery did to one table; ``entries`` are the manifest's lines for its new parts."""

    changed_rows: int
    entries: list[tuple]


class PartitionedTables:
    """The nine operational tables under one root folder, each in up to ``parts`` parts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def manifest(self) -> list:
        """The last version's lines: at most one for each part of the nine tables."""
        path = f"{self.root}/_manifest"
        if not path_exists(self.spark, path):
            return []
        lines = self.spark.read.schema(MANIFEST).json(path)
        last = lines.agg(F.max("version")).first()[0]
        return lines.filter(C("version") == F.lit(last)).collect()

    def _publish(self, version: int, parts: int, entries: list[tuple]) -> None:
        rows = [(version, parts, *entry) for entry in entries]
        # One file holds a whole version, and appears at once.
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").json(f"{self.root}/_manifest")

    def _read(self, lines: list, name: str) -> DataFrame:
        schema, folders = schemas.operational_schema(name), [line.folder for line in lines if line.table_name == name]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def tables(self) -> dict[str, DataFrame]:
        lines = self.manifest()
        return {name: self._read(lines, name) for name in schemas.OPERATIONAL_ORDER}

    def _write(self, spec: TableLoad, df: DataFrame, parts: int, location: str, only: list[int] | None = None) -> list[tuple]:
        """Write the table's parts (or ``only`` some) below ``location``; returns their manifest entries."""
        rows = df.withColumn(_PART, part_of(C(spec.code), parts))
        if only is not None:
            rows = rows.filter(C(_PART).isin(only))
        written = write_by(rows, _PART, f"{location}/{spec.table}")
        found = written.groupBy(_PART).agg(F.count("*").alias("row_count"), F.max(spec.id_column).alias("last_id")).collect()
        return [(spec.table, r[_PART], f"{location}/{spec.table}/{_PART}={r[_PART]}", r.row_count, r.last_id) for r in found]

    def create(self, tables: dict[str, DataFrame], parts: int = 64) -> None:
        """Store ``tables`` as the first version."""
        if self.manifest():
            raise ValueError(f"{self.root} holds tables already")
        location, specs = f"{self.root}/{uuid.uuid4().hex}", table_specs()
        with ThreadPoolExecutor(max_workers=4) as pool:
            entries = list(pool.map(lambda name: self._write(specs[name], tables[name], parts, location), schemas.OPERATIONAL_ORDER))
        # Empty tables have no parts; a line without a table keeps the version and the number of parts.
        self._publish(1, parts, [(None, None, None, 0, 0), *sum(entries, [])])

    def apply(self, feeds: dict[str, DataFrame]) -> DataFrame:
        """Apply one delivery, or several, by the rules of the load.

        Returns, per table, its row_count, the changed_rows (new ones included) and the
        number of rewritten_parts.  Rows that break a rule are set aside below the run's
        folder.  Without a changed row no new version appears.
        """
        lines = self.manifest()
        if not lines:
            raise LookupError(f"{self.root} holds no tables")
        location, specs, parts = f"{self.root}/{uuid.uuid4().hex}", table_specs(), lines[0].parts
        loaded: dict[str, DataFrame] = {}
        done: dict[str, Rewrite] = {}

        def run(name: str) -> tuple[Rewrite, DataFrame]:
            return self._apply(replace(specs[name], keep_history=False), candidates(name, feeds), loaded, lines, parts, location)

        with ThreadPoolExecutor(max_workers=max(len(level) for level in LOAD_LEVELS)) as pool:
            for level in LOAD_LEVELS:
                for name, (rewrite, codes) in zip(level, list(pool.map(run, level)), strict=True):
                    done[name], loaded[name] = rewrite, codes
        new = [entry for rewrite in done.values() for entry in rewrite.entries]
        replaced = {entry[:2] for entry in new}
        kept = [tuple(line)[2:] for line in lines if (line.table_name, line.part) not in replaced]
        if new:
            self._publish(lines[0].version + 1, parts, kept + new)
        counts = dict.fromkeys(schemas.OPERATIONAL_ORDER, 0)
        for name, _, _, rows, _ in kept + new:
            if name:
                counts[name] += rows
        return self.spark.createDataFrame(
            [(name, counts[name], done[name].changed_rows, len(done[name].entries)) for name in schemas.OPERATIONAL_ORDER],
            "table_name string, row_count long, changed_rows long, rewritten_parts long")

    def _apply(self, spec: TableLoad, rows: DataFrame, parents: dict[str, DataFrame], lines: list, parts: int,
               location: str) -> tuple[Rewrite, DataFrame]:
        """Merge a delivery's rows into one table; also returns from when on each of its codes is loaded."""
        lines = [line for line in lines if line.table_name == spec.table]
        known = self._read(lines, spec.table).select(C(spec.code).alias("code"), F.lit(ALWAYS_LOADED).alias("loaded_on"))
        touched = {r[0] for r in rows.select(part_of(C(spec.code), parts)).distinct().collect()}
        if not touched:
            return Rewrite(0, []), known
        previous = self._read([line for line in lines if line.part in touched], spec.table)
        outcome = apply_deliveries(spec, rows, parents, previous, f"{location}/_merged/{spec.table}", max((line.last_id for line in lines), default=0))
        changed = outcome.changes.filter(C("change") != "unchanged").groupBy(part_of(C("code"), parts).alias("part")).count().collect()
        entries = self._write(spec, outcome.table, parts, location, [r.part for r in changed]) if changed else []
        fresh = outcome.fresh.select(C(spec.code).alias("code"), C("_loaded_on").alias("loaded_on"))
        return Rewrite(sum(r["count"] for r in changed), entries), known.unionByName(fresh)


def part_of(code: Column, parts: int) -> Column:
    """The part that a business key always falls into."""
    return F.pmod(F.hash(code), F.lit(parts))
