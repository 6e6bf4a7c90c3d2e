"""Table maintenance as pure functions from (old table, batch) to new table.

Parquet tables cannot be updated in place, so each operator returns the new
table as a DataFrame; callers write it to a new folder (never over the input
they are reading).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import null_safe_differs
from lodgeflow.operators.keys import assign_surrogate_keys


def upsert(target: DataFrame, source: DataFrame, keys: list[str],
           id_column: str | None = None, location: str | None = None,
           marker: str | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``.

    New keys are inserted; a matched key takes every source value, NULLs
    included (the whole row is chosen by a presence marker, never column-wise
    ``coalesce``); other target rows stay.  With ``id_column`` the target's ids
    are kept and new keys get ids after the current maximum, in key order
    (``location`` is then a new folder for the numbered rows).  ``marker``
    names an optional output column saying 'source' or 'target'.
    """
    columns = [c for c in source.columns if c != id_column]
    values = [c for c in columns if c not in keys]
    src = source.select(*keys, F.struct(*values).alias("_new"), F.lit(True).alias("_in_src"))
    tgt_cols = [id_column] if id_column else []
    tgt = target.select(*keys, *tgt_cols, F.struct(*values).alias("_old"))
    joined = tgt.join(src, keys, "full_outer")
    in_src = F.col("_in_src").isNotNull()
    chosen = F.when(in_src, F.col("_new")).otherwise(F.col("_old"))
    body = [*keys, *[chosen[c].alias(c) for c in values]]
    if marker:
        body.append(F.when(in_src, F.lit("source")).otherwise(F.lit("target")).alias(marker))
    if not id_column:
        return joined.select(*body).select(*columns, *([marker] if marker else []))
    if location is None:
        raise ValueError("a location is needed to number new keys")
    existing = joined.filter(F.col(id_column).isNotNull()).select(id_column, *body)
    start = target.agg(F.coalesce(F.max(id_column), F.lit(0)).cast("long")).first()[0]
    fresh = joined.filter(F.col(id_column).isNull()).select(*body)
    fresh = assign_surrogate_keys(fresh, id_column, keys, start, location)
    out_cols = [id_column, *columns, *([marker] if marker else [])]
    return existing.select(*out_cols).unionByName(fresh.select(*out_cols))


def insert_if_absent(target: DataFrame, source: DataFrame, keys: list[str],
                     id_column: str | None = None, location: str | None = None) -> DataFrame:
    """Add source rows whose key is absent from ``target``; existing rows never change.

    Of several source rows with one key, the smallest is taken, comparing the
    other columns in order.  With ``id_column`` new rows are numbered after the
    target's maximum, in key order.
    """
    columns = [c for c in source.columns if c != id_column]
    values = [c for c in columns if c not in keys]
    absent = source.select(*columns).distinct().join(target.select(*keys), keys, "left_anti")
    fresh = absent.groupBy(*keys).agg(F.min(F.struct(*values)).alias("_row")).select(
        *[F.col("_row")[c].alias(c) if c in values else F.col(c) for c in columns]) if values else absent
    if not id_column:
        return target.select(*columns).unionByName(fresh)
    if location is None:
        raise ValueError("a location is needed to number new keys")
    start = target.agg(F.coalesce(F.max(id_column), F.lit(0)).cast("long")).first()[0]
    fresh = assign_surrogate_keys(fresh, id_column, keys, start, location)
    return target.select(id_column, *columns).unionByName(fresh.select(id_column, *columns))


def delete_missing(target: DataFrame, snapshot: DataFrame, keys: list[str]) -> DataFrame:
    """Keep only target rows whose key occurs in a full ``snapshot``.

    An empty snapshot deletes everything.
    """
    return target.join(snapshot.select(*keys), keys, "left_semi").select(*target.columns)


def scd2_apply(dim: DataFrame, source: DataFrame, key: str, tracked: list[str],
               as_of: dt.date, id_column: str, location: str) -> DataFrame:
    """Version ``dim`` (type 2) against ``source`` on run date ``as_of``.

    A source key whose current version differs in a tracked column (NULLs
    equal) has that version closed, ending ``as_of`` minus one day, and a new
    current version opened from ``as_of`` with no end; so does a key with no
    current version.  Keys absent from the source stay current.  Running twice
    on one date leaves a version that ends the day before it starts, as the
    sequential rule implies.  New versions are numbered after the maximum id,
    in key order.
    """
    as_of_lit = F.lit(as_of).cast("date")
    history = dim.filter(~F.col("is_current"))
    current = dim.filter(F.col("is_current"))
    src = source.select(key, F.struct(*tracked).alias("_new"))
    joined = current.join(src, key, "full_outer")
    has_current = F.col(id_column).isNotNull()
    has_source = F.col("_new").isNotNull()
    differs = null_safe_differs([F.col(c) for c in tracked],
                                [F.col("_new")[c] for c in tracked])
    close = has_current & has_source & differs
    open_new = has_source & (~has_current | differs)
    dim_cols = [id_column, key, *tracked, "effective_start_date", "effective_end_date",
                "is_current"]
    kept = joined.filter(has_current).select(
        id_column, key, *tracked, "effective_start_date",
        F.when(close, F.date_sub(as_of_lit, 1)).otherwise(F.col("effective_end_date"))
        .alias("effective_end_date"),
        F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"))
    opened = joined.filter(open_new).select(
        key, *[F.col("_new")[c].alias(c) for c in tracked],
        as_of_lit.alias("effective_start_date"),
        F.lit(None).cast("date").alias("effective_end_date"),
        F.lit(True).alias("is_current"))
    start = dim.agg(F.coalesce(F.max(id_column), F.lit(0)).cast("long")).first()[0]
    opened = assign_surrogate_keys(opened, id_column, [key], start, location)
    return (history.select(*dim_cols)
            .unionByName(kept.select(*dim_cols))
            .unionByName(opened.select(*dim_cols)))
