"""Exact duplicates: documents whose texts are equal but for runs of white space.

Equal texts are combined in stages, and each stage compares the whole texts.  First
each task combines its own rows.  The groups that remain are shuffled by digest.  A
digest that many documents have is frequent, and would send one row of every task to a
single place; its groups are spread over ``SPREAD`` salts and combined once more
afterwards.  There are at most ``FREQUENT`` such digests, whatever the corpus, as each
has more than that share of all rows.

Documents then look up their group by digest.  Should two different texts ever share a
digest, their documents look it up by the text itself.

Everything is built-in SQL functions.  A null text is an empty one.  The row with the
smallest doc_id stays; null ids come last.  Rows that repeat both the text and that id
are all marked as kept, since ids are meant to be unique; ``without_copies`` leaves one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.tables import written

FREQUENT = 1000
SPREAD = 32


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _combined(rows: DataFrame, *keys: str) -> DataFrame:
    """Groups of equal texts merged: the smallest doc_id and the number of documents."""
    return rows.groupBy(*keys, "content").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def equal_texts(documents: DataFrame, digest: Callable[[Column], Column] = sha256, frequent: int = FREQUENT) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the digest of its text.

    keep_id is the doc_id of the row that stays.
    """
    texts = documents.select("doc_id", normalised(F.col("text")).alias("content")).withColumn("digest", digest(F.col("content")))
    rows = written(texts.select("doc_id", "digest"), "text-digests")
    sizes = rows.groupBy("digest").agg(F.count("*").alias("n"))
    hot = written(sizes.filter(F.col("n") > rows.count() / frequent).select("digest", F.lit(True).alias("hot")), "frequent-digests")

    spread = F.when(F.col("hot"), F.pmod(F.spark_partition_id(), F.lit(SPREAD))).otherwise(0)
    single = texts.join(F.broadcast(hot), "digest", "left").select(
        "digest", "hot", "content", spread.alias("salt"), F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    # Only the texts of frequent digests are needed again, a few rows each.
    merged = written(_combined(single, "digest", "hot", "salt").withColumn("content", F.when(F.col("hot"), F.col("content"))), "text-groups")
    winners = _combined(merged.filter("hot"), "digest").select("digest", "keep_id", "group_size")
    others = merged.filter("hot is null").select("digest", "keep_id", "group_size")

    shared = written(winners.unionByName(others).groupBy("digest").count().filter("count > 1").select("digest"), "shared-digests")
    clash = not shared.isEmpty()
    if clash:
        rows, winners = (table.join(shared, "digest", "left_anti") for table in (rows, winners))
    found = (rows.join(F.broadcast(winners), "digest")
             .unionByName(rows.join(F.broadcast(hot), "digest", "left_anti").join(others, "digest")))
    if clash:
        clashing = written(texts.join(shared, "digest", "left_semi"), "clashing-texts")
        groups = _combined(clashing.select("content", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
        found = found.unionByName(clashing.join(groups, "content").select("digest", "doc_id", "keep_id", "group_size"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def without_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts."""
    kept = equal_texts(documents).filter("kept").select("doc_id", F.col("digest").alias("_digest")).distinct()
    own = documents.withColumn("_digest", sha256(normalised(F.col("text"))))
    # Null ids match too; a repeated row is left once.
    same = own["doc_id"].eqNullSafe(kept["doc_id"]) & (own["_digest"] == kept["_digest"])
    return own.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    found = equal_texts(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
