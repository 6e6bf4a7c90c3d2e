"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept, and its result is
written before the next one starts.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.decontamination import without_benchmarks
from lodgeflow.llm.language_id import UNKNOWN, fit_languages, identify_languages
from lodgeflow.llm.near_duplicates import without_near_duplicates
from lodgeflow.llm.packing import pack_documents
from lodgeflow.llm.secret_scan import mask_secrets
from lodgeflow.llm.tables import written


def keep_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language; those without a label get the predicted one.

    If the labels teach no language, only documents without a letter are dropped.
    """
    model = fit_languages(documents)
    if set(model.languages) <= {UNKNOWN}:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(documents.withColumn("_lang", F.col("lang")), model)
    return (found.filter(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("_lang", "lang_pred"))
            .select(documents.columns))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return without_near_duplicates(documents).select(documents.columns)


def drop_benchmarks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return without_benchmarks(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return mask_secrets(documents)


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(documents)


STAGES = [
    ("languages", keep_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmarks", drop_benchmarks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
