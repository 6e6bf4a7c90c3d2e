"""Benchmark questions in documents, also those that were re-parameterised.

Texts become templates: numbers (with their units) and names turn into typed
slots, however many words they have, and the rest into lower-case words.  Any
capitalised words count as a name, at the start of a sentence too.  Items are also
tried with lower-case sentence starts and all in lower case, for documents that
write them so.  Such a form counts only if half of the runs it alone has are found
too; elsewhere it would pass over the names.

Runs of five template words are joined by hash between documents and benchmark
items.  Runs with under three fixed words would match by chance.  In their place
stand the run of ten words from there and the five words with their values.

A document holds an item if half of the item's runs, or more, occur in it at one
alignment: at one exact shift, or at shifts that differ by a few words, as words
may have been added or left out.  Slots decide whether it is really the same
question.  In the runs found, every value of the item must stand for one value of
the document throughout.  Equal values make a ``verbatim`` copy, other consistent
ones a ``reparameterised`` one; inconsistent values are no copy.  Each alignment is
judged on its own, and the best consistent one counts.

Everything is built-in SQL functions.  Null texts match nothing; neither do
items under five words, which ordinary prose would match by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.tables import written

RUN_WORDS = 5
LONG_RUN_WORDS = 10
FOUND_SHARE = 0.5
CONSISTENT_SHARE = 0.8
FEWEST_FIXED_WORDS = 3
# Shifts of one alignment may differ by this many words.
DRIFT = 8
BROADCAST_RUNS = 500_000
_UNIT = ("km|cm|mm|m|kg|g|mg|lbs?|l|ml|s|min|h|mph|USD|EUR|GBP|%|€|\\$|£|°C|°F|(?:kilo|centi|milli)?(?:met(?:er|re)|gram|lit(?:er|re))s?"
         "|miles?|yards?|foot|feet|inch(?:es)?|pounds?|ounces?|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?"
         "|dollars?|euros?|cents?|percent|degrees?(?: (?:Celsius|Fahrenheit))?")
_UNITS = rf"(?:(?:square|cubic) )?(?:{_UNIT})(?:(?:/| per | an? )(?:{_UNIT}))?"
QUANTITY = rf"\d+(?:[.,:]\d+)*(?:[\s-]?(?:{_UNITS})(?![\p{{L}}\p{{N}}]))?"
_NAME_WORD = r"\p{Lu}[\p{L}\p{M}&&[^\p{Ll}]]*+\p{Ll}[\p{L}\p{M}]*+"
NAME = rf"{_NAME_WORD}(?:[ -]{_NAME_WORD})*+"
# The low bits of a word's or run's hash count its slots.
_SLOTS = 15


def template_parts(text: Column) -> Column:
    """Names, quantities and other words of a text, in order and as written."""
    return F.regexp_extract_all(text, F.lit(rf"{NAME}|{QUANTITY}|[\p{{L}}\p{{M}}]+"), F.lit(0))


def _is_quantity(part: Column) -> Column:
    return part < ":"


def _is_name(part: Column) -> Column:
    return (part != F.lower(part)) & (part != F.upper(part))


def _word_hash(part: Column) -> Column:
    """Hash of a template word; slots of one kind are all equal."""
    fixed = F.xxhash64(F.lower(part)).bitwiseAND(F.lit(~_SLOTS))
    return F.when(_is_quantity(part), F.lit(17).cast("long")).when(_is_name(part), F.lit(33).cast("long")).otherwise(fixed)


def with_runs(rows: DataFrame) -> DataFrame:
    """``rows`` with ``parts`` and ``runs``: place, number of words and hash of each run.

    Runs of two and four words are columns of their own on the way, so that each
    is computed once.
    """
    def slots(value: Column) -> Column:
        return value.bitwiseAND(F.lit(_SLOTS))

    def joined(left: str, right: str, shift: int) -> Column:
        size = F.greatest(F.size(right) - shift, F.lit(0))
        return F.zip_with(F.slice(left, F.lit(1), size), F.slice(right, F.lit(shift + 1), size),
                          lambda a, b: F.xxhash64(a, b).bitwiseAND(F.lit(~_SLOTS)) + slots(a) + slots(b))

    def run(place: Column, words: int, value: Column) -> Column:
        return F.struct(place.alias("place"), F.lit(words).alias("words"), value.alias("run"))

    def runs_at(value: Column, place: Column) -> Column:
        longer = F.xxhash64(F.slice("_one", place + 1, LONG_RUN_WORDS))
        as_written = F.xxhash64(F.transform(F.slice("parts", place + 1, RUN_WORDS), lambda p: F.lower(p)))
        return F.when(slots(value) > RUN_WORDS - FEWEST_FIXED_WORDS,
                      F.array(run(place, LONG_RUN_WORDS, longer), run(place, RUN_WORDS, as_written))) \
            .otherwise(F.array(run(place, RUN_WORDS, value)))

    return (rows.withColumn("parts", template_parts(F.col("text"))).withColumn("_one", F.transform("parts", _word_hash))
            .withColumn("_two", joined("_one", "_one", 1)).withColumn("_four", joined("_two", "_two", 2))
            .withColumn("_five", joined("_four", "_one", RUN_WORDS - 1))
            .withColumn("runs", F.flatten(F.transform("_five", runs_at))).drop("_one", "_two", "_four", "_five"))


def _item_forms(text: Column) -> Column:
    """A question as written, with lower-case sentence starts, and all in lower case."""
    sentences = F.transform(F.split(text, r"(?<=[.!?:]\s)"),
                            lambda s: F.concat(F.lower(s.substr(1, 1)), s.substr(F.lit(2), F.length(s))))
    return F.array_distinct(F.array(text, F.array_join(sentences, ""), F.lower(text)))


def _slots(rows: DataFrame, keys: list[str], place: str, value: str) -> DataFrame:
    """One row per slot of ``rows`` with its place among the parts and its value."""
    return (rows.select(*keys, F.posexplode_outer("parts").alias(place, value))
            .filter(_is_quantity(F.col(value)) | _is_name(F.col(value))).withColumn(value, F.lower(value)))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: doc_id, item_id, share (of the item's runs found), kind.
    """
    forms = (benchmark.filter(F.col("text").isNotNull())
             .select("item_id", F.posexplode(_item_forms(F.col("text"))).alias("changed", "text"))
             .groupBy("item_id", "text").agg(F.min("changed").alias("changed")).withColumn("form", F.xxhash64("text")))
    items = written(with_runs(forms), "benchmark-items")
    fixed = F.size(F.filter(F.slice("parts", F.col("place") + 1, LONG_RUN_WORDS), lambda p: ~(_is_quantity(p) | _is_name(p))))
    whole = F.col("place") + F.col("words") <= F.size("parts")
    alone = F.min("changed").over(Window.partitionBy("item_id", "run")) > 0
    item_runs = written(items.select("item_id", "form", "changed", "parts", (F.size("parts") - RUN_WORDS + 1).alias("n_runs"), F.inline("runs"))
                        .filter((F.col("words") == RUN_WORDS) | (whole & (fixed >= FEWEST_FIXED_WORDS)))
                        .withColumn("alone", alone)
                        .withColumn("n_alone", F.sum(F.col("alone").cast("int")).over(Window.partitionBy("item_id", "form")))
                        .drop("parts", "changed"), "benchmark-runs")
    # Small benchmarks go to every task; larger ones are joined by a shuffle.
    side = F.broadcast(item_runs) if item_runs.count() <= BROADCAST_RUNS else item_runs
    # The outer form keeps Spark from testing for empty arrays ahead of the steps
    # that make them, which would repeat all of them in one expression.
    document_runs = with_runs(documents.filter(F.col("text").isNotNull()).select("doc_id", "text")) \
        .select("doc_id", F.explode_outer("runs").alias("found")).select("doc_id", F.col("found.place").alias("position"), "found.run")
    # Each run counts at its exact shift and in two overlapping ranges of shifts.
    shift = F.col("position") - F.col("place")
    near = F.floor(shift / DRIFT)
    alignments = F.array(*(F.struct(F.lit(exact).alias("exact"), at.cast("long").alias("at"))
                           for exact, at in ((True, shift), (False, near), (False, near - 1))))
    hits = (document_runs.join(side, "run").withColumn("alignment", F.explode(alignments))
            .groupBy("doc_id", "item_id", "form", "alignment")
            .agg(F.collect_set(F.struct("place", "position", "words")).alias("pairs"), F.max("n_runs").alias("n_runs"),
                 F.max("n_alone").alias("n_alone"), F.count_distinct(F.when(F.col("alone"), F.struct("place", "words"))).alias("found_alone"))
            .filter(F.col("found_alone") >= F.col("n_alone") * FOUND_SHARE)
            .withColumn("share", F.size(F.array_distinct("pairs.place")) / F.col("n_runs")).filter(F.col("share") >= FOUND_SHARE))
    return _with_kind(written(hits, "benchmark-hits"), documents, items)


def _with_kind(hits: DataFrame, documents: DataFrame, items: DataFrame) -> DataFrame:
    """The best hit with consistent slots for each document and item, with the kind of copy."""
    keys = ["doc_id", "item_id", "form", "alignment"]
    paired = (hits.select(*keys, F.inline("pairs")).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("words") - 1)))
              .select(*keys, (F.col("place") + F.col("step")).alias("place"), (F.col("position") + F.col("step")).alias("position"))
              .distinct())
    slotted = written(paired.join(_slots(items, ["item_id", "form"], "place", "item_value"), ["item_id", "form", "place"]), "benchmark-slots")
    wanted = slotted.select("doc_id").distinct()
    texts = documents.select("doc_id", "text").filter(F.col("text").isNotNull()).join(wanted, "doc_id", "left_semi")
    document_slots = _slots(texts.withColumn("parts", template_parts(F.col("text"))), ["doc_id"], "position", "document_value")
    by_value = (slotted.join(document_slots, ["doc_id", "position"])
                .groupBy(*keys, "item_value", "document_value").count()
                .groupBy(*keys, "item_value")
                .agg(F.max("count").alias("agreeing"), F.sum("count").alias("slots"),
                     F.sum(F.when(F.col("item_value") == F.col("document_value"), F.col("count")).otherwise(0)).alias("equal")))
    judged = by_value.groupBy(*keys).agg(
        (F.sum("agreeing") / F.sum("slots")).alias("consistent"), (F.sum("equal") == F.sum("slots")).alias("verbatim"))
    kind = F.when(F.coalesce("verbatim", F.lit(True)), "verbatim").otherwise("reparameterised")
    return (hits.join(judged, keys, "left")
            .filter(F.coalesce("consistent", F.lit(1.0)) >= CONSISTENT_SHARE)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("share", kind.alias("kind"))).alias("best"))
            .select("doc_id", "item_id", "best.share", "best.kind"))


def without_benchmarks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = written(benchmark_matches(documents, benchmark).select("doc_id").distinct(), "contaminated")
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def document_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in all documents."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/benchmark.parquet"))
