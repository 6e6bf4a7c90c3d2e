"""Packing documents into fixed-length training sequences with little padding.

Every document is tokenized and closed by an end token.  It is cut into full
sequences and a rest.  The rests are a cutting-stock problem: how to fill
sequences of ``SEQUENCE`` tokens from a histogram of lengths.  Column generation
solves its linear program: patterns of lengths are the columns, and a knapsack
dynamic program finds the pattern that the current prices favour most.  The
patterns are rounded down; what they leave is packed best fit first.  The driver
sees the histogram alone, which has the same size for any corpus.  Spark ranks
the documents of each length class and deals them to the patterns' places.

Trainers pad a sequence to ``SEQUENCE``, unless it holds a power of two tokens.
Rests for which only poorly filled sequences are left are therefore cut into
pieces with a power of two tokens each, which need no padding at all.

Odd rows: a null text is an empty one and holds the end token alone; repeated
rows and null ids are packed like any others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.tables import written
from lodgeflow.llm.tokenizing import TextEncoder, Vocabulary, read_vocabulary

SEQUENCE = 2048
END_ID = 1
CLASS_WIDTH = 16
_CLASSES = SEQUENCE // CLASS_WIDTH
_WORST_GAP = 4
_RANK_SHARDS = 64
_MOST_PARTS = 12


def powers_of_two(length: int) -> list[int]:
    """``length`` as a falling sum of powers of two."""
    return [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]


def token_pieces(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document's full sequences and rest, with checksums of their ids.

    ``part_crcs`` holds the checksums of a rest's power-of-two parts.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(vocabulary)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text if isinstance(text, str) else "") + end
                total = len(ids) // 4
                for start in range(0, total, SEQUENCE):
                    piece = ids[4 * start:4 * (start + SEQUENCE)]
                    length, at, parts = len(piece) // 4, 0, []
                    for size in powers_of_two(length):
                        parts.append(zlib.crc32(piece[4 * at:4 * (at + size)]))
                        at += size
                    rows.append((key, start, length, zlib.crc32(piece), total, parts))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part_crcs"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part_crcs array<long>")


def best_pattern(prices: np.ndarray, sizes: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits one sequence (unbounded knapsack)."""
    best, choice = np.zeros(_CLASSES + 1), np.full(_CLASSES + 1, -1)
    for room in range(1, _CLASSES + 1):
        fits = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if fits:
            value = prices[:fits] + best[room - sizes[:fits]]
            k = int(value.argmax())
            if value[k] > best[room] + 1e-12:
                best[room], choice[room] = value[k], k
    pattern, room = np.zeros(len(sizes)), _CLASSES
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(best[-1]), pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, excess: float = 0.005) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to use each, minimising the number of sequences.

    This is the revised simplex method over columns that are priced on demand.
    The best price bounds how far the optimum can be; it stops within ``excess``.
    """
    fit = (_CLASSES // sizes).astype(float)
    basis, inverse, used = np.diag(fit), np.diag(1 / fit), demand / fit
    while True:
        value, pattern = best_pattern(inverse.sum(axis=0), sizes)
        if value <= 1 + excess:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * change, 0)
        used[out] = ratio[out]
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return basis.T, used


@dataclass
class Place:
    """Where documents of one length class and a range of ranks go."""

    size: int
    first_rank: int
    ranks: int
    first_sequence: int
    place: int
    cut: bool


def plan_places(histogram: dict[int, int]) -> list[Place]:
    """Places for every document of a histogram of length classes."""
    sizes = np.array(sorted(histogram), dtype=int)
    left = np.array([histogram[int(s)] for s in sizes], dtype=np.int64)
    taken = dict.fromkeys(histogram, 0)
    places: list[Place] = []
    sequence = 0

    def place(held: list[int], times: int, cut: bool) -> None:
        nonlocal sequence
        for k, size in enumerate(held):
            places.append(Place(size, taken[size], times, sequence, k, cut))
            taken[size] += times
            if cut:
                sequence += times * _MOST_PARTS
        if not cut:
            sequence += times

    patterns, used = solve_patterns(sizes, left.astype(float)) if len(sizes) else ([], [])
    for pattern, times in zip(patterns, np.floor(np.asarray(used) + 1e-6).astype(np.int64), strict=True):
        held = np.round(pattern).astype(np.int64)
        filled = held > 0
        times = int(min(times, (left[filled] // held[filled]).min()))
        if times > 0:
            left -= held * times
            place([int(s) for s in np.repeat(sizes, held)], times, False)
    # What rounding leaves: the longest first, each into the fullest sequence that has room.
    bins: list[tuple[int, list[int]]] = []
    by_room: dict[int, list[int]] = {}
    for size in np.repeat(sizes, left)[::-1]:
        room = next((r for r in range(int(size), _CLASSES + 1) if by_room.get(r)), None)
        k = by_room[room].pop() if room is not None else len(bins)
        if room is None:
            bins.append((_CLASSES, []))
        bins[k] = (bins[k][0] - int(size), [*bins[k][1], int(size)])
        by_room.setdefault(bins[k][0], []).append(k)
    for room, held in bins:
        place(held, 1, room > _WORST_GAP)
    return places


def pack_documents(documents: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """One row per piece of a document: where it starts, and its sequence and offset there."""
    spark = documents.sparkSession
    # Ranks are counted in shards of each length class, so that a length which a
    # third of all rows share is still spread over many tasks.
    pieces = written(token_pieces(documents, vocabulary or read_vocabulary())
                     .withColumn("size", F.ceil(F.col("length") / CLASS_WIDTH).cast("int"))
                     .withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(_RANK_SHARDS))),
                     "packing-pieces")
    # At most one row for each length class and shard, whatever the corpus.
    rows = sorted(pieces.groupBy("size", "shard").count().collect())
    histogram: dict[int, int] = {}
    offsets = []
    for size_class, shard, count in rows:
        offsets.append((size_class, shard, histogram.get(size_class, 0)))
        histogram[size_class] = histogram.get(size_class, 0) + count
    places = plan_places(histogram)
    before = spark.createDataFrame(offsets, "size int, shard long, before long")
    target = spark.createDataFrame(
        [(p.size, p.first_rank, p.first_rank + p.ranks, p.first_sequence, p.place, p.cut) for p in places],
        "size int, first_rank long, end_rank long, first_sequence long, place int, cut boolean")
    order = Window.partitionBy("size", "shard").orderBy("length", "doc_id", "start", "ids_crc32")
    ranked = (pieces.withColumn("row", F.row_number().over(order) - 1)
              .join(F.broadcast(before), ["size", "shard"])
              .withColumn("rank", F.col("row") + F.col("before")))
    placed = (ranked.join(F.broadcast(target), "size")
              .filter((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
              .withColumn("turn", F.col("rank") - F.col("first_rank")))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    ahead = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    whole = (placed.filter(~F.col("cut"))
             .withColumn("sequence_id", F.col("first_sequence") + F.col("turn"))
             .withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0).cast("long")))
             .select(columns))
    bits = F.filter(F.sequence(F.lit(11), F.lit(0), F.lit(-1)), 
                    lambda b: F.col("length").bitwiseAND(F.pow(F.lit(2), b).cast("long")) > 0)
    parts = (placed.filter("cut")
             .withColumn("bits", bits)
             .select("*", F.posexplode("part_crcs").alias("k", "crc"))
             .withColumn("part", F.pow(F.lit(2), F.element_at("bits", F.col("k") + 1)).cast("long"))
             .withColumn("earlier", F.aggregate(F.slice("bits", F.lit(1), F.col("k")), F.lit(0).cast("long"),
                                                lambda s, b: s + F.pow(F.lit(2), b).cast("long")))
             .select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), F.col("part").alias("length"),
                     F.col("crc").alias("ids_crc32"), "doc_tokens",
                     (F.col("first_sequence") + F.col("turn") * _MOST_PARTS + F.col("k")).alias("sequence_id"),
                     F.lit(0).cast("long").alias("offset")))
    return whole.unionByName(parts)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
