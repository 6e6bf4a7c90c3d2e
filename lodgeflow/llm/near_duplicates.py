"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its runs of five words.  A run weighs its
count in the document times a damped inverse document frequency.  Improved
consistent weighted sampling draws runs from that set, so that two documents
draw the same run as often as their weighted Jaccard similarity says.  Bands of
such draws put similar documents into common buckets.

A bucket's members are first compared with one leader: the member that meets most
others over all its buckets, usually the text that the others were copied from.
That puts most of a large family into one class at one comparison each.  Members
that are still in different classes are then compared with each other, in every
pair and in the first bucket that they share.  Large buckets are split into blocks
for this, and each pair of blocks is compared on its own.
Texts link at a weighted Jaccard similarity of 0.8.  Classes are the connected
components of the links.  Only similar texts that share no bucket at all are missed.

Odd rows: equal texts are one class, empty ones too.  A null text is like no
other row and its own class.  Texts under five words have one run of them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import tokens
from lodgeflow.llm.components import component_labels
from lodgeflow.llm.tables import written

RUN_WORDS = 5
SIMILARITY = 0.8
BANDS = 10
DRAWS_PER_BAND = 3
FREQUENCY_BITS = 18
# An edited word is always rare, so a plain inverse frequency would let single
# edits outweigh the text that a large family of copies shares.
RARITY_SHARE = 0.25
BLOCK_TEXTS = 1000
BLOCK_BYTES = 4 << 20
_TABLE_BITS = 16
_RUNS_AT_ONCE = 2048


def word_runs(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct runs of each text with their counts, ordered by text.

    Yields the first text's index, the number of texts, and text, run and count.
    """
    for first, codes, starts in tokens.blocks(texts):
        found = tokens.words(codes, starts)
        runs, at = tokens.windows(found.hashes, found.text, RUN_WORDS)
        owner = found.text[at]
        order = np.lexsort((runs, owner))
        runs, owner = runs[order], owner[order]
        new = np.ones(len(runs), dtype=bool)
        new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(new)
        yield first, len(starts) - 1, owner[at], runs[at], np.diff(np.append(at, len(runs)))


def run_rarity(documents: DataFrame) -> np.ndarray:
    """Weight by document frequency for each hash bucket of runs, over all documents.

    The table has a fixed number of buckets, so it can go to every task.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, _, runs, _ in word_runs(batch["text"].tolist()):
                seen += np.bincount((runs >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": at, "seen": seen[at]})

    known = documents.filter(F.col("text").isNotNull()).select("text")
    rows = known.mapInPandas(count, "bucket int, seen long").groupBy("bucket").agg(F.sum("seen").alias("seen")).toPandas()
    seen = np.zeros(1 << FREQUENCY_BITS)
    seen[rows["bucket"].to_numpy(dtype=np.int64)] = rows["seen"]
    rarity = np.log1p(seen.sum() / np.maximum(seen, 1))
    return (1 + RARITY_SHARE * rarity / max(rarity.max(), 1e-9)).astype(np.float32)


def _draw_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fixed random numbers of the sampling: gamma(2) steps, log gamma(2) and shifts."""
    source = np.random.default_rng(20)
    size = 1 << _TABLE_BITS
    return source.gamma(2, size=size), np.log(source.gamma(2, size=size)), source.random(size)


def band_keys(texts: list[str | None], rarity: np.ndarray) -> list[np.ndarray]:
    """The bucket keys of each text, one for each band; none for a text without words."""
    step, level, shift = _draw_tables()
    keys: list[np.ndarray] = []
    for _, n, owner, runs, counts in word_runs(texts):
        out = np.zeros((n, BANDS), dtype=np.uint64)
        begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, dtype=int)
        lengths = np.diff(np.append(begins, len(owner)))
        weight = np.log(counts * rarity[(runs >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)])
        for k in range(BANDS * DRAWS_PER_BAND if len(owner) else 0):
            own = tokens.mix(runs + tokens.mix(np.array([k + 1])))
            at = (own >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
            whole = np.floor(weight / step[at] + shift[at])
            # The low bits of the hash part runs that share an entry of the tables.
            value = level[at] - step[at] * (whole - shift[at] + 1) + (own & np.uint64(0xFFFFF)) * 1e-12
            least = np.repeat(np.minimum.reduceat(value, begins), lengths)
            hit = np.flatnonzero(value == least)
            first = hit[np.searchsorted(hit, begins)]
            drawn = tokens.mix(runs[first] + whole[first].astype(np.int64).astype(np.uint64))
            band = k // DRAWS_PER_BAND
            out[owner[begins], band] = tokens.mix(out[owner[begins], band] * np.uint64(31) + drawn + np.uint64(band))
        has = np.zeros(n, dtype=bool)
        has[owner] = True
        keys += [row.astype(np.int64) if ok else np.zeros(0, dtype=np.int64) for row, ok in zip(out, has, strict=True)]
    return keys


def weighted_jaccard(left: list[str], right: list[str], rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the runs of paired texts."""
    def weighted(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = [(owner + first, runs, counts * rarity[(runs >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)])
                 for first, _, owner, runs, counts in word_runs(texts)]
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    (a, runs_a, x), (b, runs_b, y) = weighted(left), weighted(right)
    owner, runs, value = np.concatenate([a, b]), np.concatenate([runs_a, runs_b]), np.concatenate([x, y])
    order = np.lexsort((runs, owner))
    owner, runs, value = owner[order], runs[order], value[order]
    same = np.flatnonzero((owner[1:] == owner[:-1]) & (runs[1:] == runs[:-1]))
    common = np.bincount(owner[same], np.minimum(value[same], value[same + 1]), minlength=len(left))
    total = np.bincount(owner, value, minlength=len(left))
    return common / np.maximum(total - common, 1e-12)


def _compared(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The pairs (node, leader) with ``alike``: whether their whole texts are similar enough."""
    @F.pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        out = [weighted_jaccard(left[i:i + 200].tolist(), right[i:i + 200].tolist(), rarity)
               for i in range(0, len(left), 200)]
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    return (pairs.join(texts, "node")
            .join(texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text")), "leader")
            .select("node", "leader", (similarity("text", "leader_text") >= SIMILARITY).alias("alike")))


def similar_pairs(texts: list[str], wanted: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The (row, column) pairs of the square table ``wanted`` whose texts are similar enough."""
    parts = [(owner + first, runs, counts) for first, _, owner, runs, counts in word_runs(texts)]
    owner, runs, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    value = rarity[(runs >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)].astype(float)
    total = np.bincount(owner, value * counts, minlength=len(texts))
    # A run's second and later occurrences are runs of their own, so that the
    # smaller of two counts is the number of runs in common.
    owner, value = np.repeat(owner, counts), np.repeat(value, counts)
    occurrence = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    runs = np.repeat(runs, counts)
    runs = np.where(occurrence > 0, tokens.mix(runs + tokens.mix(occurrence)), runs)
    order = np.argsort(runs, kind="stable")
    owner, value, runs = owner[order], value[order], runs[order]
    begins = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    lengths = np.diff(np.append(begins, len(runs)))
    shared = np.repeat(lengths > 1, lengths)
    owner, value, run = owner[shared], value[shared], np.repeat(np.cumsum(lengths > 1) - 1, lengths)[shared]
    rows, columns = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
    common = np.zeros((len(rows), len(columns)))
    for first in range(0, int(run[-1]) + 1 if len(run) else 0, _RUNS_AT_ONCE):
        a, b = np.searchsorted(run, [first, first + _RUNS_AT_ONCE])
        held = np.zeros((len(texts), int(run[b - 1]) - first + 1))
        held[owner[a:b], run[a:b] - first] = np.sqrt(value[a:b])
        common += held[rows] @ held[columns].T
    # A difference by rounding alone does not part two texts.
    alike = common >= SIMILARITY * (total[rows][:, None] + total[columns] - common) - 1e-9
    found = np.argwhere(alike & wanted[np.ix_(rows, columns)])
    return np.stack([rows[found[:, 0]], columns[found[:, 1]]], axis=1)


def _linked_in_blocks(members: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Links between members of a bucket (bucket, band, node, bands, class) in different classes."""
    sized = members.join(texts.select("node", F.octet_length("text").alias("size")), "node")
    mixed = (sized.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"),
                                         F.min("class").alias("least"), F.max("class").alias("most"))
             .filter("least <> most")
             .select("bucket", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES, F.lit(1))).alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = (members.join(mixed, "bucket").withColumn("block", block)
             .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "met"), "high": F.greatest("block", "met")})
             .select("bucket", "low", "high", "block", "band", "node", "bands", "class"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        block, low, high = rows["block"].to_numpy(), rows["low"].iloc[0], rows["high"].iloc[0]
        kind, bands = pd.factorize(rows["class"])[0], np.stack(rows["bands"])
        wanted = (block == low)[:, None] & (block == high) & (kind[:, None] != kind)
        if low == high:
            wanted = np.triu(wanted)
        for k in range(rows["band"].iloc[0]):
            wanted &= bands[:, k][:, None] != bands[:, k]
        nodes = rows["node"].to_numpy()
        found = similar_pairs(rows["text"].tolist(), wanted, rarity) if wanted.any() else np.zeros((0, 2), dtype=int)
        return pd.DataFrame({"node": nodes[found[:, 0]], "leader": nodes[found[:, 1]]})

    return dealt.join(texts, "node").groupBy("bucket", "low", "high").applyInPandas(compare, "node binary, leader binary")


def near_duplicate_links(documents: DataFrame, nodes: DataFrame, rarity: np.ndarray) -> DataFrame | None:
    """Links (node, leader) between similar texts; ``nodes`` has each text's digest and bands."""
    members = nodes.select("node", "bands", F.posexplode("bands").alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("met")).filter("met > 1")
    members = members.join(shared, "bucket")
    reach = members.groupBy("node").agg(F.sum("met").alias("reach"))
    members = written(members.join(reach, "node").select("bucket", "band", "node", "reach", "bands"), "near-buckets")
    if members.isEmpty():
        return None
    wanted = members.select("node").distinct()
    texts = written(documents.filter(F.col("text").isNotNull())
                    .select(F.unhex(F.md5("text")).alias("node"), "doc_id", "text")
                    .join(wanted.join(nodes.select("node", "doc_id"), "node"), ["node", "doc_id"], "left_semi")
                    .dropDuplicates(["node"]).select("node", "text"), "near-texts")
    leaders = members.groupBy("bucket").agg(F.max(F.struct("reach", "node")).alias("top")) \
        .select("bucket", F.col("top.node").alias("leader"))
    led = written(members.join(leaders, "bucket").filter("node <> leader"), "near-led")
    links = written(_compared(led.select("node", "leader").distinct(), texts, rarity)
                    .filter("alike").select("node", "leader"), "near-compared")
    # The leaders have met all others of their buckets, so only those are left.
    labels = component_labels(links.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    rest = written(led.join(labels, "node", "left")
                   .select("bucket", "band", "node", "bands", F.coalesce("component", "node").alias("class")), "near-rest")
    return links.unionByName(written(_linked_in_blocks(rest, texts, rarity), "near-blocks"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id of its class) and class_size."""
    rarity = run_rarity(documents)

    @F.pandas_udf("array<long>")
    def bands(text: pd.Series) -> pd.Series:
        return pd.Series(band_keys([t if isinstance(t, str) else None for t in text], rarity))

    # A null text gets a digest of its own id, which no text's digest equals.
    digest = F.unhex(F.md5("text"))
    alone = F.unhex(F.concat(F.lit("00"), F.md5(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))))
    sketched = written(documents.select("doc_id", F.coalesce(digest, alone).alias("node"),
                                        bands("text").alias("bands")), "near-sketches")
    nodes = written(sketched.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                                 F.first("bands").alias("bands")), "near-nodes")
    links = near_duplicate_links(documents, nodes, rarity)
    known = nodes.select("node", "doc_id", "copies")
    if links is None:
        labelled = known.withColumn("component", F.col("node"))
    else:
        labels = component_labels(links.select(F.col("node").alias("a"), F.col("leader").alias("b")))
        labelled = known.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = labelled.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size"))
    by_node = labelled.join(classes, "component").select("node", "class_id", "class_size")
    return sketched.select("doc_id", "node").join(by_node, "node").select("doc_id", "class_id", "class_size")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each near-duplicate class: that with the smallest doc_id.

    Rows whose doc_id is null stay.  If rows repeat that doc_id, one of them stays.
    """
    classes = near_duplicate_classes(documents)
    kept = classes.filter("doc_id = class_id").groupBy("doc_id").agg(F.count("*").alias("_rows"))
    ids = written(kept, "near-kept")
    single = documents.join(ids.filter("_rows = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = documents.join(ids.filter("_rows > 1").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(repeated).unionByName(documents.filter(F.col("doc_id").isNull()))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
