"""Removal of every byte inside a 100-byte string that also starts earlier.

The result is exact: a string counts if it starts in a document with a smaller
doc_id, or earlier in the same one, anywhere in the corpus.

Suffixes are compared by a difference cover, and only as far as 100 bytes.  Of every 57
positions in a text, 8 are sampled.  They are chosen so that any two suffixes, moved on by
some common distance below 57, both meet a sampled position.

1. Each sampled suffix is named after its first 44 bytes.  Two equal windows always share
   a name at one offset, so suffixes whose name occurs once need no further look.
2. Names are refined by all windows that hold them.  Of equal refined names, all but the
   first repeat as a whole.
3. Where one name has different refinements, as next to an edit, the remaining suffixes
   there are compared one by one.

Names are hashes.  Equality is all that the removal needs, so no global order is built.

Documents are grouped into blocks by ranges of doc_id.  In each of the three steps a block
sends its distinct hashes, packed, to buckets by their leading bits.  A bucket sorts what all
blocks sent, compares neighbours, and answers each block with one byte per hash.  The texts
themselves are shuffled once and read again for every step.

Odd rows: a null text is an empty one; null ids come last.  Rows with the same doc_id
are the same place in the order, so they remove nothing from each other.  They share a
block, which must fit a worker's memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.tokens import mix

LENGTH = 100
PERIOD = 57
# A perfect difference set: every distance modulo 57 lies between two of its members.
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
NAME = LENGTH - PERIOD + 1
# Bytes of text in a block, and for each bucket.
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
_PIECE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_LAST_ID = (1 << 63) - 1
# What a bucket answers: an earlier block has the same entry, another entry has its key, its key has several values.
EARLIER, SHARED, MIXED = 1, 2, 4
_SENT = "block int, bucket int, keys binary, values binary, state binary"
_ANSWER = "block int, bucket int, codes binary, state binary"
_KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse."""
    power, back = (np.full(size, base, dtype=np.uint64) for base in (_STEP, pow(_STEP, -1, 1 << 64)))
    power[0] = back[0] = 1
    return np.multiply.accumulate(power), np.multiply.accumulate(back)


class ByteHashes:
    """Hashes of any substrings of some bytes, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        power, self._back = _powers(1 << max(21, len(data).bit_length()))
        self._total = np.zeros(len(data) + 1, dtype=np.uint64)
        letters = mix(np.arange(1, 257, dtype=np.uint64))
        np.cumsum(letters[data] * power[:len(data)], out=self._total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._total[end] - self._total[start]) * self._back[start])


class Block:
    """Some texts in the order of their ids, joined, and where each begins."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values(["doc_id", "crc"], kind="stable")
        self.ids, texts = rows["doc_id"].to_numpy(), rows["bytes"].tolist()
        self.begins = np.cumsum([0, *map(len, texts)])
        self.data = np.frombuffer(b"".join(texts), dtype=np.uint8)

    def pieces(self) -> Iterator[tuple[int, int]]:
        """First and last place of some whole texts at a time."""
        start = 0
        for end in self.begins[1:].tolist():
            if end - start >= _PIECE_BYTES or end == len(self.data):
                if end > start:
                    yield start, end
                start = end

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of substrings given in order of their texts; none crosses from one text to the next."""
        found = [np.zeros(0, dtype=np.uint64)]
        for a, b in self.pieces():
            i, j = np.searchsorted(start, [a, b])
            if j > i:
                found.append(ByteHashes(self.data[a:b])(start[i:j] - a, end[i:j] - a))
        return np.concatenate(found)

    def suffixes(self) -> tuple[np.ndarray, ...]:
        """Every sampled suffix that a window holds: its place, and the first and last window that hold it."""
        sizes = np.diff(self.begins)
        turns = -(-sizes // PERIOD)
        text = np.repeat(np.arange(len(sizes)), turns)
        base = self.begins[text] + PERIOD * (np.arange(len(text)) - np.repeat(np.cumsum(turns) - turns, turns))
        at = (base[:, None] + np.array(COVER)).ravel()
        text = np.repeat(text, len(COVER))
        first, last = np.maximum(self.begins[text], at - PERIOD + 1), np.minimum(at, self.begins[text + 1] - LENGTH)
        held = first <= last
        return at[held], first[held], last[held]

    def names(self, at: np.ndarray, bits: int) -> np.ndarray:
        """Names of suffixes, as far as a bucket of so many ``bits`` and a key of 32 tell them apart."""
        return self.hashes(at, at + NAME) & ~np.uint64((1 << (32 - bits)) - 1)

    def refined(self, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of all windows that hold a suffix.

        The offset tells apart windows cut short by the start and by the end of a text.
        """
        return mix(self.hashes(first, last + LENGTH) + (at - first).astype(np.uint64))

    def later(self, places: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Which places, in order, have an entry that a smaller id or an earlier place of their text has."""
        text = np.searchsorted(self.begins, places, side="right") - 1
        order = np.argsort(entry, kind="stable")
        new = np.r_[True, entry[order][1:] != entry[order][:-1]][:len(order)]
        lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        again = np.r_[False, text[order][1:] == text[order][:-1]][:len(order)] & ~new
        found = np.zeros(len(places), dtype=bool)
        found[order] = again | (self.ids[text[order]] > self.ids[text[lead]])
        return found


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in a run."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def _sent(block: int, bits: int, hashes: np.ndarray, values: np.ndarray | None, state: np.ndarray) -> pd.DataFrame:
    """Rows with a block's entries for each bucket, in order of their hashes, and one with what the block must remember."""
    bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    keys = (hashes << np.uint64(bits) >> np.uint64(32)).astype("<u4")
    cuts = np.searchsorted(bucket, np.arange((1 << bits) + 1)).tolist()
    rows = [(block, k, keys[a:b].tobytes(), b"" if values is None else values[a:b].tobytes(), None)
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    rows.append((block, block % (1 << bits), None, None, np.packbits(state).tobytes()))
    return pd.DataFrame(rows, columns=["block", "bucket", "keys", "values", "state"])


def _answered(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The codes of a block's entries in the order in which it sent them, and what it remembered."""
    kept = rows["state"].notna()
    codes = b"".join(rows[~kept].sort_values("bucket")["codes"])
    return np.frombuffer(codes, dtype=np.uint8), np.unpackbits(np.frombuffer(rows["state"][kept].iloc[0], dtype=np.uint8)).astype(bool)


def compare_entries(rows: pd.DataFrame) -> pd.DataFrame:
    """One bucket's answers to all blocks.  The entries of a block are distinct."""
    rows = rows.sort_values("block", kind="stable")
    kept = rows["state"].notna()
    asked = rows[~kept]
    keys = np.frombuffer(b"".join(asked["keys"]), dtype="<u4")
    values = b"".join(asked["values"])
    values = np.frombuffer(values, dtype=f"<u{len(values) // len(keys)}") if values else np.zeros(len(keys), dtype=np.uint8)
    order = np.lexsort((values, keys)) if values.any() else np.argsort(keys, kind="stable")
    key, value = keys[order], values[order]
    same = np.r_[False, key[1:] == key[:-1]][:len(key)]
    equal = same & np.r_[False, value[1:] == value[:-1]][:len(key)]
    group = np.cumsum(~same)
    several = np.bincount(group, same & ~equal, minlength=1)[group] > 0
    codes = np.zeros(len(keys), dtype=np.uint8)
    codes[order] = EARLIER * equal + SHARED * (same | np.r_[same[1:], False][:len(key)]) + MIXED * several
    answers, done = [], 0
    for block, bucket, sent, state in rows[["block", "bucket", "keys", "state"]].itertuples(index=False):
        size = len(sent or b"") // 4
        answers.append((block, bucket, codes[done:done + size].tobytes(), state))
        done += size
    return pd.DataFrame(answers, columns=["block", "bucket", "codes", "state"])


def _refined_entries(block: Block, suffixes: list[np.ndarray], bits: int) -> tuple[np.ndarray, ...]:
    """The distinct pairs of name and refined name, in order, and the number of each suffix's pair."""
    name, whole = block.names(suffixes[0], bits), block.refined(*suffixes)
    order = np.lexsort((whole, name))
    new = np.r_[True, (name[order][1:] != name[order][:-1]) | (whole[order][1:] != whole[order][:-1])][:len(order)]
    pair = np.zeros(len(order), dtype=np.int64)
    pair[order] = np.cumsum(new) - 1
    return name[order[new]], whole[order[new]], pair


def without_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Each document's remaining bytes: doc_id, n_bytes, n_removed, n_spans, kept (binary)."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    keyed = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc_id"),
                             F.crc32(data).alias("crc"), data.alias("bytes"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    shares = [k / blocks for k in range(1, blocks)]
    cuts = keyed.select(F.col("doc_id").cast("double").alias("d")).approxQuantile("d", shares, 0.2 / blocks) if shares else []
    bounds = np.unique(np.array(cuts, dtype=float))
    bits = max(4, math.ceil(math.log2(size / BUCKET_BYTES + 1)))

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy().astype(float), side="right"))

    def name_suffixes(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        block = Block(texts)
        names = np.unique(block.names(block.suffixes()[0], bits))
        return _sent(int(key[0]), bits, names, None, np.zeros(0, dtype=bool))

    def refine_names(key: tuple, texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block, (codes, _) = Block(texts), _answered(answers)
        suffixes = block.suffixes()
        _, name, count = np.unique(block.names(suffixes[0], bits), return_inverse=True, return_counts=True)
        met = ((codes & SHARED > 0) | (count > 1))[name]
        names, wholes, _ = _refined_entries(block, [x[met] for x in suffixes], bits)
        return _sent(int(key[0]), bits, names, wholes, met)

    def split_mixed(key: tuple, texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block, (codes, met) = Block(texts), _answered(answers)
        at, first, last = (x[met[:len(x)]] for x in block.suffixes())
        _, _, pair = _refined_entries(block, [at, first, last], bits)
        repeats = (codes[pair] & EARLIER > 0) | block.later(at, pair)
        unsure = ~repeats & (codes[pair] & MIXED > 0)
        known = _covered(len(block.data), first[repeats], last[repeats] + 1)
        single = _covered(len(block.data), first[unsure], last[unsure] + 1) & ~known
        places = np.flatnonzero(single)
        windows = np.unique(block.hashes(places, places + LENGTH))
        return _sent(int(key[0]), bits, windows, windows.astype("<u4"), np.concatenate([known, single]))

    def cut(key: tuple, texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block, (codes, state) = Block(texts), _answered(answers)
        size = len(block.data)
        known, places = state[:size], np.flatnonzero(state[size:2 * size])
        _, window = np.unique(block.hashes(places, places + LENGTH), return_inverse=True)
        late = places[(codes[window] & EARLIER > 0) | block.later(places, window)]
        starts = np.concatenate([np.flatnonzero(known), late])
        gone = _covered(size, starts, starts + LENGTH)
        rows = []
        for doc_id, a, b in zip(block.ids.tolist(), block.begins[:-1], block.begins[1:], strict=True):
            own = gone[a:b]
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            rows.append((None if doc_id == _LAST_ID else doc_id, b - a, int(own.sum()), spans, block.data[a:b][~own].tobytes()))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    texts = keyed.withColumn("block", block_of("doc_id")).repartition("block").groupBy("block")
    sent = texts.applyInPandas(name_suffixes, _SENT)
    for step, schema in ((refine_names, _SENT), (split_mixed, _SENT), (cut, _KEPT)):
        answers = sent.groupBy("bucket").applyInPandas(compare_entries, _ANSWER)
        sent = texts.cogroup(answers.groupBy("block")).applyInPandas(step, schema)
    return sent


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of what remains."""
    return without_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
