"""How the tokens of two vocabularies line up over a corpus.

Each text is encoded by a byte-level vocabulary (A) and by a piece vocabulary (B).
Both sides spell the same bytes: a space and the text.  Where tokens of both end at
the same byte, the text is cut, which gives groups of a few tokens.  All A and B
tokens of a group are linked.  A pair's count is the number of documents that hold
it linked, which says what token of B stands for a token of A.

Most groups hold one token of each side, with the same bytes.  An identity map from
A to B, made once from the vocabularies, recognises these pairs; they are counted in a
vector as long as the vocabulary.  Only other pairs are shuffled.

The counts then come back to the documents.  The most frequent pairs go to every
task as one table, whose size is bounded (``known_pairs``).  Documents are joined with the
rest, of which none is frequent.  Texts are encoded once, and words once per block of
texts: neither vocabulary has a token across a space between two visible characters.

Odd rows: a null or empty text has no tokens, nor has one that B cannot spell (such
as one with U+2581, which B reads as a space).  Names of special tokens are plain text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.tables import written
from lodgeflow.llm.tokenizing import WORD_PATTERN, read_vocabulary

KNOWN_PAIRS = 1 << 20
_BLOCK_CHARS = 1 << 21
_LINE_WORDS = 1000
_CUT = re.compile(r"(?<=\S) (?=\S)")
# A space that is not between two visible characters.
_WHITE = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_ODD_SPACE = f"^ | $| {_WHITE}|{_WHITE} "
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Encoders:
    """Both encoders with the bytes of their tokens and the identity map from A to B."""

    def __init__(self, ranks: bytes, pieces: bytes):
        tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.size_a, self.size_b = max(tokens.values()) + 1, len(self.b)
        self.spelled = [bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k)
                        else self.b.id_to_piece(k).replace("▁", " ").encode() for k in range(self.size_b)]
        # A piece wins over the single byte that spells the same.
        ids = {self.spelled[k]: k for k in sorted(range(self.size_b), key=self.b.is_byte, reverse=True)
               if not self.b.is_control(k) and not self.b.is_unknown(k)}
        self.same = np.full(self.size_a, -1, dtype=np.int64)
        self.width_a = np.zeros(self.size_a, dtype=np.int64)
        for token, k in tokens.items():
            self.same[k], self.width_a[k] = ids.get(token, -1), len(token)
        self.width_b = np.array([len(x) for x in self.spelled])
        # Ids as text with the mark that follows them: inside and at the end of a group's side.
        self.names_a = np.array([f"{k}{mark}" for mark in ",|" for k in range(self.size_a)], dtype=object)
        self.names_b = np.array([f"{k}{mark}" for mark in ",;" for k in range(self.size_b)], dtype=object)


@functools.lru_cache(maxsize=1)
def _encoders(ranks: bytes, pieces: bytes) -> Encoders:
    return Encoders(ranks, pieces)


@dataclass
class Aligned:
    """The distinct words of a block of texts, and which of them each text holds."""

    counts: np.ndarray      # one row a word: the number of tokens, groups and links
    groups: list[str]       # each word's groups, spelled out
    word: np.ndarray        # the word, code and links of each linked pair
    code: np.ndarray
    links: np.ndarray
    texts: list[np.ndarray]  # each text's words; none if it has no tokens


def _encoded(words: list[str], enc: Encoders) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words that B can spell, and the ids of both sides, end to end."""
    edged = [w for w in words if w[0].isspace() or w[-1].isspace()]
    known = set(edged)
    inner = [w for w in words if w not in known]
    lines = [[w] for w in edged] + [inner[k:k + _LINE_WORDS] for k in range(0, len(inner), _LINE_WORDS)]
    kept, ids_a, ids_b = [], [], []
    while lines:
        line = lines.pop()
        text = " ".join(line)
        b = enc.b.encode(text)
        if b"".join(map(enc.spelled.__getitem__, b)) == b" " + text.encode():
            kept += line
            ids_a.append(enc.a.encode_ordinary(" " + text))
            ids_b.append(b)
        elif len(line) > 1:
            lines += [[w] for w in line]
    flat = [np.concatenate([np.zeros(0, dtype=np.int64), *(np.array(line, dtype=np.int64) for line in ids)]) for ids in (ids_a, ids_b)]
    return kept, flat[0], flat[1]


def _words(texts: list[str | None]) -> tuple[list[str], list[np.ndarray]]:
    """The distinct words of some texts, cut at spaces between visible characters, and each text's words."""
    column = pa.array(texts, pa.string())
    odd = pc.fill_null(pc.match_substring_regex(column, _ODD_SPACE), False)
    parts = pc.split_pattern(pc.if_else(pc.or_(odd, pc.equal(column, "")), None, column), " ")
    others = pa.array([_CUT.split(t) if x else None for t, x in zip(texts, odd.to_pylist(), strict=True)], parts.type)
    parts = pc.coalesce(parts, others)
    found = pc.list_flatten(parts).dictionary_encode()
    lengths = pc.fill_null(pc.list_value_length(parts), 0).to_numpy(zero_copy_only=False)
    return found.dictionary.to_pylist(), np.split(found.indices.to_numpy().astype(np.int64), np.cumsum(lengths)[:-1])


def _distinct(group: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group with their number."""
    both, n = np.unique(group * size + ids, return_counts=True)
    return both // size, both % size, n


def align(texts: list[str | None], enc: Encoders) -> Aligned:
    """Align both encodings of some texts."""
    distinct, held = _words(texts)
    words, a, b = _encoded(distinct, enc)
    ends = np.cumsum([len(w.encode()) + 1 for w in words], dtype=np.int64)
    ends_a, ends_b = np.cumsum(enc.width_a[a]), np.cumsum(enc.width_b[b])
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    owner = np.searchsorted(ends, cuts)
    sizes = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))

    def per_word(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(words), dtype=np.int64)
        np.add.at(out, owner, values)
        return out

    counts = np.stack([per_word(x) for x in (*sizes, np.ones_like(cuts), sizes[0] * sizes[1])], axis=1)

    last_a, last_b = np.isin(ends_a, cuts), np.isin(ends_b, cuts)
    names = np.concatenate([enc.names_a[a + enc.size_a * last_a], enc.names_b[b + enc.size_b * last_b]])
    order = np.lexsort((np.repeat([0, 1], [len(a), len(b)]), np.concatenate([group_a, group_b])))
    names = names[order].tolist()
    last = np.searchsorted(owner, np.arange(len(words)), side="right")
    tokens = np.concatenate([[0], np.cumsum(sizes[0] + sizes[1])[last - 1]]) if words else np.zeros(1, dtype=int)
    groups = ["".join(names[x:y]) for x, y in zip(tokens[:-1], tokens[1:], strict=True)]

    of_a, id_a, n_a = _distinct(group_a, a, enc.size_a)
    of_b, id_b, n_b = _distinct(group_b, b, enc.size_b)
    wide = np.bincount(of_b, minlength=len(cuts))[of_a] if len(cuts) else np.zeros(0, dtype=int)
    left = np.repeat(np.arange(len(of_a)), wide)
    right = np.searchsorted(of_b, of_a)[left] + np.arange(len(left)) - np.repeat(np.cumsum(wide) - wide, wide)

    place = dict(zip(words, range(len(words)), strict=True))
    places = np.array([place.get(w, -1) for w in distinct], dtype=np.int64)
    held = [places[x] for x in held]
    return Aligned(counts, groups, owner[of_a[left]] if len(cuts) else left, id_a[left] * enc.size_b + id_b[right],
                   n_a[left] * n_b[right], [x if x.min(initial=0) >= 0 else x[:0] for x in held])


def _blocks(texts: list[str | None]) -> Iterator[slice]:
    """Consecutive texts of some million characters."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= _BLOCK_CHARS or k == len(texts) - 1:
            yield slice(first, k + 1)
            first, size = k + 1, 0


def _pairs_of_texts(found: Aligned, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of each text, by text, with their number of links; ``codes`` bounds the codes."""
    order = np.argsort(found.word, kind="stable")
    n_words = max(len(found.counts), 1)
    texts = np.repeat(np.arange(len(found.texts)), [len(x) for x in found.texts])
    both, n = np.unique(texts * n_words + np.concatenate(found.texts), return_counts=True)
    word = both % n_words
    first = np.searchsorted(found.word[order], word)
    wide = np.searchsorted(found.word[order], word, side="right") - first
    row = np.repeat(np.arange(len(both)), wide)
    entry = order[first[row] + np.arange(len(row)) - np.repeat(np.cumsum(wide) - wide, wide)]
    text, code, times = both[row] // n_words, found.code[entry], found.links[entry] * n[row]
    order = np.argsort(text * codes + code)
    text, code, times = text[order], code[order], times[order]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (code[1:] != code[:-1])][:len(text)])
    return text[new], code[new], np.add.reduceat(times, new) if len(new) else times


def _lists(starts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int64()))


def _flat(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy()


def token_links(documents: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """One row per document: its counts and groups, and its distinct pairs (``codes``) with their links (``times``)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = _encoders(ranks, pieces)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in _blocks(texts):
                found = align(texts[part], enc)
                counts = np.array([found.counts[x].sum(axis=0) for x in found.texts])
                digests = [hashlib.sha256("".join(map(found.groups.__getitem__, x.tolist()))[:-1].encode()).hexdigest()
                           if len(x) else "" for x in found.texts]
                text, code, times = _pairs_of_texts(found, enc.size_a * enc.size_b)
                starts = np.searchsorted(text, np.arange(len(found.texts) + 1))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[part.start:part.stop], **dict(zip(_COUNTS, counts.T, strict=True)),
                    "groups_sha256": digests, "codes": _lists(starts, code), "times": _lists(starts, times)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, groups_sha256 string, codes array<long>, times array<long>")


@dataclass
class PairCounts:
    """In how many documents pairs are linked: those of the identity map by A id, and all others."""

    same: np.ndarray
    best: np.ndarray        # the highest count of each A id
    others: DataFrame       # code, n


def count_pairs(links: DataFrame, identity: np.ndarray, size_b: int) -> PairCounts:
    """Count the documents of each pair; ``identity`` maps A ids to B ids of the same bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = np.zeros(len(identity), dtype=np.int64)
        for batch in batches:
            codes, n = np.unique(_flat(batch, "codes"), return_counts=True)
            exact = identity[codes // size_b] == codes % size_b
            same[codes[exact] // size_b] += n[exact]
            yield pa.RecordBatch.from_pydict({"a": np.full(len(codes), -1)[~exact], "code": codes[~exact], "n": n[~exact]})
        at = np.flatnonzero(same)
        yield pa.RecordBatch.from_pydict({"a": at, "code": np.full(len(at), -1), "n": same[at]})

    found = written(links.select("codes").mapInArrow(count, "a long, code long, n long")
                    .groupBy("a", "code").agg(F.sum("n").alias("n")), "token-pairs")

    def vector(rows: DataFrame) -> np.ndarray:
        """At most one row for each entry of the vocabulary."""
        table, out = rows.toPandas(), np.zeros(len(identity), dtype=np.int64)
        out[table["a"].to_numpy(dtype=np.int64)] = table["n"]
        return out

    same, others = vector(found.filter("a >= 0").select("a", "n")), found.filter("a < 0").select("code", "n")
    best = vector(others.groupBy(F.expr(f"code div {size_b}").alias("a")).agg(F.max("n").alias("n")))
    return PairCounts(same, np.maximum(same, best), others)


def _least_known(others: DataFrame, known_pairs: int) -> int:
    """The smallest count such that at most ``known_pairs`` pairs reach it."""
    steps = others.groupBy(F.floor(F.log2("n") * 4).cast("int").alias("step")).agg(
        F.count("*").alias("pairs"), F.min("n").alias("least")).collect()
    least, total = 1 << 62, 0
    for row in sorted(steps, key=lambda r: r.step, reverse=True):
        total += row.pairs
        if total > known_pairs:
            break
        least = row.least
    return least


def align_vocabularies(documents: DataFrame, ranks: bytes, pieces: bytes, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """One row per document: its doc_id, numbers of tokens, groups and links, and how frequent its links are.

    ``n_best`` counts links whose pair is the most frequent one of its A token, and
    ``count_sum`` adds up the counts of all links.  ``groups_sha256`` is a digest of
    all groups.  ``ranks`` and ``pieces`` are the contents of the vocabulary files.
    """
    spark = documents.sparkSession
    enc = _encoders(ranks, pieces)
    identity, size_b = enc.same, enc.size_b
    links = written(token_links(documents, ranks, pieces).withColumn("_row", F.monotonically_increasing_id()), "token-links")
    counts = count_pairs(links, identity, size_b)
    least = _least_known(counts.others, known_pairs)
    table = counts.others.filter(F.col("n") >= least).toPandas().sort_values("code")
    # A last code that no pair has keeps searches inside the table.
    known = spark.sparkContext.broadcast((identity, counts.same, counts.best, np.append(table["code"].to_numpy(dtype=np.int64), -1),
                                          np.append(table["n"].to_numpy(dtype=np.int64), 0)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identity, same, best, listed, seen = known.value
        for batch in batches:
            code, times = _flat(batch, "codes"), _flat(batch, "times")
            owner = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column("codes")).to_numpy())
            a = code // size_b
            at = np.searchsorted(listed[:-1], code)
            n = np.where(identity[a] == code % size_b, same[a], np.where(listed[at] == code, seen[at], 0))
            sums = np.zeros((len(batch), 2), dtype=np.int64)
            np.add.at(sums, owner, np.stack([times * ((n == best[a]) & (n > 0)), times * n], axis=1))
            rest = np.flatnonzero(n == 0)
            starts = np.searchsorted(owner[rest], np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_pydict({
                **{name: batch.column(name) for name in kept}, "n_best": sums[:, 0], "count_sum": sums[:, 1],
                "codes": _lists(starts, code[rest]), "times": _lists(starts, times[rest])})

    kept = [c for c in links.columns if c not in ("codes", "times")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in links.schema if f.name in kept)
    measured = links.mapInArrow(look_up, f"{schema}, n_best long, count_sum long, codes array<long>, times array<long>")
    if least <= 1:
        return measured.select("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256")
    measured = written(measured, "token-counts")
    highest = spark.createDataFrame(pd.DataFrame({"a": np.arange(len(counts.best)), "best": counts.best}), "a long, best long")
    rare = (counts.others.filter(F.col("n") < least).withColumn("a", F.expr(f"code div {size_b}"))
            .join(F.broadcast(highest), "a").select("code", "n", (F.col("n") == F.col("best")).cast("int").alias("is_best")))
    added = (measured.select("_row", F.inline(F.arrays_zip("codes", "times"))).toDF("_row", "code", "times")
             .join(rare, "code").groupBy("_row")
             .agg(F.sum(F.col("times") * F.col("is_best")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more")))
    return measured.join(added, "_row", "left").select(
        "doc_id", *_COUNTS, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document line up, with the vocabularies in ``$TOKENIZER_DIR``."""
    pieces = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return align_vocabularies(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary().ranks, pieces)
