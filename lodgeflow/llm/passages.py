"""Passages that documents share, exactly or with edits, by collinear chaining.

Each document becomes a sequence of 16-bit word codes.  Seeds are runs of six
words with the smallest hash among ten neighbours.  Every occurrence of a seed is
matched with the seed's first occurrence alone, so a passage that very many
documents share costs one match per occurrence, never one per pair.

The parts of a passage may each occur earlier in other documents, and seeds then lead
there.  Runs of 31 words, of which every unedited passage holds one, are therefore seeds
too, with first occurrences of their own.  What repeats but lies in no passage yet is
matched once more, by seeds that span the parts: all runs of 50 words around a repeated
run of 31, so that every unedited passage is found, and pairs of near seeds that first
occurred in different documents, for passages with edits where their parts meet.

For each pair of documents, matches on one diagonal merge into segments.  Segments
in the same order in both documents are chained, at a cost for the words between
them; a Fenwick tree finds each segment's best predecessor.  Chains are then
aligned word by word: their gaps are compared and their ends extended, past edits
too while enough words agree.  Passages of 50 words and more with a similarity of
0.8 remain.  Where a document repeats itself, each of its words is reported once for
the same other document, not once for every place there that it equals.

Odd rows: null and empty texts share nothing.  Rows with the same doc_id are
documents of their own, and passages within one document do not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import tokens
from lodgeflow.llm.numbering import numbered
from lodgeflow.llm.tables import written

SEED_WORDS = 6
SEED_WINDOW = 10
SHORTEST = 50
# Long seeds start at the smallest hash among this many neighbours: any 50 words then hold a whole one.
LONG_SEED_WINDOW = 20
LONG_SEED_WORDS = SHORTEST - LONG_SEED_WINDOW + 1
SIMILARITY = 0.8
GAP_COST = 0.25
LONGEST_GAP = 30
# An extension ends where edits outnumber the equal words after them by this many.
MOST_EDITS_AHEAD = 6
# A seed's place is its document's number and word position in one integer.
PLACE_BITS = 24
_WINDOWS_AT_ONCE = 4096
_PASSAGE = "first_word int, words int, other_first_word int, other_words int, similarity double"


def word_codes(documents: DataFrame) -> DataFrame:
    """Numbered documents (number, doc_id, codes) with two bytes per word."""
    @F.pandas_udf("binary")
    def encode(text: pd.Series) -> pd.Series:
        out: list[bytes] = []
        for _, codes, starts in tokens.blocks([t if isinstance(t, str) else None for t in text]):
            found = tokens.words(codes, starts)
            short = (found.hashes >> np.uint64(48)).astype("<u2")
            cuts = np.searchsorted(found.text, np.arange(len(starts)))
            out += [short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pd.Series(out)

    return numbered(documents.select("doc_id", encode("text").alias("codes")), "passage-codes")


def _spread(values: np.ndarray, size: int, pick: np.ufunc, backwards: bool) -> np.ndarray:
    """The smallest or largest of ``size`` values from (or up to) each position."""
    out = values.copy()
    for k in range(1, size):
        if backwards:
            out[k:] = pick(out[k:], values[:-k])
        else:
            out[:-k] = pick(out[:-k], values[k:])
    return out


def _chosen(runs: np.ndarray, window: int) -> np.ndarray:
    """Where a run has the smallest hash in some window of neighbours; of equal neighbours, the first."""
    least = _spread(runs, window, np.minimum, False)
    chosen = runs == _spread(least, window, np.maximum, True)
    chosen[1:] &= runs[1:] != runs[:-1]
    return chosen


def _long_seeds(runs: np.ndarray, at: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the long seeds, from the runs of a seed's length that cover them."""
    last = LONG_SEED_WORDS - SEED_WORDS
    first = np.flatnonzero(_chosen(runs, LONG_SEED_WINDOW))
    first = first[first + last < len(runs)]
    first = first[text[at[first]] == text[at[first + last]]]
    joined = np.zeros(len(first), dtype=np.uint64)
    for step in [*range(0, last, SEED_WORDS), last]:
        joined = tokens.mix(joined * np.uint64(31) + runs[first + step])
    return joined, at[first]


def seeds(coded: DataFrame) -> DataFrame:
    """The seeds of all documents: hash and place.  Hashes of long seeds are odd, others even."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                few = batch[first:first + 500]
                words = [np.frombuffer(c, dtype="<u2") for c in few["codes"]]
                sizes = np.array([len(w) for w in words])
                text = np.repeat(np.arange(len(words)), sizes)
                if not len(text):
                    continue
                runs, at = tokens.windows(np.concatenate(words).astype(np.uint64) + np.uint64(1), text, SEED_WORDS)
                chosen = _chosen(runs, SEED_WINDOW)
                long, long_at = _long_seeds(runs, at, text)
                found = np.concatenate([runs[chosen] & ~np.uint64(1), long | np.uint64(1)])
                at = np.concatenate([at[chosen], long_at])
                begins = np.cumsum(sizes) - sizes
                place = (few["number"].to_numpy()[text[at]] << PLACE_BITS) + at - begins[text[at]]
                yield pd.DataFrame({"seed": found.astype(np.int64), "place": place})

    return coded.select("number", "codes").mapInPandas(find, "seed long, place long")


def best_chains(segments: np.ndarray) -> list[np.ndarray]:
    """Chains of segments (start, other start, length), each in order in both documents.

    Segments come by start.  The tree holds the best chain that ends before each
    position of the other document; costs for skipped words are linear, so that they
    can be split between a chain's end and its successor's start.
    """
    start, other, length = segments.T
    ends = np.unique(other + length)
    tree = [(-1e18, -1)] * (len(ends) + 1)
    score, before = np.zeros(len(segments)), np.full(len(segments), -1)
    waiting = np.argsort(start + length, kind="stable")
    ready = 0
    for i in range(len(segments)):
        while start[waiting[ready]] + length[waiting[ready]] <= start[i]:
            j = waiting[ready]
            value = (score[j] + GAP_COST * (start[j] + other[j] + 2 * length[j]), j)
            k = int(np.searchsorted(ends, other[j] + length[j])) + 1
            while k < len(tree):
                tree[k] = max(tree[k], value)
                k += k & -k
            ready += 1
        k, best = int(np.searchsorted(ends, other[i], side="right")), (-1e18, -1)
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP_COST * (start[i] + other[i])
        score[i] = length[i] + max(gain, 0.0)
        before[i] = best[1] if gain > 0 else -1
    chains, used = [], np.zeros(len(segments), dtype=bool)
    for i in np.argsort(-score, kind="stable"):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            found = segments[chain[::-1]]
            gaps = np.maximum(found[1:, 0] - found[:-1, 0] - found[:-1, 2], found[1:, 1] - found[:-1, 1] - found[:-1, 2])
            chains += np.split(found, np.flatnonzero(gaps > LONGEST_GAP) + 1)
    return chains


def chained(matches: DataFrame, fewest: int) -> DataFrame:
    """The chains of each pair of documents, from matches (number, other, at, other_at, words).

    Chains of less than ``fewest`` words are left out.
    """

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((0, 5), dtype=np.int64)

        def work(rows: np.ndarray) -> pd.DataFrame:
            number, other, at, other_at, words = rows.T
            pair = (number[1:] != number[:-1]) | (other[1:] != other[:-1])
            turn = np.r_[False, pair | (at[1:] - other_at[1:] != at[:-1] - other_at[:-1])]
            # How far the matches of one diagonal reach so far; long ones can reach past later short ones.
            base = np.cumsum(turn) << PLACE_BITS + 1
            reach = np.maximum.accumulate(base + at + words) - base
            first = np.flatnonzero(np.r_[True, turn[1:] | (at[1:] - reach[:-1] > SEED_WINDOW)])
            last = np.append(first[1:], len(rows)) - 1
            segments = np.stack([at[first], other_at[first], reach[last] - at[first]], axis=1)
            groups = np.flatnonzero(np.r_[True, pair][first])
            out = []
            for a, b in zip(groups, np.append(groups[1:], len(first)), strict=True):
                if segments[b - 1, 0] + segments[b - 1, 2] - segments[a, 0] < fewest:
                    continue
                chains = [found.ravel().tolist() for found in ([segments[a:b]] if b - a == 1 else best_chains(segments[a:b]))
                          if found[-1, 0] + found[-1, 2] - found[0, 0] >= fewest]
                if chains:
                    out.append((number[first[a]], other[first[a]], chains))
            return pd.DataFrame(out, columns=["number", "other", "chains"])

        for batch in batches:
            held = np.concatenate([held, batch.to_numpy(dtype=np.int64)])
            edge = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(axis=1))
            if len(edge):
                yield work(held[:edge[-1] + 1])
                held = held[edge[-1] + 1:]
        if len(held):
            yield work(held)

    ordered = matches.select("number", "other", "at", "other_at", "words").repartition("number", "other") \
        .sortWithinPartitions("number", "other", "at", "other_at")
    return ordered.mapInPandas(chain, "number long, other long, chains array<array<int>>")


def common_words(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, with the rows of its table as bits."""
    where: dict[int, int] = {}
    for i, word in enumerate(left.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = row = (1 << len(left)) - 1
    for word in right.tolist():
        hit = row & where.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(left) - row.bit_count()


def extend(a: np.ndarray, b: np.ndarray, same: int, words: int, other_words: int) -> tuple[int, int, int]:
    """Words to add to a passage from the starts of ``a`` and ``b``, and how many of them agree.

    The passage has ``same`` of ``words`` and ``other_words`` in common so far.  Each
    round allows one more edit (a word changed, added or left out) and follows equal
    words as far as they go.  The best end has the most equal words less edits, and
    leaves the passage similar enough, or no less similar than it was.
    """
    def slide(x: int, y: int) -> int:
        size, reach = 16, min(len(a) - x, len(b) - y)
        done = 0
        while done < reach:
            differs = np.flatnonzero(a[x + done:x + min(done + size, reach)] != b[y + done:y + min(done + size, reach)])
            if len(differs):
                return done + int(differs[0])
            done, size = min(done + size, reach), size * 4
        return reach

    least = min(SIMILARITY, same / max(words, other_words))
    first = slide(0, 0)
    best = (first, 2 * first, first, first, first)
    # By diagonal: the words passed in ``a`` and those of them that agree.
    ends, edits = {0: (first, first)}, 0
    while ends:
        edits += 1
        reached: dict[int, tuple[int, int]] = {}
        for k, (x, agree) in ends.items():
            for diagonal, at in ((k, x + 1), (k + 1, x + 1), (k - 1, x)):
                if at <= len(a) and at - diagonal <= len(b):
                    reached[diagonal] = max(reached.get(diagonal, (-1, -1)), (at, agree))
        ends = {}
        for k, (x, agree) in reached.items():
            more = slide(x, x - k)
            x, agree = x + more, agree + more
            ends[k] = (x, agree)
            if more and (same + agree) / max(words + x, other_words + x - k) >= least:
                best = max(best, (agree - edits, 2 * x - k, x, x - k, agree))
        ends = {k: end for k, end in ends.items() if end[1] - edits > best[0] - MOST_EDITS_AHEAD}
    return best[2:]


def align(codes: bytes, other_codes: bytes, segments: np.ndarray) -> tuple[int, int, int, int, float]:
    """Compare a chain's gaps, extend its ends, and measure the passage's similarity."""
    a, b = np.frombuffer(codes, dtype="<u2"), np.frombuffer(other_codes, dtype="<u2")
    found = segments.reshape(-1, 3).astype(int)
    start, other = int(found[0, 0]), int(found[0, 1])
    end, other_end = int(found[-1, 0] + found[-1, 2]), int(found[-1, 1] + found[-1, 2])
    same = int(found[:, 2].sum())
    for left, right in zip(found[:-1], found[1:], strict=True):
        same += common_words(a[left[0] + left[2]:right[0]], b[left[1] + left[2]:right[1]])
    back, other_back, agree = extend(a[:start][::-1], b[:other][::-1], same, end - start, other_end - other)
    start, other, same = start - back, other - other_back, same + agree
    ahead, other_ahead, agree = extend(a[end:], b[other_end:], same, end - start, other_end - other)
    words, other_words = end + ahead - start, other_end + other_ahead - other
    return start, words, other, other_words, (same + agree) / max(words, other_words)


def pair_passages(codes: bytes, other_codes: bytes, chains: list[np.ndarray]) -> list[tuple[int, int, int, int, float]]:
    """The passages of two documents, longest chains first; chains within a passage already found add nothing."""
    out: list[tuple[int, int, int, int, float]] = []
    for segments in sorted(chains, key=lambda c: int(c[0]) - int(c[-3]) - int(c[-1])):
        start, end = segments[0], segments[-3] + segments[-1]
        if any(p[0] <= start and end <= p[0] + p[1] for p in out):
            continue
        found = align(codes, other_codes, segments)
        if found[1] >= SHORTEST and found[4] >= SIMILARITY:
            out.append(found)
    return out


def spanning_seeds(codes: np.ndarray, end: np.ndarray, at: np.ndarray, first: np.ndarray,
                   long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of seeds that span the repeated parts of documents.

    The documents lie one after another in ``codes``, at least 50 words apart, and ``end``
    says for each word where its document ends.  ``at`` and ``first`` are the places of
    repeated seeds, here and where they first occurred.  Hashes of runs of 50 words are odd,
    others even.
    """
    starts = np.unique((at[long][:, None] - np.arange(LONG_SEED_WINDOW)).ravel())
    starts = starts[starts >= 0]
    starts = starts[starts + SHORTEST <= end[starts]]
    factors = tokens.mix(np.arange(1, SHORTEST + 1)) | np.uint64(1)
    hashes = [np.zeros(0, dtype=np.uint64)]
    for k in range(0, len(starts), _WINDOWS_AT_ONCE):
        runs = codes[starts[k:k + _WINDOWS_AT_ONCE, None] + np.arange(SHORTEST)].astype(np.uint64)
        hashes.append(tokens.mix(((runs + np.uint64(1)) * factors).sum(axis=1, dtype=np.uint64)) | np.uint64(1))
    order = np.argsort(at[~long], kind="stable")
    at, first = at[~long][order], first[~long][order]
    places = [starts]
    # Which seeds lie next to an edit depends on it, so all those near each other are paired.
    for step in range(1, SHORTEST):
        near = at[step:] - at[:-step] < SHORTEST
        if not near.any():
            break
        left = np.flatnonzero(near & (first[step:] >> PLACE_BITS != first[:-step] >> PLACE_BITS))
        pair = tokens.mix(tokens.mix(first[left]) * np.uint64(31) + first[left + step].astype(np.uint64))
        # Both seeds of a pair are matched, as edits can change their distance.
        hashes += [pair & ~np.uint64(1), tokens.mix(pair) & ~np.uint64(1)]
        places += [at[left], at[left + step]]
    return np.concatenate(hashes), np.concatenate(places)


def _outside(met: DataFrame, passages: DataFrame) -> DataFrame:
    """Matched seeds that lie in no passage; long ones with all runs of 50 words around them."""
    covered = passages.groupBy("number").agg(F.collect_list(F.struct(
        "first_word", (F.col("first_word") + F.col("words")).alias("end"))).alias("covered"))
    at = F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    around = F.when(F.col("words") == LONG_SEED_WORDS, LONG_SEED_WINDOW - 1).otherwise(0)
    inside = F.exists("covered", lambda c: (c["first_word"] <= F.greatest(at - around, F.lit(0)))
                      & (c["end"] >= at + F.col("words") + around))
    return (met.withColumn("number", F.shiftright("place", PLACE_BITS)).join(covered, "number", "left")
            .filter(~F.coalesce(inside, F.lit(False))).select("place", "first", "words"))


def _seeds_across_parts(coded: DataFrame, met: DataFrame, passages: DataFrame) -> DataFrame:
    """Seeds (hash and place) that span repeated parts, if these lie outside the passages of some document."""
    apart = np.zeros(SHORTEST, dtype="<u2")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                few = batch[k:k + 500]
                words = [np.append(np.frombuffer(c, dtype="<u2"), apart) for c in few["codes"]]
                sizes = np.array([len(w) for w in words])
                begins = np.cumsum(sizes) - sizes
                place, first, long = (np.concatenate(few[name].tolist()) for name in ("place", "first", "long"))
                at = (place & ((1 << PLACE_BITS) - 1)) + np.repeat(begins, [len(x) for x in few["place"]])
                hashes, at = spanning_seeds(np.concatenate(words), np.repeat(begins + sizes - SHORTEST, sizes), at, first,
                                            long.astype(bool))
                text = np.searchsorted(begins, at, side="right") - 1
                place = (few["number"].to_numpy()[text] << PLACE_BITS) + at - begins[text]
                yield pd.DataFrame({"seed": hashes.astype(np.int64), "place": place})

    wanted = _outside(met.filter("place <> first"), passages).select("first", "words").distinct()
    repeated = (met.join(wanted, ["first", "words"], "left_semi").groupBy(F.shiftright("place", PLACE_BITS).alias("number"))
                .agg(F.collect_list(F.struct("place", "first", (F.col("words") == LONG_SEED_WORDS).alias("long"))).alias("met")))
    return (coded.join(repeated, "number").select("number", "codes", "met.place", "met.first", "met.long")
            .mapInPandas(find, "seed long, place long"))


def _matched(found: DataFrame, again: DataFrame, long_words: int) -> DataFrame:
    """Each seed's place with the seed's first place, for seeds of several documents; ``again`` equals ``found``."""
    first = (found.groupBy("seed").agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .filter(F.shiftright("first", PLACE_BITS) != F.shiftright("last", PLACE_BITS)).select("seed", "first"))
    # Read from files, this side has its own shuffle, and Spark can split a very common seed.
    first = written(first, "passage-seeds")
    words = F.when(F.col("seed").bitwiseAND(F.lit(1)) == 1, long_words).otherwise(SEED_WORDS)
    return again.join(first, "seed").select("place", "first", words.alias("words"))


def _aligned(met: DataFrame, coded: DataFrame, fewest: int) -> DataFrame:
    """Passages between the documents of matched seeds."""
    position = F.lit((1 << PLACE_BITS) - 1)
    matches = met.select(F.shiftright("place", PLACE_BITS).alias("number"), F.shiftright("first", PLACE_BITS).alias("other"),
                         F.col("place").bitwiseAND(position).alias("at"), F.col("first").bitwiseAND(position).alias("other_at"),
                         "words").filter("number <> other")

    @F.pandas_udf(f"array<struct<{_PASSAGE.replace(' ', ':').replace(',:', ',')}>>")
    def aligned(codes: pd.Series, other_codes: pd.Series, chains: pd.Series) -> pd.Series:
        names = [x.split()[0] for x in _PASSAGE.split(", ")]
        return pd.Series([[dict(zip(names, found, strict=True)) for found in pair_passages(*x)]
                          for x in zip(codes, other_codes, chains, strict=True)], dtype=object)

    other = coded.select(F.col("number").alias("other"), F.col("doc_id").alias("other_doc_id"), F.col("codes").alias("other_codes"))
    return (chained(matches, fewest).join(coded, "number").join(other, "other")
            .select("number", "doc_id", "other_doc_id", F.explode(aligned("codes", "other_codes", "chains")).alias("passage"))
            .select("number", "doc_id", "passage.first_word", "passage.words", "other_doc_id", "passage.other_first_word",
                    "passage.other_words", "passage.similarity"))


def shared_passages(documents: DataFrame) -> DataFrame:
    """One row per passage that a document shares with an earlier one.

    Columns: doc_id, first_word, words, other_doc_id, other_first_word,
    other_words, similarity.
    """
    coded = word_codes(documents)
    met = written(_matched(seeds(coded), seeds(coded), LONG_SEED_WORDS), "passage-matches")
    passages = written(_aligned(met, coded, SHORTEST - 2 * (SEED_WORDS + SEED_WINDOW)), "passages")
    spanning = written(_seeds_across_parts(coded, met, passages), "passage-spans")
    more = _aligned(_outside(_matched(spanning, spanning, SHORTEST), passages), coded, SEED_WORDS)
    return passages.unionByName(more).drop("number")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages that documents share."""
    return shared_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
