"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weighted, hashed
character n-grams (one to three letters, words padded by a space).  It is
trained with follow-the-regularised-leader updates and elastic-net penalties,
and its probabilities are calibrated by one temperature, fitted on part of the
sample that the training did not see.

Odd rows: a null text, or one without a letter, gets ``UNKNOWN`` with score 0.
Labels that are null are not learned from.  With nothing to learn from, every
row is ``UNKNOWN``.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import tokens
from lodgeflow.llm.ftrl import FtrlModel, softmax, sparse_products, unit_rows
from lodgeflow.llm.tables import labelled_sample, learning_fold

UNKNOWN = "und"
BUCKETS = 1 << 14
LONGEST = 3
ROWS_PER_LANGUAGE = 1500
_TEXTS_AT_ONCE = 64


@dataclass
class LanguageModel:
    """Learned languages, feature weights, inverse document frequencies, temperature."""

    languages: list[str]
    weights: np.ndarray
    rarity: np.ndarray
    temperature: float


def ngram_counts(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Counts of hashed n-grams for a few texts at a time.

    Yields the first text's index, the number of texts, whether each has a
    letter, and parallel arrays of text, bucket and count.
    """
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        few = texts[start:start + _TEXTS_AT_ONCE]
        counts = np.zeros(len(few) * BUCKETS, dtype=np.int64)
        lettered = np.zeros(len(few), dtype=bool)
        for first, codes, starts in tokens.blocks(few):
            kind, small = tokens.classify(codes)
            letter = (kind == tokens.WORD) | (kind == tokens.SINGLE)
            letter &= ~((codes >= 48) & (codes <= 57))
            text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            lettered[first:first + len(starts) - 1] = np.bincount(text, tokens.letters(codes), len(starts) - 1) > 0
            # Runs of other characters become a single space, which marks word edges.
            kept = letter.copy()
            kept[1:] |= letter[:-1]
            symbols = np.where(letter, small, 32)[kept].astype(np.uint64)
            base = (text[kept] + first) * BUCKETS
            gram = np.zeros(len(symbols), dtype=np.uint64)
            for n in range(LONGEST):
                size = max(0, len(symbols) - n)
                gram = gram[:size] * np.uint64(0x9E3779B97F4A7C15) + symbols[n:] + np.uint64(1)
                bucket = ((gram ^ (gram >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(50)
                same = base[:size] == base[n:]
                counts += np.bincount((base[:size] + bucket.astype(np.int64))[same], minlength=len(counts))
        at = np.flatnonzero(counts)
        yield start, len(few), lettered, at // BUCKETS, at % BUCKETS, counts[at]


def train(texts: list[str], labels: list[str], passes: int = 3) -> LanguageModel:
    """Fit weights and temperature on texts in the given order."""
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    # All texts' counts are held at once, so they stay small integers; weights are computed when a text is read.
    held: list[tuple[np.ndarray, np.ndarray]] = []
    seen = np.zeros(BUCKETS)
    for _, n, _, row, bucket, count in ngram_counts(texts):
        seen += np.bincount(bucket, minlength=BUCKETS)
        cuts = np.searchsorted(row, np.arange(n + 1))
        bucket, count = bucket.astype(np.uint16), count.astype(np.uint32)
        held += [(bucket[a:b], count[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    rarity = np.log((1 + len(texts)) / (1 + seen)) + 1

    def example(k: int) -> tuple[np.ndarray, np.ndarray]:
        index = held[k][0].astype(np.int64)
        return index, unit_rows(np.zeros(len(index), dtype=int), np.log1p(held[k][1].astype(np.int64)) * rarity[index], 1)

    model = FtrlModel(BUCKETS, len(languages))
    goal = np.eye(len(languages))
    fitted = np.arange(len(texts)) % 5 != 4
    for _ in range(passes):
        for k in np.flatnonzero(fitted):
            index, values = example(k)
            model.learn(index, values, lambda raw, y=goal[target[k]]: softmax(raw) - y)
    weights = model.weights()
    rest = np.flatnonzero(~fitted)
    temperature = 1.0
    if len(rest):
        raw = np.stack([values @ weights[index] for index, values in map(example, rest)])
        choices = np.geomspace(0.05, 5.0, 60)
        losses = [-np.log(softmax(raw / t)[np.arange(len(rest)), target[rest]] + 1e-9).mean() for t in choices]
        temperature = float(choices[int(np.argmin(losses))])
    return LanguageModel(languages, weights.astype(np.float32), rarity, temperature)


def fit_languages(documents: DataFrame, label: str = "lang", key: str = "doc_id",
                  rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``rows_per_language`` labelled texts of each language.

    The sample is bounded, so one task can train on it whatever the corpus size.
    """
    sample = labelled_sample(documents.filter(F.col("text").isNotNull()), label, key, rows_per_language) \
        .select("_order", "text", F.col(label).alias("_label"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame(columns=["_order", "text", "_label"])])
        rows = rows.sort_values(["_order", "text"])
        if len(rows):
            model = train(rows["text"].tolist(), rows["_label"].tolist())
            yield pd.DataFrame({"model": [pickle.dumps(model)]})

    found = sample.repartition(1).mapInPandas(fit, "model binary").collect()
    if not found:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype=np.float32), np.ones(BUCKETS), 1.0)
    return pickle.loads(found[0][0])


def predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability."""
    names = np.full(len(texts), UNKNOWN, dtype=object)
    scores = np.zeros(len(texts))
    if model.languages:
        for start, n, lettered, row, bucket, count in ngram_counts(texts):
            values = unit_rows(row, np.log1p(count) * model.rarity[bucket], n)
            chance = softmax(sparse_products(row, bucket, values, model.weights, n) / model.temperature)
            best = chance.argmax(axis=1)
            names[start:start + n] = np.where(lettered, np.array(model.languages, dtype=object)[best], UNKNOWN)
            scores[start:start + n] = np.where(lettered, chance[np.arange(n), best], 0.0)
    return names.tolist(), scores


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with columns lang_pred and score; columns of these names are replaced."""
    @F.pandas_udf("lang string, score double")
    def guess(text: pd.Series) -> pd.DataFrame:
        names, scores = predict([t if isinstance(t, str) else None for t in text], model)
        return pd.DataFrame({"lang": names, "score": scores})

    found = documents.withColumn("_language", guess("text"))
    return (found.withColumn("lang_pred", F.col("_language.lang"))
            .withColumn("score", F.col("_language.score")).drop("_language"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled part of the corpus.

    Every fourth document (by checksum of its id) is held out of the training.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    learning = learning_fold("doc_id")
    model = fit_languages(documents.filter(learning))
    return identify_languages(documents.select("doc_id", "text", (~learning).alias("held_out")), model) \
        .select("doc_id", "held_out", "lang_pred", "score")
