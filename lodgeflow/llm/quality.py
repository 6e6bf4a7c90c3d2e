"""Text quality scores from hashed word n-grams.

A logistic regression over hashed words, punctuation runs and pairs of them.
It is trained with follow-the-regularised-leader updates on a bounded sample
of labelled texts, and scores every text by one sparse dot product.  A word
that follows itself counts as the feature "repeated word", whatever the word.

Odd rows: a null text is scored like an empty one, by the model's bias alone.
Null labels are not learned from.  With nothing to learn from, scores are 0.5.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import tokens
from lodgeflow.llm.ftrl import FtrlModel, sigmoid, sparse_products, unit_rows
from lodgeflow.llm.tables import labelled_sample, learning_fold

BUCKET_BITS = 18
BIAS = 1 << BUCKET_BITS
ROWS_PER_LABEL = 4000
BIAS_VALUE = 0.3
GOOD_SCORE = 0.7


def word_features(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-gram features of each text, scaled to length one, plus a bias.

    Yields the first text's index, the number of texts, and parallel arrays of
    text, bucket and value.
    """
    for first, codes, starts in tokens.blocks(texts):
        n = len(starts) - 1
        found = tokens.words(codes, starts, marks=True)
        pair = tokens.mix(found.hashes[:-1] * np.uint64(3) + found.hashes[1:])
        pair = np.where(found.hashes[:-1] == found.hashes[1:], np.uint64(1), pair)
        inside = found.text[:-1] == found.text[1:]
        grams = np.concatenate([found.hashes, pair[inside]]) >> np.uint64(64 - BUCKET_BITS)
        owner = np.concatenate([found.text, found.text[:-1][inside]])
        keys, counts = np.unique((owner << (BUCKET_BITS + 1)) + grams.astype(np.int64), return_counts=True)
        row, bucket = keys >> (BUCKET_BITS + 1), keys & ((2 << BUCKET_BITS) - 1)
        values = unit_rows(row, np.log1p(counts), n)
        yield (first, n, np.concatenate([row, np.arange(n)]), np.concatenate([bucket, np.full(n, BIAS)]),
               np.concatenate([values, np.full(n, BIAS_VALUE)]))


def train(texts: list[str | None], labels: list[int], shares: list[float], passes: int = 4) -> np.ndarray:
    """Weights of the logistic regression, for texts in the given order.

    ``shares`` tells how much of each label's rows the sample holds; the bias is
    shifted by it, so that scores are probabilities in the corpus.
    """
    examples = []
    for _, n, row, bucket, values in word_features(texts):
        order = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[order], np.arange(n + 1))
        examples += [(bucket[order[a:b]], values[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    model = FtrlModel(BIAS + 1, 1, alpha=0.5, l1=0.05, l2=0.1)
    for _ in range(passes):
        for (index, values), y in zip(examples, labels, strict=True):
            model.learn(index, values, lambda raw, y=y: sigmoid(raw) - y)
    weights = model.weights()
    share = dict(zip(labels, shares, strict=True))
    weights[BIAS] += np.log(share.get(0, 1.0) / share.get(1, 1.0)) / BIAS_VALUE
    return weights.astype(np.float32)


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                rows_per_label: int = ROWS_PER_LABEL) -> np.ndarray:
    """Train on about ``rows_per_label`` texts of each label (1: good, 0: bad).

    The sample is drawn from ``labels`` alone, so it is small enough to broadcast
    to the scan of ``documents`` however large both tables are.
    """
    sample = labelled_sample(labels.select(key, label), label, key, rows_per_label)
    texts = documents.select(key, "text").join(F.broadcast(sample), key) \
        .select("_order", "text", F.col(label).cast("int").alias("_label"), "_share")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame(columns=["_order", "text", "_label", "_share"])])
        rows = rows.sort_values(["_order", "_label", "text"])
        if len(rows):
            weights = train([t if isinstance(t, str) else None for t in rows["text"]],
                            rows["_label"].tolist(), rows["_share"].tolist())
            yield pd.DataFrame({"model": [pickle.dumps(weights)]})

    found = texts.repartition(1).mapInPandas(fit, "model binary").collect()
    return pickle.loads(found[0][0]) if found else np.zeros((BIAS + 1, 1), dtype=np.float32)


def score_texts(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(texts))
    for first, n, row, bucket, values in word_features(texts):
        scores[first:first + n] = sigmoid(sparse_products(row, bucket, values, weights, n)[:, 0])
    return scores


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` with a column score from 0 (bad) to 1 (good), replaced if it exists."""
    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(score_texts([t if isinstance(t, str) else None for t in text], weights))

    return documents.withColumn("score", score("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled documents.

    Every fourth document (by checksum of its id) is held out of the training.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = (spark.read.parquet(f"{folder}/labels.parquet")
              .filter(F.col("quality").isin(0, 1) & learning_fold("doc_id"))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    weights = fit_quality(documents, labels)
    scored = score_quality(documents, weights)
    return scored.select("doc_id", (~learning_fold("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
