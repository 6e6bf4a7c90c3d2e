"""Exact duplicates against a plain grouping of whole texts."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from lodgeflow.llm.exact_duplicates import equal_texts, without_copies

# Made-up texts: copies with other white space, look-alikes, empty, null and very long ones.
TEXTS = ["one two", "one  two", "one\t\n two", "one two ", " one two", "one two", "One two", "", None, " ", "\n\n", "x" * 300_000,
         "x" * 300_000, *["copied a hundred times"] * 100, *[f"text {k % 7}" for k in range(40)]]


def expected(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    return sorted((key, min(keys), len(keys), key == min(keys)) for keys in groups.values() for key in keys)


@pytest.mark.parametrize("digest", [None, lambda c: F.pmod(F.length(c), F.lit(3)).cast("string"), lambda c: F.lit("same")])
@pytest.mark.parametrize("frequent", [4, 1000])
def test_groups_equal_those_of_whole_texts(spark, digest, frequent):
    rows = [(1000 - k, t) for k, t in enumerate(TEXTS)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, digest string").repartition(7)
    found = equal_texts(frame, frequent=frequent, **({"digest": digest} if digest else {})).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == expected(rows)
    if not digest:
        texts = dict(rows)
        assert all(r.digest == hashlib.sha256(re.sub(r"[ \t-\r]+", " ", texts[r.doc_id] or "").encode()).hexdigest() for r in found)


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b", 1), (2, "a  b", 2), (2, "a  b", 2), (None, "a b", 3), (None, "c", 4), (None, "c", 5), (7, "d", 6), (8, None, 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, keep_id long")
    kept = without_copies(frame)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "c"), (2, "a  b"), (7, "d"), (8, "")]
    assert without_copies(frame.limit(0)).count() == equal_texts(frame.limit(0)).count() == 0
