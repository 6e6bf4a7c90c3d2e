"""Corpus operators on small rows made up for these tests, with odd rows among them."""

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from lodgeflow.llm import (
    decontamination, language_id, near_duplicates, packing, passages, quality, repeated_bytes,
    secret_scan, warc,
)

DOCUMENT = "doc_id long, text string, lang string, score string"


def prose(seed: int, words: int, letters: str = "abcdefghijklmnop") -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices(letters, k=source.randint(2, 8))) for _ in range(words))


def documents(spark, texts):
    """Rows with ids from 0, a column whose name clashes with results, and repeated and null rows."""
    rows = [(i, t, "xx", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None), (None, prose(1, 30), None, None)], DOCUMENT)


def test_languages_are_told_apart_and_odd_rows_are_unknown(spark):
    texts = [(k, prose(k, 40, "aeioulmn" if k % 2 else "krtzgdps"), "soft" if k % 2 else "hard") for k in range(120)]
    model = language_id.fit_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    fresh = documents(spark, [prose(500, 30, "aeioulmn"), prose(501, 30, "krtzgdps"), "123 --- 456", "k" * 50_000])
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(fresh, model).collect()}
    assert [found[k][0] for k in (0, 1, 2, 3, 900, 901)] == ["soft", "hard", "und", "hard", "und", "und"]
    assert all(0 <= score <= 1 for _, score in found.values())
    nothing = language_id.fit_languages(fresh.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(fresh, nothing).collect()} == {"und"}


def test_language_training_holds_few_bytes_for_each_ngram():
    texts = [prose(k, 400, "abcdefghijklmnopqrstuvwxyz") for k in range(1000)]
    grams = sum(len(row) for _, _, _, row, _, _ in language_id.ngram_counts(texts))
    tracemalloc.start()
    language_id.train(texts, ["one", "two"] * 500, passes=0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Counting a few texts at a time takes about 40 MB whatever their number.
    assert peak < 10 * grams + 40e6


def test_quality_scores_separate_held_out_texts():
    good = [prose(k, 60) for k in range(200)]
    bad = [" ".join(w.upper() + "!!" for w in prose(1000 + k, 60).split()) for k in range(200)]
    texts, labels = [*good[:150], *bad[:150]], [1] * 150 + [0] * 150
    order = np.random.default_rng(1).permutation(300)
    weights = quality.train([texts[k] for k in order], [labels[k] for k in order], [1.0] * 300)
    assert (quality.score_texts(good[150:], weights) > 0.7).all()
    assert (quality.score_texts(bad[150:], weights) < 0.7).all()
    assert np.isfinite(quality.score_texts([None, "", "a" * 100_000], weights)).all()


def test_archive_round_trip(spark, scratch):
    shared = "é" * 600
    pages = [(1, "u1", shared), (2, "u2", shared), (5, "u\n5", shared), (5, "u5", "short"), (3, None, "short"), (4, "u4", None),
             (None, "u", "x" * 2000), (7, "u7", "<p>" * 50_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_archive(frame, f"{scratch}/archive", file_bytes=400)
    assert manifest.count() > 1 and manifest.agg({"records": "sum"}).first()[0] == len(pages)
    found = warc.read_archive(spark, f"{scratch}/archive").collect()
    want = sorted((str(i), len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in pages)
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in found) == want
    revisits = {(r.page_id, r.refers_to) for r in found if r.record_type == "revisit"}
    assert revisits == {(1, 5), (2, 5)}
    assert sum(r.payload == shared.encode() for r in found) == 1


def test_benchmark_questions_are_found_with_other_values(spark):
    question = "Then Anna bought 12 apples for 3 coins and gave Peter 12 pears so how many fruits has she left over now"
    consistent = question.replace("12", "40").replace("Anna", "Maria")
    inconsistent = question.replace("12", "40", 1).replace("3 coins", "9 coins").replace("Anna", "Ben")
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    frame = documents(spark, [f"{prose(2, 50)}. {question}. {prose(3, 50)}", f"{prose(4, 20)}. {consistent}", prose(5, 300), inconsistent])
    found = {r.doc_id: (r.item_id, r.kind) for r in decontamination.benchmark_matches(frame, benchmark).collect()}
    assert found[0] == (1, "verbatim") and found[1] == (1, "reparameterised")
    assert set(found) <= {0, 1, 3} and found.get(3, (0, ""))[1] != "verbatim"
    kept = decontamination.without_benchmarks(frame, benchmark)
    assert kept.columns == frame.columns and {2, 900, 901, None} <= {r.doc_id for r in kept.collect()}


def test_benchmark_questions_are_found_with_longer_values_and_dense_slots(spark):
    walk = "Anna walks 12 km to the old mill and Anna then rests there. Peter follows her after 3 hours so how fast does Peter walk"
    sums = "Compute 12 + 7 - 3 + 45 - 6 + 81 - 20 + 9"
    benchmark = spark.createDataFrame([(1, walk), (2, sums)], "item_id long, text string")
    wrong = walk.replace("Anna", "Ben", 1).replace("Peter", "Tom", 1).replace("12 km", "5 km")
    texts = [walk.replace("12 km", "8 miles"), walk.replace("Anna", "Mary Ann"), walk.replace("Anna", "Zoe").replace("Peter", "Carl"),
             f"{prose(1, 9)}. {sums}. {prose(2, 9)}", walk.lower(), f"{wrong}. {prose(3, 40)}. {walk}", wrong, prose(4, 200),
             walk.replace("the old mill", "the very old mill").replace("so how", "so tell me how")]
    found = {(r.doc_id, r.item_id): r.kind for r in decontamination.benchmark_matches(documents(spark, texts), benchmark).collect()}
    other, same = "reparameterised", "verbatim"
    assert found == {(0, 1): other, (1, 1): other, (2, 1): other, (3, 2): same, (4, 1): same, (5, 1): same, (8, 1): same}


def test_passages_with_edits_are_found(spark):
    passage = prose(50, 80).split()
    edited = [*passage[:30], "changed", *passage[31:60], "added", *passage[60:]]
    frame = documents(spark, [f"{prose(1, 90)} {' '.join(passage)} {prose(2, 40)}", f"{prose(3, 10)} {' '.join(edited)}",
                              prose(4, 500), "same " * 3000])
    found = passages.shared_passages(frame.filter("doc_id is not null")).collect()
    assert [(r.doc_id, r.first_word, r.other_first_word) for r in found] in ([(1, 10, 90)], [(0, 90, 10)])
    assert 0.95 < found[0].similarity < 1


def test_passages_whose_parts_occur_earlier_elsewhere_are_found(spark):
    # Two documents share 60 words, and each part of these occurs in an earlier document of its own.
    texts, wanted = [], set()
    for k, cuts in enumerate([(30,), (25,), (35,), (20, 40), (15, 30, 45)] * 4):
        passage = prose(1000 + k, 60, "abcdefghijklmnopqrstuvwxyz").split()
        for j, (a, b) in enumerate(zip((0, *cuts), (*cuts, 60), strict=True)):
            texts.append(f"{prose(2000 + 10 * k + j, 50)} {' '.join(passage[a:b])} {prose(3000 + 10 * k + j, 50)}")
        wanted.add((len(texts) + 1, len(texts)))
        texts += [f"{prose(4000 + 2 * k + j, 40)} {' '.join(passage)} {prose(5000 + 2 * k + j, 40)}" for j in range(2)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {(r.doc_id, r.other_doc_id): r for r in passages.shared_passages(frame).collect()}
    assert found.keys() == wanted and all(r.words >= 60 and r.similarity > 0.95 for r in found.values())


def test_passages_are_found_whose_long_runs_all_occur_earlier_elsewhere(spark):
    """Every run of 45 words, or each half around an edit, has an earlier document of its own."""
    texts, later = [], []
    for k in range(6):
        passage = prose(6000 + k, 50, "abcdefghijklmnopqrstuvwxyz").split()
        texts += [f"{prose(6100 + 10 * k + j, 40)} {' '.join(passage[j:j + 45])} {prose(6200 + 10 * k + j, 40)}" for j in range(6)]
        later.append([" ".join(passage)] * 2)
        halves = [prose(6300 + 2 * k + j, 29, "abcdefghijklmnopqrstuvwxyz") for j in range(2)]
        texts += [f"{prose(6400 + 2 * k + j, 40)} {half} {prose(6500 + 2 * k + j, 40)}" for j, half in enumerate(halves)]
        later.append([f"{halves[0]} {word} {halves[1]}" for word in ("changed", "altered")])
    first = len(texts)
    for k, pair in enumerate(later):
        texts += [f"{prose(6600 + 2 * k + j, 40)} {passage} {prose(6700 + 2 * k + j, 40)}" for j, passage in enumerate(pair)]
    frame = documents(spark, texts).filter("doc_id is not null").coalesce(1)
    found = {(r.doc_id, r.other_doc_id) for r in passages.shared_passages(frame).collect()}
    assert {(first + 2 * k + 1, first + 2 * k) for k in range(len(later))} <= found


def test_documents_that_repeat_a_line_share_one_passage(spark):
    line = "the same few words again and"
    frame = documents(spark, [f"{prose(k, 20)} {' '.join([line] * 60)} {prose(90 + k, 20)}" for k in range(4)])
    found = passages.shared_passages(frame.filter("doc_id is not null")).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3]
    assert all(r.words >= 360 for r in found)


def test_short_passages_with_edits_near_their_ends_are_found(spark):
    texts = []
    for k in range(20):
        passage = prose(100 + k, 56, "abcdefghijklmnopqrstuvwxyz").split()
        edited = [*passage[:4], "changed", *passage[5:51], "altered", *passage[52:]]
        texts += [f"{prose(200 + k, 60)} {' '.join(passage)} {prose(300 + k, 60)}", f"{prose(400 + k, 30)} {' '.join(edited)} {prose(500 + k, 30)}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.shared_passages(frame).collect()
    assert {frozenset((r.doc_id, r.other_doc_id)) for r in found} == {frozenset((2 * k, 2 * k + 1)) for k in range(20)}
    assert all(r.words >= 56 and r.similarity > 0.9 for r in found)


def test_common_words_is_the_longest_common_subsequence():
    source = np.random.default_rng(3)
    for _ in range(50):
        a, b = source.integers(0, 4, source.integers(0, 12)), source.integers(0, 4, source.integers(0, 12))
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert passages.common_words(a, b) == table[-1, -1]


def kept_by_brute_force(frame):
    seen, want = set(), {}
    for row in sorted(frame.collect(), key=lambda r: r.doc_id):
        data = (row.text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        want[row.doc_id] = bytes(x for x, g in zip(data, gone, strict=True) if not g)
    return want


def test_repeated_bytes_match_brute_force(spark):
    shared = prose(9, 60)
    texts = [prose(1, 40) + shared, shared[:150] + "é" + shared[150:], prose(2, 20), shared + shared, "ab" * 200, "short"]
    frame = documents(spark, texts).filter("doc_id is not null")
    want = kept_by_brute_force(frame)
    found = repeated_bytes.without_repeated_bytes(frame).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == want
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found)


def test_repeated_bytes_are_found_across_blocks_of_documents(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", 2000)
    source, parts = random.Random(5), [prose(600 + k, 30) for k in range(12)]
    texts = ["".join(p[source.randrange(40):] for p in source.choices(parts, k=3)) + prose(k, source.randint(0, 30)) for k in range(60)]
    frame = documents(spark, texts).filter("doc_id is not null")
    found = repeated_bytes.without_repeated_bytes(frame).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == kept_by_brute_force(frame)


def test_repeated_bytes_send_less_than_the_texts():
    texts = [prose(k, 2000).encode() for k in range(20)]
    block = repeated_bytes.Block(pd.DataFrame({"doc_id": range(20), "crc": 0, "bytes": texts}))
    names = np.unique(block.names(block.suffixes()[0], 4))
    sent = repeated_bytes._sent(0, 4, names, None, np.zeros(0, dtype=bool))
    size = sent[["keys", "values", "state"]].map(lambda x: len(x or b"")).to_numpy().sum()
    assert len(names) > len(block.data) / 8 and size < 0.6 * len(block.data)


def test_near_duplicates_form_classes(spark):
    base = prose(7, 300).split()
    copies = [" ".join([*base[:k], f"edit{k}", *base[k + 1:]]) for k in (20, 150, 280)]
    half = " ".join(base[:150]) + " " + prose(8, 150)
    frame = documents(spark, [" ".join(base), *copies, " ".join(base), half, "one two", "one two"])
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.near_duplicate_classes(frame).collect()}
    assert {found[k] for k in range(5)} == {(0, 5)}
    assert found[5] == (5, 1) and found[6] == found[7] == (6, 2) and found[900] == (900, 1)
    kept = near_duplicates.without_near_duplicates(frame.unionByName(frame.filter("doc_id = 5")))
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, 0, 5, 6, 900, 901]


def test_near_copies_are_found_in_a_family_of_half_similar_texts(spark):
    template, texts = prose(70, 280), []
    for k in range(250):
        own = prose(1000 + k, 40)
        texts += [f"{template} {own} {prose(2000 + k, 20)}", f"{template} {own} {prose(3000 + k, 20)}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.near_duplicate_classes(frame).collect()}
    assert found == {i: (i - i % 2, 2) for i in range(len(texts))}


def test_secrets_are_found_and_masked(spark):
    # These credentials are made up for the test.
    source = random.Random(4)
    random_key = "".join(source.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=60))
    texts = ['é Password: "hunter2hunter2" end', "AKIA" + "A1B2C3D4E5F6 x", f"key {random_key} done", "token=short, some_long_identifier_name_2 here",
             f"x{'0123456789abcdef' * 2}"]
    frame = documents(spark, texts)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secret_spans] for r in secret_scan.find_secrets(frame).collect()}
    assert found[0] == [(0, 2, 27)] and found[1] == [(1, 0, 16)] and found[4] == [(2, 1, 33)]
    assert found[2] == [(3, 4, 64)] and found[3] == found[900] == found[901] == []
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(frame).collect()}
    assert masked[0] == 'é [SECRET]" end' and masked[2] == "key [SECRET] done" and masked[3] == texts[3] and masked[900] is None


def test_packing_covers_every_token_once(spark):
    texts = [prose(k, 40 + 37 * k) for k in range(60)] + ["a  b\n \n c   d", "x" * 30_000,
                                                             "one <|endoftext|> two<|endoftext|><|endoftext|>  three"]
    frame = documents(spark, texts).filter("doc_id is not null")
    pieces = packing.pack_documents(frame).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in frame.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, packing.END_ID], dtype="<u4")
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length, strict=True)]
    sequences = pieces.sort_values("offset").groupby("sequence_id")
    assert all((g.offset == g.length.cumsum() - g.length).all() for _, g in sequences)
    filled = sequences.length.sum()
    padding = sum(0 if n & (n - 1) == 0 else packing.SEQUENCE - n for n in filled)
    assert filled.max() <= packing.SEQUENCE and padding < 0.03 * filled.sum()
