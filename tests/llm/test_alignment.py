"""Token alignment against whole texts encoded by the vocabularies' own libraries."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeflow.llm.alignment import align_vocabularies
from lodgeflow.llm.tokenizing import read_vocabulary

# Made-up texts with odd white space, scripts, and names of special tokens.
TEXTS = ["The quick brown fox, the lazy dog.", "the  quick \n\n brown\tfox ", " led by a space", "naïve café — 12,345.67€", "漢字かな交じり文 и кириллица",
         "<|endoftext|> <s> </s> <0x0A>", "reads▁as a space", "a" * 3000, "x \n y\n z  　 w", "\u0000 \x1c \x85", "🙂🙂 🙂", " ", "\n", "",
         None, "The quick brown fox, the lazy dog.", "indistinguishable unhappily overcompensating internationalisation " * 40, "é ﬁ Ⅷ"]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def brute_force(texts, a, b):
    """Groups and links of each text, token by token, and the counts of all pairs."""
    # The printable stand-ins of byte-level vocabularies.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [k for k in range(256) if k not in plain]
    byte = {chr(k): k for k in plain} | {chr(256 + k): x for k, x in enumerate(others)}
    out, seen = [], Counter()
    for text in texts:
        side_a = [(k, bytes(byte[c] for c in a.id_to_token(k))) for k in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        side_b = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode())
                  for k in b.encode(text)] if text else []
        want = f" {text}".encode()
        if any(b"".join(x for _, x in side) != want for side in (side_a, side_b)):
            side_a, side_b = [], []
        ends = [set(), set()]
        for side, found in zip((side_a, side_b), ends, strict=True):
            at = 0
            for _, spelled in side:
                at += len(spelled)
                found.add(at)
        groups = []
        for end in sorted(ends[0] & ends[1]):
            groups.append([[], []])
            for k, side in enumerate((side_a, side_b)):
                done = sum(len(x) for g in groups[:-1] for x in g[k])
                while side and done < end:
                    groups[-1][k].append(Piece(side[0][1], side[0][0]))
                    done += len(side.pop(0)[1])
        links = [(x.key, y.key) for g in groups for x in g[0] for y in g[1]]
        seen.update(set(links))
        out.append((groups, links))
    best = Counter()
    for (x, _), n in seen.items():
        best[x] = max(best[x], n)
    rows = []
    for groups, links in out:
        spelled = ";".join("|".join(",".join(str(x.key) for x in side) for side in g) for g in groups)
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                     sum(seen[p] == best[p[0]] for p in links), sum(seen[p] for p in links),
                     hashlib.sha256(spelled.encode()).hexdigest() if groups else ""))
    return rows


class Piece(bytes):
    """The bytes of a token, with its id."""

    def __new__(cls, spelled, key):
        made = super().__new__(cls, spelled)
        made.key = key
        return made


@pytest.mark.parametrize("known_pairs", [1 << 20, 20, 0])
def test_alignment_equals_token_by_token_comparison(spark, vocabularies, known_pairs):
    a, b = vocabularies
    frame = spark.createDataFrame([(k, t, "n") for k, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(3)
    found = align_vocabularies(frame, read_vocabulary().ranks, b.serialized_model_proto(), known_pairs).orderBy("doc_id").collect()
    want = brute_force(TEXTS, a, b)
    for row, expected in zip(found, want, strict=True):
        assert tuple(row)[1:] == expected, (row.doc_id, TEXTS[row.doc_id])


def test_documents_without_tokens_and_empty_tables(spark, vocabularies):
    b = vocabularies[1].serialized_model_proto()
    frame = spark.createDataFrame([(None, None), (None, "one"), (3, "one"), (3, "one")], "doc_id long, text string")
    rows = align_vocabularies(frame, read_vocabulary().ranks, b).orderBy("n_a", "doc_id").collect()
    assert [(r.doc_id, r.n_a, r.count_sum) for r in rows] == [(None, 0, 0), (None, 1, 3), (3, 1, 3), (3, 1, 3)]
    assert align_vocabularies(frame.filter(F.lit(False)), read_vocabulary().ranks, b).count() == 0
