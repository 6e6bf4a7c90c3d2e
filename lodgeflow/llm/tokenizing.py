"""Token ids of whole texts, with a cache of words that occur again and again."""

from __future__ import annotations

import base64
import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

# How byte-level BPE vocabularies of this family split text before merging.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_CACHED_WORDS = 300_000
_SPACE_RUN = re.compile(r" (?<=\s )\s")


@dataclass
class Vocabulary:
    """The rank file of a vocabulary, and the ids of the texts that are always one token."""

    ranks: bytes
    added: dict[str, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a rank file and the JSON file beside it, by default those in ``$TOKENIZER_DIR``."""
    ranks = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    added = json.loads(ranks.with_suffix(".json").read_text(encoding="utf-8"))["added_tokens"]
    return Vocabulary(ranks.read_bytes(), {token["content"]: token["id"] for token in added})


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids; added tokens are found in them first."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.ranks.splitlines())}
        self._added = {text: np.array([key], dtype="<u4").tobytes() for text, key in vocabulary.added.items()}
        longest_first = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._split = re.compile(f"({'|'.join(longest_first)})").split if self._added else lambda text: [text]
        self._encoding = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._width = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._width[rank] = len(token)
        self._words: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words, each with the space before it, in one call.

        The vocabulary never merges across a space that follows a visible
        character, so that the ids can be cut apart again by their byte lengths.
        """
        if len(self._words) + len(words) > _CACHED_WORDS:
            self._words = {}
        edged = [w for w in words if not w or w[0].isspace() or w[-1].isspace()]
        inner = list(words.difference(edged))
        self._words.update((w, self._plain(" " + w)) for w in edged)
        if inner:
            ids = np.array(self._encoding.encode_ordinary(" " + " ".join(inner)), dtype="<u4")
            ends = np.cumsum([len(w.encode()) + 1 for w in inner])
            cuts = np.searchsorted(np.cumsum(self._width[ids]), ends) + 1
            data = ids.tobytes()
            self._words.update((w, data[4 * a:4 * b]) for w, a, b in zip(inner, [0, *cuts[:-1]], cuts, strict=True))

    def encode(self, text: str) -> bytes:
        # Added tokens stand at the odd places.
        return b"".join(self._added[part] if i % 2 else self._between(part) for i, part in enumerate(self._split(text)))

    def _between(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            return self._plain(text)
        first, *rest = text.split(" ")
        if missing := set(rest).difference(self._words):
            self._learn(missing)
            if not self._words.keys() >= set(rest):
                self._learn(set(rest))
        return self._plain(first) + b"".join(map(self._words.__getitem__, rest))
