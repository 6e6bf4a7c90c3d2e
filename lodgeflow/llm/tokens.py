"""Words of a batch of texts as arrays of 64-bit hashes.

Everything here is array arithmetic over one batch of texts inside a task, so
that no Python loop runs over words or characters.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE, WORD, SINGLE, MARK = 0, 1, 2, 3
_BLOCK_CHARS = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix finaliser)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each 16-bit code point: its class and its lower-case code point.

    Letters, digits and combining marks form words; characters of scripts that
    put no space between words are words of their own; the rest are marks.
    """
    kinds = np.zeros(1 << 16, dtype=np.uint8)
    lower = np.arange(1 << 16, dtype=np.uint32)
    for code in range(1 << 16):
        char = chr(code)
        category = unicodedata.category(char)
        if category[0] in "LNM":
            alone = category == "Lo" and (0x0E00 <= code < 0x1000 or 0x2E80 <= code < 0xA000)
            kinds[code] = SINGLE if alone else WORD
            small = char.lower()
            if len(small) == 1:
                lower[code] = ord(small)
        elif category[0] in "PS":
            kinds[code] = MARK
    return kinds, lower


@functools.cache
def _letter_table() -> np.ndarray:
    return np.array([unicodedata.category(chr(code))[0] == "L" for code in range(1 << 16)])


def letters(codes: np.ndarray) -> np.ndarray:
    """Which characters are letters; digits, marks and symbols such as emoji are none."""
    found = _letter_table()[np.minimum(codes, 0xFFFF)]
    wide = codes > 0xFFFF
    if wide.any():
        kinds, at = np.unique(codes[wide], return_inverse=True)
        found[wide] = np.array([unicodedata.category(chr(code))[0] == "L" for code in kinds])[at]
    return found


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def classify(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class and lower-case code point of every character."""
    kinds, lower = character_tables()
    low = np.minimum(codes, 0xFFFF)
    wide = codes > 0xFFFF
    kind, small = kinds[low], lower[low]
    if wide.any():
        kind = np.where(wide, SINGLE, kind).astype(np.uint8)
        small = np.where(wide, codes, small)
    return kind, small


def blocks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts joined by line ends, about 260,000 characters at a time.

    Yields the first text's index, the code points, and where each text starts
    (with the end last).  A longer text is a block of its own.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1]) + 1
        if size >= _BLOCK_CHARS or i == len(texts) - 1:
            starts = np.zeros(len(held) + 1, dtype=np.int64)
            np.cumsum([len(t) + 1 for t in held], out=starts[1:])
            yield first, code_points("\n".join(held) + "\n"), starts
            first, held, size = i + 1, [], 0


@dataclass
class Words:
    """Words of several texts: hash, text index, and character span in that text."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def words(codes: np.ndarray, starts: np.ndarray, marks: bool = False) -> Words:
    """Lower-cased words of one block; with ``marks``, runs of punctuation too."""
    kind, small = classify(codes)
    if not marks:
        kind = np.where(kind == MARK, SPACE, kind)
    begins = np.empty(len(kind), dtype=bool)
    begins[:1] = True
    begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == SINGLE)
    at = np.flatnonzero(begins)
    ends = np.append(at[1:], len(kind))
    keep = kind[at] != SPACE
    at, ends = at[keep], ends[keep]
    power = np.full(len(codes) + 1, _STEP, dtype=np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(mix(small + np.uint64(1)) * power[:-1], out=total[1:])
    back = np.full(len(codes) + 1, _BACK, dtype=np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    hashes = mix((total[ends] - total[at]) * back[at])
    text = np.searchsorted(starts, at, side="right") - 1
    return Words(hashes, text, at - starts[text], ends - starts[text])


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word index of every run of ``size`` words within one text.

    A text with fewer words has one window that holds all of them.
    """
    n = len(hashes)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    owner = np.concatenate([text, np.full(size, -1, dtype=text.dtype)])
    joined = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        inside = owner[k:k + n] == text
        joined = np.where(inside, mix(joined * _STEP + padded[k:k + n]), joined)
    first = np.ones(n, dtype=bool)
    first[1:] = text[1:] != text[:-1]
    at = np.flatnonzero((owner[size - 1:size - 1 + n] == text) | first)
    return joined[at], at
