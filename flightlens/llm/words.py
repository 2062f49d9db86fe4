"""Words, shingles and their 64-bit hashes, computed for many texts at once.

A word is a run of letters and digits. Hashes are polynomial prefix sums modulo
2**64 over the characters, so one numpy pass serves a whole batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SLICE_CHARS = 1 << 19
CHAR_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95


@lru_cache(1)
def _is_word_char() -> np.ndarray:
    return np.array([chr(i).isalnum() for i in range(0x110000)])


@lru_cache(8)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below 2**bits."""
    def run(step: int) -> np.ndarray:
        out = np.full(1 << bits, step, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(base), run(pow(base, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for each span, equal for equal runs wherever they stand."""
    ahead, back = _powers(base, max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * ahead[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts])


def slices(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts of about SLICE_CHARS characters, with the first one's index."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS:
            yield first, texts[first:i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.diff(np.concatenate(([0], mask.view(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def char_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts with a zero after each, and where each text begins (plus the end)."""
    codes = np.frombuffer("".join(t + "\0" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in order, and each text's first word (plus the end)."""
    codes, begins = char_codes([t.lower() for t in texts])
    starts, ends = runs(_is_word_char()[codes])
    return span_hashes(codes.astype(np.uint64), starts, ends, CHAR_BASE), np.searchsorted(starts, begins)


def shingle_hashes(words: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, repeats included.

    A text with fewer words has one shingle of all its words; one without words has none.
    Returns the hashes and each text's first shingle (plus the end).
    """
    counts = np.diff(begins)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    first = np.concatenate(([0], np.cumsum(n)))
    starts = np.arange(first[-1]) + np.repeat(begins[:-1] - first[:-1], n)
    ends = starts + np.repeat(np.minimum(counts, size), n)
    return span_hashes(words, starts, ends, WORD_BASE), first
