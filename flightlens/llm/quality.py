"""Quality scores by logistic regression over hashed word n-grams, trained with FTRL-proximal updates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.frames import bounded_sample, with_last_text
from flightlens.llm.words import CHAR_BASE, char_codes, mix, slices, span_hashes

BITS = 18
SAMPLE_PER_LABEL = 3_000
_SPACE, _WORD, _SIGN = 0, 1, 2
_KINDS: list[np.ndarray] = []
REPEATED = np.uint64(0xA5A5A5A5)


def _char_kinds() -> np.ndarray:
    if not _KINDS:
        chars = map(chr, range(0x110000))
        _KINDS.append(np.array([_WORD if c.isalnum() else _SPACE if c.isspace() or c == "\0" else _SIGN for c in chars], np.int8))
    return _KINDS[0]


def ngram_slots(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of every token and pair of neighbours of all texts, and the text of each.

    Tokens are runs of letters and digits, case kept, and runs of other signs. A pair of equal
    tokens is one n-gram whatever the token is.
    """
    codes, begins = char_codes(texts)
    kinds = _char_kinds()[codes]
    edges = np.flatnonzero(np.diff(kinds, prepend=_SPACE))
    ends = np.append(edges[1:], len(kinds))
    token = kinds[edges] != _SPACE
    starts, ends = edges[token], ends[token]
    tokens = span_hashes(codes.astype(np.uint64), starts, ends, CHAR_BASE)
    owner = np.searchsorted(begins, starts, side="right") - 1
    pairs = np.where(tokens[1:] == tokens[:-1], mix(np.array([REPEATED]))[0], mix(tokens[:-1] * np.uint64(3) + tokens[1:]))
    inside = owner[1:] == owner[:-1]
    slots = np.concatenate((tokens, pairs[inside])) >> np.uint64(64 - BITS)
    return slots.astype(np.int64), np.concatenate((owner, owner[1:][inside]))


class FollowTheRegularisedLeader:
    """Logistic regression whose weights are the closed-form minimiser of all linearised losses so far."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def update(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(slots)
        slope = (sigmoid(w @ values) - label) * values
        square = slope * slope
        self.z[slots] += slope - (np.sqrt(self.n[slots] + square) - np.sqrt(self.n[slots])) / self.alpha * w
        self.n[slots] += square


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _scale(n: np.ndarray | int) -> np.ndarray | float:
    """An n-gram counts by its share of the text, in parts of twenty."""
    return 20.0 / np.maximum(n, 1)


def fit(rows: list[tuple[bytes, bytes, int]], epochs: int = 3, seed: int = 7) -> np.ndarray:
    """Weights of all slots, then the bias, from (distinct slots, their counts, label) of each text."""
    model = FollowTheRegularisedLeader()
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slots, counts, label = rows[i]
            slots, counts = np.frombuffer(slots, np.int32), np.frombuffer(counts, np.int32)
            model.update(np.append(slots, 1 << BITS), np.append(counts * _scale(counts.sum()), 1.0), label)
    return model.weights().astype(np.float32)


def score_texts(texts: list[str], weights: np.ndarray) -> np.ndarray:
    out = np.zeros(len(texts))
    for at, part in slices(texts):
        slots, owner = ngram_slots(part)
        n = np.bincount(owner, minlength=len(part))
        out[at:at + len(part)] = np.bincount(owner, weights[slots], len(part)) * _scale(n)
    return sigmoid(out + weights[-1])


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(ngram_slots([t or ""])[0], return_counts=True) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([s.astype(np.int32).tobytes() for s, _ in found], pa.binary()),
             pa.array([c.astype(np.int32).tobytes() for _, c in found], pa.binary()), batch.column("label")],
            ["slots", "counts", "label"])


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", per_label: int = SAMPLE_PER_LABEL) -> np.ndarray:
    """Learn from at most ``per_label`` texts of each label (0 and 1), picked by the hash of their id.

    The sample's ids are few by this bound, so they are broadcast; its n-grams are counted on the
    executors. Labels other than 0 and 1 are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sample = bounded_sample(known.where("label in (0, 1) and id is not null"), "label", F.xxhash64("id"), per_label)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    rows = texts.select("id", "text", "label").orderBy(F.xxhash64("id")).select("label", "text").mapInArrow(
        _counted, "slots binary, counts binary, label int").collect()
    return fit([(bytes(r.slots), bytes(r.counts), r.label) for r in rows])


def _scored(batches: Iterable[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = score_texts([t or "" for t in batch.columns[-1].to_pylist()], weights)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*batch.schema.names[:-1], "score"])


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all but the text) with ``score``, the chance that the text is good.

    A null text scores as an empty one, by the bias alone. A kept column named ``score`` is replaced.
    """
    source, schema = with_last_text(docs, text_col, keep, ("score",))
    return source.mapInArrow(lambda batches: _scored(batches, weights), schema.add("score", "double"))
