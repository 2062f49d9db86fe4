"""Language identification by a small convolutional network over bytes, trained in numpy.

A text is cut into windows of fixed length. Filters of several widths slide over a window's bytes,
each keeps its strongest response, and a softmax over these gives the window's languages. A text's
probabilities are the mean over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.frames import bounded_sample
from flightlens.llm.words import slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
BATCH_WINDOWS = 64
SAMPLE_PER_LANGUAGE = 2_000
UNKNOWN = "und"


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased UTF-8 bytes of all texts in zero-padded windows, and each window's text."""
    data = [t.lower().encode("utf-8", "replace") for t in texts]
    counts = np.array([max(1, -(-len(d) // WINDOW)) for d in data])
    flat = b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, counts))
    return np.frombuffer(flat, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


@dataclass
class ByteConvNet:
    """``filters[w]`` has a row of weights for each of w offsets and 256 byte values."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Each width's filter responses at every offset."""
        for width, weights in self.filters.items():
            yield sum(weights[k][windows[:, k:k + WINDOW - width + 1]] for k in range(width))

    def pair_tables(self) -> list[list[np.ndarray]]:
        """For each width, the filters' weights of two neighbouring bytes at once (and of a last single one)."""
        return [[(w[k][:, None] + w[k + 1]).reshape(256 * 256, -1) if k + 1 < width else w[k] for k in range(0, width, 2)]
                for width, w in self.filters.items()]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        tables, out = self.pair_tables(), []
        for start in range(0, len(windows), BATCH_WINDOWS):
            single = np.ascontiguousarray(windows[start:start + BATCH_WINDOWS].T, np.intp)
            pairs, pooled = single[:-1] * 256 + single[1:], []
            for width, own in zip(self.filters, tables):
                places = WINDOW - width + 1
                total = own[0].take(pairs[:places], axis=0, mode="clip")
                for k, table in enumerate(own[1:], 1):
                    total += table.take((pairs if len(table) > 256 else single)[2 * k:2 * k + places], axis=0, mode="clip")
                pooled.append(total.max(axis=0))
            out.append(softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.dense + self.bias))
        return np.concatenate(out)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` where there is no letter."""
        labels, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for at, part in slices(texts):
            windows, owner = windows_of(part)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            mean = np.add.reduceat(self.probabilities(windows), first, axis=0) / np.bincount(owner)[:, None]
            for i, text in enumerate(part):
                if any(map(str.isalpha, text)):
                    labels[at + i] = self.languages[int(mean[i].argmax())]
                    scores[at + i] = min(1.0, float(mean[i].max()))
        return labels, scores


def softmax(logits: np.ndarray) -> np.ndarray:
    exp = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp / exp.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 4, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteConvNet:
    """Train on one window of each text by Adam; the sample's order and the seed fix the result."""
    languages = sorted(set(labels)) or [UNKNOWN]
    windows = np.stack([windows_of([t])[0][0] for t in texts or [""]])[:len(texts)]
    wanted = np.eye(len(languages), dtype=np.float32)[[languages.index(x) for x in labels]]
    rng = np.random.default_rng(seed)
    net = ByteConvNet(languages, {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
                      rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weights = [*net.filters.values(), net.dense, net.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            seen = windows[rows]
            peaks, pooled = [], []
            for response in net.responses(seen):
                peaks.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, peaks[-1][:, None], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            error = (softmax(hidden @ net.dense + net.bias) - wanted[rows]) / len(rows)
            back = (error @ net.dense.T) * (hidden > 0)
            slopes = []
            for i, width in enumerate(WIDTHS):
                slope = np.zeros_like(net.filters[width])
                own = back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(width):
                    np.add.at(slope[k], (np.take_along_axis(seen, peaks[i] + k, axis=1), np.arange(FILTERS)), own)
                slopes.append(slope)
            step += 1
            for w, (mean, square), slope in zip(weights, moments, [*slopes, hidden.T @ error, error.sum(axis=0)]):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         per_language: int = SAMPLE_PER_LANGUAGE) -> ByteConvNet:
    """Learn from one window of at most ``per_language`` texts of each language, picked by hash.

    Rows without a language or text are left out. Where none is left, every text is ``und``.
    """
    size = F.length(text_col)
    place = F.xxhash64(text_col)
    windows = (labelled.where(F.col(lang_col).isNotNull() & (size > 0))
              .select(F.col(lang_col).alias("lang"), F.substring(
                  F.col(text_col), (F.pmod(place, F.greatest(size - WINDOW, F.lit(0)) + 1) + 1).cast("int"), F.lit(WINDOW)).alias("text")))
    sample = bounded_sample(windows, "lang", F.xxhash64("text"), per_language).toPandas().sort_values(["lang", "text"])
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def _identified(batches: Iterable[pa.RecordBatch], net: ByteConvNet, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, scores = net.predict([t or "" for t in batch.column(batch.num_columns - 1).to_pylist()])
        kept = slice(None if with_text else -1)
        yield pa.RecordBatch.from_arrays([*batch.columns[kept], pa.array(labels, pa.string()), pa.array(scores, pa.float64())],
                                         [*batch.schema.names[kept], "lang_pred", "score"])


def identify_languages(docs: DataFrame, net: ByteConvNet, text_col: str = "text", keep: list[str] | None = None,
                       with_text: bool = False) -> DataFrame:
    """The columns ``keep`` (default: all but the text) with ``lang_pred`` and ``score`` of the whole text.

    A null text or one without a letter is ``und`` with score 0. ``with_text`` keeps the text too.
    A kept column named like a result is replaced by it.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score", text_col)]
    source = docs.select(*kept, text_col)
    schema = source.drop(*() if with_text else (text_col,)).schema.add("lang_pred", "string").add("score", "double")
    return source.mapInArrow(lambda batches: _identified(batches, net, with_text), schema)
