"""Mine phrases that occur far more often than their parts would by chance.

The counts of all frequent phrases are laid out as two sorted streams. In prefix order a phrase comes
right after its own beginnings, in suffix order right after its own endings, so one pass over each
stream brings every phrase together with the counts of its parts and of its extensions by one word.

Only frequent pairs can be part of a frequent phrase. A first pass over the texts therefore counts
pairs by their hash and marks the frequent ones in a bit table of fixed size; the second pass counts
phrases made of marked pairs only, exactly. A full table would let more phrases through to be
counted, and change no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.frames import saved
from flightlens.llm.words import CHAR_BASE, WORD_BASE, mix, runs, slices, span_hashes

LONGEST = 4
LEAST_COUNT = 30
SCALE = 2_000_000
COVERED_PERCENT = 80
MOST = 2_000
UNKNOWN = "und"
BITS = 27

LOWER = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
SPACE, BREAK = b" \t", b".,;:!?\n\v\f\r"
KIND = np.array([2 if c in BREAK else 1 if c in SPACE else 0 for c in range(256)], np.uint8)


@dataclass
class Words:
    """The words of some texts of one language: their place in ``data``, their piece and their hash."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray
    seed: np.uint64

    @classmethod
    def read(cls, texts: list[str], lang: str) -> Words:
        data = "\n".join(texts).encode().translate(LOWER)
        codes = np.frombuffer(data, np.uint8)
        starts, ends = runs(KIND[codes] == 0)
        piece = np.cumsum(KIND[codes] == 2)[starts]
        seed = mix(np.array([zlib.crc32(lang.encode())], np.uint64))[0]
        return cls(data, starts, ends, piece, span_hashes(codes.astype(np.uint64), starts, ends, CHAR_BASE), seed)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words inside one piece, and the runs' hashes."""
        at = np.flatnonzero(self.piece[size - 1:] == self.piece[:len(self.piece) - size + 1]) if len(self.piece) >= size else np.zeros(0, int)
        return at, span_hashes(self.hashes, at, at + size, WORD_BASE) ^ self.seed

    def text(self, first: int, size: int) -> str:
        return b" ".join(self.data[self.starts[first]:self.ends[first + size - 1]].split()).decode()


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            yield from ((lang, Words.read(part, lang)) for _, part in slices(own))


def _pair_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words in _read(batches):
        pairs, counts = np.unique(words.phrases(2)[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pair", "n"])


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A table of 2**BITS bits, set at the leading bits of each frequent pair's hash."""
    counts = texts.mapInArrow(_pair_hashes, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    places = counts.where(F.col("n") >= least).select(F.shiftrightunsigned("pair", 64 - BITS).alias("place"))
    marked = places.groupBy(F.shiftright("place", 5).alias("slot")).agg(
        F.expr("bit_or(shiftleft(1L, int(place & 31)))").alias("bits")).toArrow()
    table = np.zeros(1 << (BITS - 5), np.uint32)
    table[marked.column("slot").to_numpy()] = marked.column("bits").to_numpy()
    return table


def _phrases(batches: Iterable[pa.RecordBatch], marked: np.ndarray) -> Iterator[pa.RecordBatch]:
    for lang, words in _read(batches):
        at, pairs = words.phrases(2)
        place = pairs >> np.uint64(64 - BITS)
        joined = np.zeros(len(words.starts) + LONGEST, bool)
        joined[at] = marked[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32) & 1
        names, totals = [""], [len(words.starts)]
        for size in range(1, LONGEST + 1):
            at, hashes = words.phrases(size)
            for later in range(size - 1):
                hashes, at = hashes[joined[at + later]], at[joined[at + later]]
            _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            names += [words.text(i, size) for i in at[first].tolist()]
            totals += counts.tolist()
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names), pa.string()), pa.array(names, pa.string()),
                                          pa.array(totals, pa.int64())], ["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, n): how often each phrase of up to four words occurs, if ``least`` times or more.

    The empty phrase of each language counts all its words. Words are separated by blanks and tabs,
    phrases end at punctuation and line breaks, and only A to Z are lower-cased. Texts without a
    language are counted under ``und``; null texts have no words.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    marked = docs.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))
    found = texts.mapInArrow(lambda batches: _phrases(batches, marked.value), "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def _with_parts(stream: DataFrame, words: Column, parts: str, grown: str) -> DataFrame:
    """Lay the stream out by ``words`` and add the counts of each phrase's first one to three of them
    as the array ``parts``, and the count of its most frequent extension at their end as ``grown``."""
    keys = [f"_w{i}" for i in range(LONGEST)]
    laid = stream.withColumns({k: F.get(words, F.lit(i)) for i, k in enumerate(keys)}).repartitionByRange("lang", keys[0])
    size, so_far = F.size("words"), Window.partitionBy("lang", keys[0]).orderBy(*keys[1:]).rowsBetween(Window.unboundedPreceding, 0)
    counts = [F.last(F.when(size == k, F.col("n")), ignorenulls=True).over(so_far) for k in range(1, LONGEST)]
    longer = [F.when(size == k, F.max(F.when(size == k + 1, F.col("n"))).over(Window.partitionBy("lang", *keys[:k])))
              for k in range(1, LONGEST)]
    return laid.withColumns({parts: F.array(*counts), grown: F.coalesce(*longer, F.lit(0))}).drop(*keys)


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT,
                      most: int = MOST) -> DataFrame:
    """The ``most`` best phrases of two to four words in each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs ``a`` times, at least ``least``, is cut in two where its parts, occurring
    ``l`` and ``r`` times, explain it best; its score is ``a`` against their mean, in millionths. Phrases found
    mostly (80% or more) inside one longer phrase are left out. Ties go to the more frequent phrase, then by
    byte order. ``n`` counts the language's words. Other columns are ignored; texts as in :func:`phrase_counts`.
    """
    counts = saved(phrase_counts(docs, text_col, lang_col, least), "phrase-counts")
    stream = counts.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    stream = _with_parts(stream, F.col("words"), "heads", "grown_right")
    stream = _with_parts(stream, F.reverse("words"), "tails", "grown_left").where(F.size("words") > 1)
    # Whole-number division of decimals is exact; plain division would round before it is cut off.
    cuts = F.expr(f"""array_min(transform(sequence(1, size(words) - 1), k -> struct(
        ({SCALE}BD * n) div (heads[k - 1] + tails[size(words) - k - 1]) as score, k as k,
        heads[k - 1] as l, tails[size(words) - k - 1] as r)))""")
    whole = stream.where(100 * F.greatest("grown_left", "grown_right") < COVERED_PERCENT * F.col("n")).select(
        "lang", "phrase", F.col("n").alias("a"), cuts.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
