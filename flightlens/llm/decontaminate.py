"""Find benchmark items inside documents: size-partitioned MinHash containment search, exact check.

A short item inside a long document hardly shows in the document's own MinHash. Items are therefore
partitioned by size, and for each partition the documents are read in overlapping windows of matching
length, so an item and the window that holds it always have a fair similarity. Any equal MinHash value
makes a candidate; a candidate counts if the document holds enough of the item's shingles.

The shortest items would still be missed now and then, so any shingle shared with one makes a candidate.
Items with fewer words than a shingle are looked up as they are among all runs of as many words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.frames import free_name
from flightlens.llm.words import mix, shingle_hashes, slices, word_hashes

WORDS = 5
THRESHOLD = 0.8
HASHES = 48
SMALLEST = 3
FEW_SHINGLES = 4
BLOCK_SHINGLES = 2_000_000
TOP_SHIFT = np.uint64(48)
_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
Lookup = tuple[np.ndarray, np.ndarray, np.ndarray]


def least(shingles: np.ndarray, starts: np.ndarray, which: int) -> np.ndarray:
    """The MinHash value of one hash function for each run of shingles."""
    return np.minimum.reduceat((shingles ^ _SEEDS[2 * which]) * (_SEEDS[2 * which + 1] | np.uint64(1)), starts)


def lookup(values: np.ndarray, items: np.ndarray) -> Lookup:
    """The sorted values, their items, and which leading bits occur among them."""
    order = np.argsort(values)
    tops = np.zeros(1 << 16, bool)
    tops[values >> TOP_SHIFT] = True
    return values[order], items[order], tops


def shared(table: Lookup, hashes: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
    """(text, item) for the hashes that occur in the table; ``owner`` is the text of each hash."""
    values, items, tops = table
    likely = np.flatnonzero(tops[hashes >> TOP_SHIFT])
    low, high = (np.searchsorted(values, hashes[likely], side) for side in ("left", "right"))
    held = np.flatnonzero(high > low)
    spans = set(zip(owner[likely[held]].tolist(), low[held].tolist(), high[held].tolist()))
    return [(text, item) for text, start, end in spans for item in items[start:end]]


@dataclass
class ItemIndex:
    """Benchmark items with their shingles, a lookup of the shingles of short items, and lookups of
    the MinHash values of the others for each size class and hash function. ``brief`` looks up
    whole items that have fewer words than a shingle, by their number of words."""

    ids: list
    shingles: list[np.ndarray]
    short: Lookup
    tables: dict[int, list[Lookup]]
    brief: dict[int, Lookup]

    @classmethod
    def build(cls, ids: list, texts: list[str], words: int) -> ItemIndex:
        hashed = [word_hashes([t]) for t in texts]
        lengths = np.array([len(h) for h, _ in hashed], int)
        sets = [np.unique(shingle_hashes(*h, words)[0]) for h in hashed]
        few = [i for i, s in enumerate(sets) if len(s) <= FEW_SHINGLES and lengths[i] >= words]
        short = lookup(np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in few)]),
                       np.repeat(np.array(few, int), [len(sets[i]) for i in few]))
        classes = np.array([max(SMALLEST, int(len(s) - 1).bit_length()) if len(s) > FEW_SHINGLES else 0 for s in sets], int)
        brief = {}
        for size in range(1, words):
            own = np.flatnonzero(lengths == size)
            if len(own):
                brief[size] = lookup(np.concatenate([sets[i] for i in own]), own)
        tables = {}
        for size in np.unique(classes[classes > 0]):
            own = np.flatnonzero(classes == size)
            flat, starts = np.concatenate([sets[i] for i in own]), np.cumsum([0] + [len(sets[i]) for i in own[:-1]])
            tables[int(size)] = [lookup(least(flat, starts, which), own) for which in range(HASHES)]
        return cls(ids, sets, short, tables, brief)

    def brief_matches(self, hashes: np.ndarray, begins: np.ndarray) -> list[tuple[int, int]]:
        """(text, item) for each item shorter than a shingle that a text holds."""
        found = []
        for size, table in self.brief.items():
            runs, first = shingle_hashes(hashes, begins, size)
            found += shared(table, runs, np.repeat(np.arange(len(first) - 1), np.diff(first)))
        return found

    def candidates(self, shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs in which the text has a shingle of a short item, or a window of
        the text and the item share a MinHash value."""
        found = shared(self.short, shingles, np.repeat(np.arange(len(first) - 1), np.diff(first)))
        levels = window_levels(first, min(self.tables), max(self.tables)) if self.tables else {}
        for which in range(HASHES):
            blocks = shingles
            for size, (starts, owner, joined) in levels.items():
                blocks = least(blocks, starts, which) if blocks is shingles else np.minimum.reduceat(blocks, starts)
                if size not in self.tables:
                    continue
                window = blocks.copy()
                window[joined] = np.minimum(blocks[joined], blocks[joined + 1])
                found += shared(self.tables[size][which], window, owner)
        return np.unique(np.array(found, int).reshape(-1, 2), axis=0)


def window_levels(first: np.ndarray, smallest: int, largest: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """How to cut texts into blocks of 2**size shingles, each size from the one before.

    Gives the blocks' starts (in shingles, then in blocks of the size before), the text of each
    block, and the blocks followed by another of their text: with it they form a window.
    """
    levels, step = {}, 1 << smallest
    for size in range(smallest, largest + 1):
        counts = -(-np.diff(first) // step)
        begins = np.concatenate(([0], np.cumsum(counts)))
        owner = np.repeat(np.arange(len(counts)), counts)
        starts = first[owner] + (np.arange(begins[-1]) - begins[owner]) * step
        levels[size] = starts, owner, np.flatnonzero(owner[1:] == owner[:-1])
        first, step = begins, 2
    return levels


def _matches(batches: Iterable[pa.RecordBatch], index: ItemIndex, item_type: pa.DataType, words: int,
             threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, rows, items, shares = [t or "" for t in batch.column("text").to_pylist()], [], [], []
        for at, part in slices(texts):
            hashes, begins = word_hashes(part)
            shingles, first = shingle_hashes(hashes, begins, words)
            filled = np.flatnonzero(np.diff(first))
            if not len(filled) or not index.ids:
                continue
            for text, item in index.brief_matches(hashes, begins):
                rows.append(at + text)
                items.append(index.ids[item])
                shares.append(1.0)
            for text, item in index.candidates(shingles, np.append(first[filled], first[-1])):
                own, wanted = shingles[first[filled[text]]:first[filled[text] + 1]], index.shingles[item]
                share = float(np.isin(wanted, own).mean())
                if share >= threshold:
                    rows.append(at + int(filled[text]))
                    items.append(index.ids[item])
                    shares.append(share)
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows, pa.int64())), pa.array(items, item_type),
                                          pa.array(shares, pa.float64())], ["id", "item_id", "containment"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", words: int = WORDS,
                       threshold: float = THRESHOLD) -> DataFrame:
    """(``id_col``, ``item_col``, containment) for each document that holds a benchmark item.

    ``containment`` is the share of the item's distinct ``words``-word shingles (case and
    punctuation ignored) that the document has; pairs below ``threshold`` are left out. An item with
    fewer words than a shingle must occur as it is. Null, empty and wordless texts match nothing. A repeated document or item row repeats its matches. The benchmark is read in
    blocks of about BLOCK_SHINGLES words, each sent to all tasks for one pass over the documents.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.length("text") / 5), F.lit(0))).first()[0]
    blocks = int(size // BLOCK_SHINGLES) + 1
    spark, parts = docs.sparkSession, []
    schema = source.select("id").schema.add(items.schema["item_id"]).add("containment", "double")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex.build(
            rows.column("item_id").to_pylist(), rows.column("text").to_pylist(), words))
        parts.append(source.mapInArrow(lambda batches, index=index, kind=rows.schema.field("item_id").type: _matches(
            batches, index.value, kind, words, threshold), schema))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.select(F.col("id").alias(id_col), F.col("item_id").alias(item_col), "containment")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **options: object) -> DataFrame:
    """The documents that hold no benchmark item, with their columns.

    A row is known by its id, which may be null, and its text, so a clean row stays if another with its id goes.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    found = find_contamination(docs.select(row.alias("_row"), F.col(text_col).alias("_text")), benchmark, "_row", "_text", **options)
    leak = free_name(docs, "leak")
    leaks = found.select(F.col("_row").alias(leak)).distinct()
    return docs.join(leaks, F.col(id_col).eqNullSafe(F.col(f"{leak}.id")) & (F.xxhash64(text_col) == F.col(f"{leak}.text_key")), "left_anti")
