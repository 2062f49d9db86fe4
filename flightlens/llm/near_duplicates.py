"""Join documents whose word n-grams overlap: banded MinHash candidates, Bayesian pruning, exact check.

1. Each text becomes a MinHash signature; texts with the same word sequence are one *content*.
   The 16 leading bits of each value are kept: unequal values then agree once in 65,536 times,
   which can only keep a pair for the exact check.
2. Contents that agree on a whole band of the signature are candidates. Their signatures are
   compared a few values at a time, and a pair is dropped as soon as the posterior probability
   that its similarity reaches the threshold falls below the tolerance.
3. Contents still connected form a family. Within a family every pair is verified exactly.

No step emits the pairs of a group. Tasks return stars (each content with the smallest content it
is connected to) and link counts, and crowded groups are dealt out as pairs of bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.components import connected_components
from flightlens.llm.frames import fixed_rows, free_name, saved, whole_groups
from flightlens.llm.words import mix, shingle_hashes, slices, word_hashes

WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 25, 5
TOLERANCE = 1e-5
STEP = 25
BLOCK_CONTENTS = 1_000
BLOCK_SHINGLES = 1_000_000


@lru_cache(1)
def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64))
    return seeds[::2] | np.uint64(1), seeds[1::2]


def _sketches(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Content id, band keys and signature of each text; null for a text without words."""
    multiply, add = _hash_family()
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        content, keys, signature = ([None] * len(texts) for _ in range(3))
        for at, part in slices(texts):
            hashes, begins = word_hashes(part)
            shingles, first = shingle_hashes(hashes, begins, words)
            filled = np.flatnonzero(np.diff(first))
            if not len(filled):
                continue
            least = np.stack([np.minimum.reduceat((shingles ^ b) * a, first[filled])
                              for a, b in zip(multiply, add)], axis=1)
            band = np.full((len(filled), BANDS), np.arange(BANDS), np.uint64)
            for row in range(BAND_ROWS):
                band = mix(band + least[:, row::BAND_ROWS])
            short = (least >> np.uint64(48)).astype("<u2")
            for i, doc in enumerate(filled):
                content[at + doc] = blake2b(hashes[begins[doc]:begins[doc + 1]], digest_size=16).digest()
                keys[at + doc] = band[i].view(np.int64)
                signature[at + doc] = short[i].tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_key"), pa.array(content, pa.binary()),
             pa.array(keys, pa.list_(pa.int64())), pa.array(signature, pa.binary())],
            ["id", "text_key", "content", "bands", "signature"])


@lru_cache(64)
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal MinHash values of ``compared`` that leave a chance of ``threshold``.

    With a uniform prior the similarity's posterior is a Beta distribution, whose upper tail is
    the chance of at most ``matches`` successes in ``compared + 1`` trials at the threshold.
    """
    n, tail = compared + 1, 0.0
    for matches in range(n):
        tail += comb(n, matches) * threshold ** matches * (1 - threshold) ** (n - matches)
        if tail >= tolerance:
            return matches
    return n


def _pairs(groups: np.ndarray, sides: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs inside each run of equal groups, by distance: across sides where a group has two."""
    last = np.searchsorted(groups, groups, side="right")
    at = np.arange(len(groups))
    distance = 1
    while len(at := at[at + distance < last[at]]):
        other = at + distance
        wanted = (sides[at] != sides[other]) | (sides[at] == 0)
        yield at[wanted], other[wanted]
        distance += 1


def _smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index connected to each of n items by the links a-b."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _survivors(batches: Iterable[pa.RecordBatch], threshold: float, tolerance: float) -> Iterator[pa.RecordBatch]:
    """Stars over the candidate pairs that incremental comparison does not rule out."""
    for table in whole_groups(batches, "task"):
        signatures = fixed_rows(table.column("signature"), "<u2")
        left, right = [], []
        for a, b in _pairs(table.column("task").to_numpy(), table.column("side").to_numpy()):
            same = np.zeros(len(a), np.int64)
            for start in range(0, signatures.shape[1], STEP):
                part = slice(start, start + STEP)
                same += (signatures[a, part] == signatures[b, part]).sum(axis=1)
                alive = same >= least_matches(min(start + STEP, signatures.shape[1]), threshold, tolerance)
                a, b, same = a[alive], b[alive], same[alive]
            left.append(a)
            right.append(b)
        if left and sum(map(len, left)):
            root = _smallest_reachable(table.num_rows, np.concatenate(left), np.concatenate(right))
            node = np.flatnonzero(root != np.arange(len(root)))
            content = table.column("content").combine_chunks()
            yield pa.RecordBatch.from_arrays([content.take(pa.array(node)), content.take(pa.array(root[node]))], ["a", "b"])


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share, as products of bounded 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        held = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - start)), np.float32)
        held[owner[part], column[part] - start] = 1
        common += held @ held.T
    return common


def _verified(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Stars and link counts over the pairs of each family block whose exact similarity is high enough."""
    for table in whole_groups(batches, "task", 200):
        tasks, sides = table.column("task").to_numpy(), table.column("side").to_numpy()
        content, copies = table.column("content").combine_chunks(), table.column("copies").to_numpy()
        packed = table.column("shingles").to_pylist()
        bounds = np.flatnonzero(np.diff(tasks)) + 1
        nodes, roots, links = [], [], []
        for start, end in zip([0, *bounds], [*bounds, len(tasks)]):
            sets = [np.frombuffer(s, np.uint64) for s in packed[start:end]]
            size, side = np.array([len(s) for s in sets]), sides[start:end]
            common = common_counts(sets)
            similar = common >= threshold * (size[:, None] + size - common) - 1e-3
            similar &= (side[:, None] != side) | (side == 0)
            np.fill_diagonal(similar, False)
            root = _smallest_reachable(len(sets), *np.nonzero(similar))
            nodes.append(np.arange(start, end))
            roots.append(start + root)
            links.append(similar @ copies[start:end])
        links = np.concatenate(links)
        kept = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [content.take(pa.array(np.concatenate(nodes)[kept])), content.take(pa.array(np.concatenate(roots)[kept])),
             pa.array(links[kept].astype(np.int64))], ["a", "b", "links"])


def _distinct_shingles(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text in batch.column("text").to_pylist():
            out.append(np.unique(shingle_hashes(*word_hashes([text]), words)[0]).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("content"), batch.column("family"), batch.column("copies"),
                                          pa.array(out, pa.binary())], ["content", "family", "copies", "shingles"])


def _dealt(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Give each group's members to tasks: one per pair of blocks, so that every two members meet once.

    ``side`` is 0 where a task pairs a block with itself, else 1 or 2.
    """
    own = F.pmod(F.xxhash64("content"), F.col("blocks"))
    other = F.col("other")
    return (members.withColumn("blocks", blocks.cast("long"))
            .withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("side", F.when(other == F.col("block"), 0).when(F.col("block") < other, 1).otherwise(2))
            .withColumn("task", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
            .drop("blocks", "block", "other"))


def _by_task(df: DataFrame) -> DataFrame:
    return df.repartition("task").sortWithinPartitions("task")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                           threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per document: (``id_col``, text_key, class_id, class_key, n_links).

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word shingles
    (case and punctuation ignored) is at least ``threshold``. ``class_id`` is the smallest id
    that a document is connected to by links, ``n_links`` counts the other documents it is linked
    to, copies included. ``text_key`` is ``xxhash64`` of the text, and ``class_key`` that of the
    document that names the class, the least one if several have its id. Null, empty and wordless texts
    are linked to nothing; a text shorter than a shingle is linked to texts of the same words.
    Null ids take part and never name a class that has another id. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    id_type = source.schema["id"].dataType.simpleString()
    sketches = saved(source.mapInArrow(
        lambda batches: _sketches(batches, words),
        f"id {id_type}, text_key long, content binary, bands array<long>, signature binary"), "sketches")

    worded = sketches.where("content is not null")
    contents = saved(worded.groupBy("content").agg(
        F.count("*").alias("copies"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("least"),
        F.min("bands").alias("bands"), F.min("signature").alias("signature")).withColumn("text_key", F.col("least.text_key")), "contents")

    banded = contents.select("content", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    candidates = (_dealt(banded.join(crowded, "bucket"), "bucket", F.ceil(F.col("members") / BLOCK_CONTENTS))
                  .select("content", "task", "side").join(contents.select("content", "signature"), "content"))
    stars = _by_task(candidates).mapInArrow(
        lambda batches: _survivors(batches, threshold, tolerance), "a binary, b binary")
    families = connected_components(stars).withColumnRenamed("node", "content").withColumnRenamed("component", "family")

    wanted = families.join(contents.select("content", "copies", "text_key"), "content")
    shingled = saved(source.select("text", "text_key").join(wanted, "text_key").dropDuplicates(["text_key"])
                     .select("content", "family", "copies", "text")
                     .mapInArrow(lambda batches: _distinct_shingles(batches, words),
                                 "content binary, family binary, copies long, shingles binary"), "families")
    weights = shingled.groupBy("family").agg(
        F.greatest(F.ceil(F.sum(F.length("shingles")) / (8 * BLOCK_SHINGLES)),
                   F.ceil(F.count("*") / BLOCK_CONTENTS)).alias("n_blocks"))
    links = saved(_by_task(_dealt(shingled.join(weights, "family"), "family", F.col("n_blocks"))
                           .select("task", "side", "content", "copies", "shingles"))
                  .mapInArrow(lambda batches: _verified(batches, threshold), "a binary, b binary, links long"), "links")

    classes = connected_components(links).withColumnRenamed("node", "content")
    named = classes.join(contents.select("content", "least"), "content")
    names = named.groupBy("component").agg(F.min("least").alias("first"))
    linked = (named.join(names, "component").select("content", "first")
              .join(links.groupBy(F.col("a").alias("content")).agg(F.sum("links").alias("links")), "content"))
    known = contents.select("content", "copies", "least").join(linked, "content", "left").select(
        "content", F.coalesce("first", "least").alias("first"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("id", "text_key", "content").join(known, "content", "left").select(
        F.col("id").alias(id_col), "text_key", F.coalesce("first.id", "id").alias("class_id"),
        F.coalesce("first.text_key", "text_key").alias("class_key"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: float) -> DataFrame:
    """The documents without their near duplicates: of each class the one with the smallest id stays,
    or any one if all its ids are null.

    Rows that repeat an id with the same text count as one document. Columns stay as they are.
    """
    classes = near_duplicate_classes(docs, id_col, text_col, **options)
    key, kept_row = free_name(docs, "key"), free_name(docs, "kept")
    kept = classes.where(F.col(id_col).eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key"))).select(
        F.struct(F.col(id_col).alias("id"), "text_key").alias(kept_row)).distinct()
    keyed = docs.withColumn(key, F.xxhash64(text_col))
    same = F.col(id_col).eqNullSafe(F.col(f"{kept_row}.id")) & (F.col(key) == F.col(f"{kept_row}.text_key"))
    return keyed.join(kept, same).dropDuplicates([kept_row]).select(*docs.columns)
