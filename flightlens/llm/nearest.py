"""Approximate nearest neighbours by collision-counting hashing.

Each hash function is one random projection, kept as an array sorted by projected value. A query
opens a window around its own projection in every array and widens all windows together (virtual
rehashing: the next radius reuses the same arrays). A vector met in enough windows is a candidate,
whose true distance is then computed. Widening ends once the neighbours found lie so near that the
windows would have shown any nearer one, or enough candidates were met where distances hardly differ.
Every task indexes its own rows and answers all queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.session import work_path

NEIGHBOURS = 10
PROJECTIONS = 64
COLLISIONS = 0.7
# At this many times its distance a radius covers a vector in 81 % of the projections on average,
# so that 98 % of such vectors reach the collision threshold.
SURE = 1.3
FIRST_RADIUS, GROWTH, RADII = 0.08, 1.2, 12
VERIFIED, VERIFIED_SHARE = 300, 0.2
BLOCK_ROWS = 50_000
QUERY_BLOCK = 20_000


def matrix(ids: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and rows of the vectors that can take part, which must all have one length."""
    rows = [(i, v) for i, v in zip(ids.to_pylist(), vectors.to_pylist()) if i is not None and v and None not in v]
    sizes = [len(v) for _, v in rows]
    if len(set(sizes)) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(set(sizes))}")
    data = np.array([v for _, v in rows], np.float64).reshape(len(rows), *sizes[:1] or [0])
    good = np.isfinite(data).all(axis=1) & (data != 0).any(axis=1)
    return np.array([i for i, _ in rows], np.int64)[good], data[good]


class ProjectionIndex:
    def __init__(self, ids: np.ndarray, data: np.ndarray, seed: int = 7):
        self.ids, self.data = ids, data
        self.lines = np.random.default_rng(seed).normal(size=(data.shape[1], PROJECTIONS))
        projected = (data @ self.lines).T
        self.order = np.argsort(projected, axis=1).astype(np.int64)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)

        spread = float(np.median(self.sorted[:, -1] - self.sorted[:, 0])) or 1.0
        self.radii = np.append(spread * FIRST_RADIUS * GROWTH ** np.arange(RADII), np.inf)

    def windows(self, queries: np.ndarray) -> np.ndarray:
        """Positions (query, radius, projection, side) at which each query's windows begin and end."""
        centre, radii = queries @ self.lines, self.radii
        edges = [np.stack((np.searchsorted(line, c[:, None] - radii), np.searchsorted(line, c[:, None] + radii, "right")), -1)
                 for line, c in zip(self.sorted, centre.T)]
        return np.stack(edges, axis=2)

    def verified(self, query_id: int, query: np.ndarray, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows met in enough windows, and their distances, up to the radius at which the search may end."""
        enough = min(len(self.ids), k + 1 + VERIFIED + int(VERIFIED_SHARE * len(self.ids)))
        counts = np.zeros(len(self.ids), np.int64)
        open_rows = self.ids != query_id
        rows, apart = np.zeros(0, np.int64), np.zeros(0)
        inner = np.repeat(windows[0, :, :1], 2, axis=1)
        for radius, outer in zip(self.radii, windows):
            met = [part for line, (low, high), (left, right) in zip(self.order, inner.tolist(), outer.tolist())
                   for part in (line[left:low], line[high:right])]
            counts += np.bincount(np.concatenate(met), minlength=len(counts))
            new = np.flatnonzero((counts >= COLLISIONS * PROJECTIONS) & open_rows)
            open_rows[new] = False
            rows = np.concatenate((rows, new))
            apart = np.concatenate((apart, np.sqrt(((self.data[new] - query) ** 2).sum(axis=1))))
            if len(rows) >= enough or len(rows) >= k and np.partition(apart, k - 1)[k - 1] * SURE <= radius:
                break
            inner = outer
        return rows, apart

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and distances of each query's neighbours."""
        for start in range(0, len(queries), 200):
            part = slice(start, start + 200)
            for query_id, query, windows in zip(query_ids[part], queries[part], self.windows(queries[part])):
                rows, apart = self.verified(query_id, query, windows, k)
                best = np.lexsort((self.ids[rows], apart))[:k]
                yield self.ids[rows[best]], apart[best]


def _answers(batches: Iterable[pa.RecordBatch], queries: tuple[np.ndarray, np.ndarray], k: int) -> Iterator[pa.RecordBatch]:
    def search(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        ids, data = matrix(table.column("id"), table.column("vector"))
        found = []
        if len(ids):
            index = ProjectionIndex(ids, data)
            found = [(q, *answer) for q, answer in zip(queries[0], index.nearest(*queries, k))]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
             pa.array(np.concatenate([i for _, i, _ in found] or [np.zeros(0, np.int64)])),
             pa.array(np.concatenate([d for _, _, d in found] or [np.zeros(0)]))], ["query_id", "vec_id", "score"])
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield search(held)
            held, rows = [], 0
    if rows:
        yield search(held)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = NEIGHBOURS) -> DataFrame:
    """Each query's ``k`` nearest rows of ``vectors`` found: (query_id, rank, vec_id, score).

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id. A row is
    never its own neighbour. Vectors that are null, zero, or hold a null or non-finite value, and
    rows without an id, take no part. Queries go to the tasks in blocks of about QUERY_BLOCK rows;
    each block's answers are stored before the next one starts. All vectors must have one length.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    asked = queries.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    blocks, path = asked.count() // QUERY_BLOCK + 1, work_path(spark, "neighbours")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).distinct().toArrow()
        sent = spark.sparkContext.broadcast(matrix(rows.column("id"), rows.column("vector")))
        (source.mapInArrow(lambda batches, sent=sent: _answers(batches, sent.value, k), "query_id long, vec_id long, score double")
         .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path))
        sent.unpersist()
    return spark.read.schema("query_id long, rank int, vec_id long, score double").parquet(path)
