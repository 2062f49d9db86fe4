"""Small helpers for Arrow batches and saved intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, so lost executors cost no rerun."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_last_text(docs: DataFrame, text_col: str, keep: list[str] | None, results: tuple[str, ...]) -> tuple[DataFrame, StructType]:
    """The columns ``keep`` (default: all but the text) without those named like a result, then the text as
    the last column; and the schema of the kept ones."""
    kept = docs.select(*[c for c in (docs.columns if keep is None else keep) if c not in (text_col, *results)])
    return docs.select(*kept.columns, F.col(text_col).alias(free_name(kept, "text"))), kept.schema


def bounded_sample(df: DataFrame, stratum: str, place: Column, most: int, shares: int = 16) -> DataFrame:
    """At most ``most`` rows of each stratum, those with the smallest ``place`` (a hash) in each of equal shares.

    Every share is cut before and after its shuffle, so a large stratum meets in no single task.
    """
    share = Window.partitionBy(stratum, F.pmod(F.col("_place"), F.lit(shares))).orderBy("_place")
    ranked = df.withColumn("_place", place).withColumn("_rank", F.row_number().over(share))
    return ranked.where(F.col("_rank") <= most // shares).drop("_place", "_rank")


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, least_rows: int = 5_000) -> Iterator[pa.Table]:
    """Tables that never split a run of equal ``key`` values; the input must be sorted by it."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < least_rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).combine_chunks().to_batches()
        rows = table.num_rows - cut
    if rows:
        yield pa.Table.from_batches(held)


def fixed_rows(column: pa.ChunkedArray | pa.Array, dtype: str) -> np.ndarray:
    """A binary column of equally long values as a matrix with one row per value."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype).reshape(len(values), -1)
