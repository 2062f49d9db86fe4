"""Stored position and anomaly tables: Parquet folders partitioned by generation and hour.

Writes only ever add files. An append writes the rows whose key is not yet
stored. Retention drops whole hours by a note beside the data, which
:func:`read_stored` follows, and writes the rows that survive in the hour at
the cutoff again, as part of a new generation; later appends join that
generation, so a late row may return to a dropped hour. Files that no reader
sees any more can be deleted by the storage's own life-cycle rules.
Uniqueness of the key is kept by an anti join against the stored rows of the
hours the batch touches (partition pruning), with one writer per table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flightlens.config import RETENTION_S
from flightlens.functions.time import epoch_hour
from flightlens.schemas import KEY

PART = "part_hour"
GENERATION = "generation"
FIRST_GENERATION = "g0"
RETENTION_NOTES = "_retention"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def content_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and modification time of ``path``; differs once its content has changed."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime()


def _retention_notes(spark: SparkSession, path: str) -> list:
    """What retention has done to the table, in order: one short row for each run that removed rows."""
    notes = f"{path}/{RETENTION_NOTES}"
    return spark.read.parquet(notes).orderBy("run").collect() if path_exists(spark, notes) else []


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path`` without the rows that retention removed, or None where there is
    none yet. A table that cannot be read is an error."""
    if not path_exists(spark, path):
        return None
    table = spark.read.parquet(path)
    notes = _retention_notes(spark, path)
    if notes:
        newest = notes[-1]
        table = table.filter(F.col(GENERATION).isin([FIRST_GENERATION, *(n.generation for n in notes)])
                             & ((F.col(GENERATION) == newest.generation) | (F.col(PART) >= newest.kept_from)))
    return table.drop(GENERATION)


def _generation_path(path: str, generation: str) -> str:
    return f"{path}/{GENERATION}={generation}"


def _clustered(df: DataFrame, time_col: str) -> DataFrame:
    """Range-partition by (hour, aircraft, time) and sort within tasks: every
    task writes a contiguous slice, so an hour becomes several sorted files
    rather than one task's worth, and even one busy aircraft's hour can be
    split; per-aircraft reads then find ordered row groups."""
    return (df.repartitionByRange(PART, "icao24", time_col)
            .sortWithinPartitions(PART, "icao24", time_col))


def write_table(df: DataFrame, path: str, time_col: str, mode: str = "errorifexists") -> None:
    """Write ``df`` partitioned by the epoch hour of ``time_col``."""
    notes = _retention_notes(df.sparkSession, path)
    target = _generation_path(path, notes[-1].generation if notes else FIRST_GENERATION)
    (_clustered(df.withColumn(PART, epoch_hour(time_col)), time_col)
     .write.mode(mode).partitionBy(PART).parquet(target))


def append_new_keys(spark: SparkSession, batch: DataFrame, path: str, time_col: str,
                    key: list[str] | None = None, inserted: Observation | None = None) -> DataFrame:
    """Append the rows of ``batch`` whose key is absent from the table at
    ``path`` and return them. The new rows are materialised (checkpointed to
    the shared checkpoint folder) before the append, so that the returned
    frame is not re-evaluated against the grown table. ``inserted`` takes their
    number (``rows``) on the way."""
    key = key or KEY
    stored = read_stored(spark, path)
    candidates = batch.withColumn(PART, epoch_hour(time_col))
    if stored is not None:
        # Only the hours that the batch holds: one very late row does not widen the read.
        hours = [r[0] for r in candidates.select(PART).distinct().collect()]
        stored_keys = stored.filter(F.col(PART).isin(hours)).select(*key, PART)
        candidates = candidates.join(stored_keys, [*key, PART], "left_anti")
    new = candidates.drop(PART).select(*batch.columns)
    if inserted is not None:
        new = new.observe(inserted, F.count("*").alias("rows"))
    new = new.checkpoint(eager=True)
    write_table(new, path, time_col, mode="append")
    return new


def append_positions(spark: SparkSession, batch: DataFrame, path: str,
                     inserted: Observation | None = None) -> DataFrame:
    """Insert positions whose (icao24, last_contact) is not stored; a replay
    inserts nothing. ``batch`` must already be first-write de-duplicated."""
    return append_new_keys(spark, batch, path, "last_contact", inserted=inserted)


def append_anomalies(spark: SparkSession, evidence: DataFrame, path: str,
                     detected_at: dt.datetime) -> DataFrame:
    """Insert evidence rows whose key is not in the anomaly log at ``path``, stamped with
    the run's ``detected_at``; stored rows never change. Returns the new rows. ``evidence``
    is read twice, so a costly one should be checkpointed."""
    stamped = evidence.withColumn("detected_at", F.lit(detected_at).cast("timestamp"))
    stored = read_stored(spark, path)
    if stored is not None:
        # The log is partitioned by detection time, so any hour can hold a key; the
        # evidence's time range becomes a pushed filter that skips row groups.
        lo, hi = evidence.agg(F.min("last_contact"), F.max("last_contact")).first()
        if lo is None:
            return stamped.limit(0)
        keys = stored.filter(F.col("last_contact").between(F.lit(lo), F.lit(hi))).select(*KEY)
        stamped = stamped.join(keys, KEY, "left_anti").select(*stamped.columns)
    return _checkpoint_append(stamped, path)


def _checkpoint_append(stamped: DataFrame, path: str) -> DataFrame:
    new = stamped.checkpoint(eager=True)
    write_table(new, path, "detected_at", mode="append")
    return new


def prune_table(spark: SparkSession, path: str, time_col: str, cutoff: dt.datetime) -> int:
    """Remove the rows with ``time_col`` before ``cutoff`` from the table at ``path``; returns their
    number. Rows at the cutoff stay, and a second run removes nothing.

    Only the hours up to the cutoff are read, and only the surviving rows of the last of them are
    written again. They become visible together with the removal, by one small file; a run that
    stops before leaves the table as it was.
    """
    hour = int(cutoff.timestamp() // 3600)
    old = read_stored(spark, path).filter(F.col(PART) <= hour)
    expired = F.col(time_col) < F.lit(cutoff).cast("timestamp")
    removed = old.filter(expired).count()
    if removed:
        notes, generation = _retention_notes(spark, path), f"g{uuid.uuid4().hex[:12]}"
        (old.filter((F.col(PART) == hour) & ~expired).write.partitionBy(PART).parquet(_generation_path(path, generation)))
        kept_from = max([hour + 1, *(n.kept_from for n in notes)])
        (spark.range(1).select(F.lit(len(notes)).alias("run"), F.lit(generation).alias("generation"),
                               F.lit(kept_from).cast("long").alias("kept_from"))
         .write.mode("append").parquet(f"{path}/{RETENTION_NOTES}"))
    return removed


def prune_history(spark: SparkSession, positions_path: str, anomalies_path: str, as_of: dt.datetime,
                  retention: float = RETENTION_S) -> tuple[int, int]:
    """Retention: remove positions by ``last_contact`` and anomalies by ``detected_at`` (processing
    time) where they are more than ``retention`` seconds older than ``as_of``; returns how many of each."""
    cutoff = as_of - dt.timedelta(seconds=retention)
    return (prune_table(spark, positions_path, "last_contact", cutoff),
            prune_table(spark, anomalies_path, "detected_at", cutoff))
