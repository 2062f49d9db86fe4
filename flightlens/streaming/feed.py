"""The fleet view refreshed on every trigger, with a change log.

Each micro-batch of state vectors is appended to the positions table (new
keys only); the view is then recomputed at the batch's arrival instant from
the trailing partitions of the positions table and the anomaly log, so
silent aircraft and expired flags drop out. The change log records which
aircraft were added, kept or removed since the previous refresh.

Where vectors are stored by another job, :func:`start_feed_clock` refreshes the
view by the clock instead, whether or not anything has arrived.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.config import ACTIVE_WINDOW_S, ANOMALY_TTL_S
from flightlens.functions.time import epoch_hour
from flightlens.operators.feed import feed_changes, flight_feed
from flightlens.sinks.tables import PART, append_positions, path_exists, read_stored
from flightlens.sources.state_vectors import load_state_vectors


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, positions_path: str,
                  anomalies: Callable[[], DataFrame], sectors, work: str) -> None:
    """One refresh: store the batch's new positions, recompute the view at the batch's latest
    poll and log the changes. A retried batch replaces its own view and changes."""
    as_of = batch.agg(F.max("polled_at")).first()[0]
    if as_of is None:
        return
    append_positions(spark, load_state_vectors(batch), positions_path)
    refresh_view(spark, as_of, batch_id, positions_path, anomalies, sectors, work)


def refresh_view(spark: SparkSession, as_of: dt.datetime, batch_id: int, positions_path: str,
                 anomalies: Callable[[], DataFrame], sectors, work: str) -> None:
    """Store the fleet view at ``as_of`` and its changes since the refresh before, from the stored positions."""
    stored = read_stored(spark, positions_path)
    lo_hour = epoch_hour(F.lit(as_of).cast("timestamp")) - 1
    recent = stored.filter(F.col(PART) >= lo_hour).drop(PART)
    feed = flight_feed(recent, anomalies(), sectors, as_of, ACTIVE_WINDOW_S, ANOMALY_TTL_S)
    feed = feed.withColumn("batch_id", F.lit(batch_id)).withColumn(
        "as_of", F.lit(as_of).cast("timestamp")).checkpoint(eager=True)
    last = _latest_batch(spark, f"{work}/feed", below=batch_id)
    prev = (spark.read.parquet(f"{work}/feed/batch_id={last}") if last is not None
            else feed.limit(0))
    (feed_changes(prev, feed).withColumn("as_of", F.lit(as_of).cast("timestamp"))
     .write.mode("overwrite").parquet(f"{work}/changes/batch_id={batch_id}"))
    # One folder per refresh: the next refresh reads only the latest one.
    feed.drop("batch_id").write.mode("overwrite").parquet(f"{work}/feed/batch_id={batch_id}")


def _latest_batch(spark: SparkSession, folder: str, below: int) -> int | None:
    """Greatest ``batch_id=N`` folder under ``folder`` with N < ``below``."""
    if not path_exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            n = int(name.split("=", 1)[1])
            if n < below:
                ids.append(n)
    return max(ids) if ids else None


def start_feed_stream(spark: SparkSession, vectors: DataFrame, anomalies: Callable[[], DataFrame],
                      sectors, positions_path: str, work: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the refreshing fleet view over a stream of state vectors. ``anomalies`` opens the
    anomaly log anew for every refresh, so that evidence found meanwhile is shown."""
    writer = (vectors.writeStream
              .foreachBatch(lambda df, bid: refresh_batch(spark, df, bid, positions_path,
                                                          anomalies, sectors, work))
              .option("checkpointLocation", f"{work}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_feed_clock(spark: SparkSession, anomalies: Callable[[], DataFrame], sectors, positions_path: str, work: str,
                     now: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
                     processing_time: str = "10 seconds") -> StreamingQuery:
    """Refresh the fleet view every ``processing_time`` from the positions stored so far.

    A source that ticks once a second drives it, so a silent aircraft leaves the view on time even
    if no vector arrives any more. ``now`` gives the instant that each refresh shows.
    """
    beat = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (beat.writeStream.trigger(processingTime=processing_time).option("checkpointLocation", f"{work}/checkpoint")
            .foreachBatch(lambda _, bid: refresh_view(spark, now(), bid, positions_path, anomalies, sectors, work)).start())
