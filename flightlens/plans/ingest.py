"""Ingest jobs: state vectors and poll bodies into the positions table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.time import utc, utc_hour
from flightlens.functions.text import strip_blank_to_null
from flightlens.operators.dedupe import dedupe_observations as _dedupe
from flightlens.operators.validity import (airborne_only as _airborne, in_box,
                                           is_airborne_valid, normalize_positions as _normalize,
                                           rejection_reason, within_bbox as _within)
from flightlens.plans.common import vectors
from flightlens.session import use_utc, work_path
from flightlens.sinks.tables import append_positions as _append
from flightlens.sources.snapshots import (decode_vectors as _decode, elements_as_json, elements_of,
                                          malformed_elements, parse_bodies,
                                          read_snapshots as _read, snapshot_quality as _quality)
from flightlens.sources.state_vectors import load_state_vectors as _load, positions_from_vectors
from flightlens.sources.tables import read_table

SNAPSHOT_POSITION_COLUMNS = ["snapshot_id", "slot", "icao24", "callsign", "velocity", "heading",
                             "last_contact", "longitude", "latitude"]
# Polls at or after this instant form the appended batch.
APPEND_SPLIT = utc(2026, 3, 2, 12, 0, 0)


def load_state_vectors(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the landed state vectors to the positions table at ``table`` (default: a new one)
    and return the table; a second run adds no rows."""
    table = table or work_path(spark, "positions")
    added = _append(spark, _load(vectors(spark, data_dir)), table)
    return spark.read.schema(added.schema).parquet(table).select(*added.columns)


def within_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received vectors inside the coverage box."""
    return _within(vectors(spark, data_dir)).select("seq", "icao24", "longitude", "latitude")


def airborne_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received vectors that can become airborne positions."""
    return _airborne(vectors(spark, data_dir)).select("seq", "icao24", "last_contact", "on_ground")


def normalize_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid airborne vectors normalised into position rows (no de-duplication)."""
    return _normalize(_airborne(vectors(spark, data_dir)))


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest-arriving vector of every observation key."""
    return _dedupe(vectors(spark, data_dir)).select(
        "seq", "icao24", "last_contact", "velocity", "heading", "longitude", "latitude")


def rejected_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received vector that cannot become a position, with the first
    failing check. Rejections are filtered before copies are removed."""
    v = vectors(spark, data_dir)
    return (v.select("seq", "icao24", rejection_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()).dropDuplicates(["seq"]))


def repoll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft: valid in-box vectors (landed copies once), distinct keys,
    repeats, and keys whose repeats disagree."""
    v = vectors(spark, data_dir).filter(is_airborne_valid() & in_box())
    values = F.struct("velocity", "heading", "longitude", "latitude",
                      strip_blank_to_null("callsign").alias("callsign"))
    per_key = v.groupBy("icao24", "last_contact").agg(
        F.count_distinct("seq").alias("n"), F.count_distinct(values).alias("variants"))
    return (per_key.groupBy("icao24").agg(
        F.sum("n").alias("vectors"), F.count("*").alias("keys"),
        F.count_if(F.col("variants") > 1).alias("conflicting_keys"))
        .select("icao24", "vectors", "keys", (F.col("vectors") - F.col("keys")).alias("repeats"),
                "conflicting_keys"))


def late_arrivals(spark: SparkSession, data_dir: str, lookback: float = 85.0) -> DataFrame:
    """Per UTC hour of arrival: vectors, late ones (delay over the detection
    lookback) and future-dated ones, and the greatest delay."""
    v = (vectors(spark, data_dir).filter(F.col("last_contact").isNotNull())
         .select("seq", "polled_at", "last_contact").dropDuplicates(["seq"]))
    delay = F.unix_micros("polled_at") / F.lit(1e6) - F.col("last_contact").cast("double")
    return (v.withColumn("delay", delay).groupBy(utc_hour("polled_at").alias("hour"))
            .agg(F.count("*").alias("arrivals"), F.count_if(F.col("delay") > lookback).alias("late"),
                 F.count_if(F.col("delay") < 0).alias("future"),
                 F.max("delay").alias("max_delay_seconds")))


def append_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the positions polled before the split, then append the batch
    polled at or after it: only keys not yet stored are inserted. Returns the
    inserted rows and reports their number beside the table."""
    v = vectors(spark, data_dir)
    split = F.lit(APPEND_SPLIT).cast("timestamp")
    table = work_path(spark, "positions")
    _append(spark, _load(v.filter(F.col("polled_at") < split)), table)
    added = _append(spark, _load(v.filter(F.col("polled_at") >= split)), table)
    added.agg(F.count("*").alias("inserted")).write.parquet(work_path(spark, "append-report"))
    return added


# --- poll bodies -----------------------------------------------------------

def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed poll bodies."""
    use_utc(spark)
    return read_table(spark, data_dir, "snapshots")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per state-vector element of every distinct poll body, as JSON text."""
    return elements_as_json(_read(snapshots(spark, data_dir)))


def decode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed vectors from every element that is an array of at least 17 slots."""
    return _decode(_read(snapshots(spark, data_dir)))


def _winners(decoded: DataFrame) -> DataFrame:
    return positions_from_vectors(decoded, order_cols=("snapshot_id", "slot")).select(
        *SNAPSHOT_POSITION_COLUMNS)


def snapshot_positions(snaps: DataFrame) -> DataFrame:
    """Positions from poll bodies; arrival order is (snapshot_id, slot). A
    landed copy of a body repeats (snapshot_id, slot) with identical values,
    so the first write collapses it without a shuffle of whole bodies."""
    return _winners(_decode(elements_of(parse_bodies(snaps))))


def ingest_counts(parsed: DataFrame, decoded: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per distinct snapshot: elements fetched, valid in-box vectors kept
    (repeats inside a body included, landed copies once) and rows inserted."""
    fetched = parsed.groupBy("snapshot_id").agg(F.first(
        F.when(F.col("states").isNull(), F.lit(0)).otherwise(F.size("states"))).cast("long")
        .alias("fetched"))
    kept = (decoded.dropDuplicates(["snapshot_id", "slot"]).filter(is_airborne_valid() & in_box())
            .groupBy("snapshot_id").agg(F.count("*").alias("kept")))
    new = inserted.groupBy("snapshot_id").agg(F.count("*").alias("inserted"))
    return (fetched.join(kept, "snapshot_id", "left").join(new, "snapshot_id", "left")
            .select("snapshot_id", "fetched",
                    F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
                    F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted")))


def snapshot_ingest_stats(snaps: DataFrame) -> DataFrame:
    """Per distinct snapshot: elements fetched, valid in-box vectors kept
    (repeats included) and keys first seen there."""
    parsed = parse_bodies(snaps)
    decoded = _decode(elements_of(parsed))
    return ingest_counts(parsed, decoded, _winners(decoded))


def run_snapshot_ingest(spark: SparkSession, snaps: DataFrame, table: str,
                        report: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Ingest poll bodies into the positions table at ``table``; returns the
    inserted rows (a replay inserts none). Bodies are parsed once. With
    ``report``, bodies that do not parse or carry no ``states`` array and
    malformed elements are quarantined under ``report/quarantine``, and the
    per-snapshot counts are written to ``report/stats``. With ``batch_id`` both
    go to a folder of that batch, which a retry replaces, and inserted rows are
    counted from the table, so that a retry reports what the batch first did;
    ``report/batches`` then gets one row of totals for each attempt, which the
    append itself counts on its way. A batch must hold no copies for these."""
    parsed = parse_bodies(snaps).persist(StorageLevel.MEMORY_AND_DISK)
    elements = elements_of(parsed)
    decoded = _decode(elements)
    counted = report is not None and batch_id is not None
    if counted:
        fetched, kept, new = Observation(), Observation(), Observation()
        valid = F.count_if(is_airborne_valid() & in_box()).alias("rows")
        arriving = _decode(elements.observe(fetched, F.count("*").alias("rows"))).observe(kept, valid)
        inserted = _append(spark, _winners(arriving), table, new)
        totals = [(name, seen.get["rows"]) for name, seen in (("fetched", fetched), ("kept", kept), ("inserted", new))]
        (spark.range(1).select(*(F.lit(n).cast("long").alias(name) for name, n in totals))
         .write.mode("append").parquet(f"{report}/batches/batch_id={batch_id}"))
    else:
        inserted = _append(spark, _winners(decoded), table)
    if report is not None:
        bad_bodies = (parsed.groupBy("snapshot_id").agg(F.first("states_kind").alias("kind"))
                      .filter(F.col("kind") != "array")
                      .select("snapshot_id", F.lit(None).cast("int").alias("slot"),
                              F.lit(None).cast("string").alias("element"),
                              F.concat(F.lit("states_"), F.col("kind")).alias("reason")))
        malformed = malformed_elements(elements.dropDuplicates(["snapshot_id", "slot"]))
        part, stored = "", inserted
        if batch_id is not None:
            part = f"/batch_id={batch_id}"
            stored = spark.read.schema(inserted.schema).parquet(table).join(snaps.select("snapshot_id"), "snapshot_id", "left_semi")
        bad_bodies.unionByName(malformed).write.mode("overwrite").parquet(f"{report}/quarantine{part}")
        ingest_counts(parsed, decoded, stored).write.mode("overwrite").parquet(f"{report}/stats{part}")
    parsed.unpersist()
    return inserted


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed poll bodies into a new positions table, with the
    quarantine and per-snapshot counts beside it."""
    return run_snapshot_ingest(spark, snapshots(spark, data_dir), work_path(spark, "positions"),
                               work_path(spark, "snapshot-ingest"))


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed poll: elements fetched, vectors kept and keys first inserted."""
    return snapshot_ingest_stats(snapshots(spark, data_dir))


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of every distinct poll body."""
    return _quality(snapshots(spark, data_dir))
