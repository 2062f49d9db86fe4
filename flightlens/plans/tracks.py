"""Per-aircraft track analytics over full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.config import ANOMALY_TTL_S, MAX_GAP_S
from flightlens.functions.geometry import great_circle_m
from flightlens.functions.time import seconds_between
from flightlens.operators.encounters import close_encounters as _close_encounters
from flightlens.operators.kinematics import detect_anomalies
from flightlens.operators.sequence import forward_fill, with_previous, with_recent_previous
from flightlens.operators.spatial import classify_sector
from flightlens.plans.common import positions, sector_grid, vectors
from flightlens.sources.state_vectors import positions_from_vectors

# Faster than any airliner flies, in metres a second.
IMPOSSIBLE_SPEED = 400.0


def callsign_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions whose callsign differs from the aircraft's previous callsign."""
    named = positions(spark, data_dir).filter(F.col("callsign").isNotNull()).select(
        "icao24", "last_contact", "callsign")
    prev = with_previous(named, "icao24", "last_contact", ["callsign"])
    return (prev.filter(F.col("prev_callsign").isNotNull()
                        & (F.col("prev_callsign") != F.col("callsign")))
            .select("icao24", "last_contact", F.col("prev_callsign").alias("old_callsign"),
                    F.col("callsign").alias("new_callsign")))


def segments(pos: DataFrame, max_gap: float = MAX_GAP_S) -> DataFrame:
    """Continuous track segments: a new one starts at an aircraft's first
    position and after every gap longer than ``max_gap`` seconds.

    Each time slice is first cut into pieces; only the pieces, about one an
    aircraft and hour, are then numbered and joined up per aircraft."""
    prev = with_recent_previous(pos.select("icao24", "last_contact", "velocity"),
                                "icao24", "last_contact", [], max_gap)
    opens = F.col("prev_last_contact").isNull().cast("int")
    in_slice = Window.partitionBy("icao24", "slice").orderBy("last_contact")
    pieces = prev.withColumn("_opens", opens).withColumn("_piece", F.sum("_opens").over(in_slice)).groupBy(
        "icao24", "slice", "_piece").agg(
        F.max("_opens").alias("_opens"), F.min("last_contact").alias("started"), F.max("last_contact").alias("ended"),
        F.count("*").alias("positions"), F.max("velocity").alias("max_speed"))
    numbered = pieces.withColumn("segment_no", F.sum("_opens").over(
        Window.partitionBy("icao24").orderBy("started")).cast("int"))
    return numbered.groupBy("icao24", "segment_no").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.sum("positions").alias("positions"), F.max("max_speed").alias("max_speed"))


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous track segments of every aircraft over all history."""
    return segments(positions(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every break in an aircraft's reports longer than the comparable gap."""
    pos = positions(spark, data_dir).select("icao24", "last_contact", "longitude", "latitude")
    prev = with_previous(pos, "icao24", "last_contact", ["longitude", "latitude"])
    gap = seconds_between("prev_last_contact", "last_contact")
    return (prev.filter(F.col("prev_last_contact").isNotNull() & (gap > MAX_GAP_S))
            .select("icao24", F.col("prev_last_contact").alias("gap_start"),
                    F.col("last_contact").alias("gap_end"), gap.alias("gap_seconds"),
                    F.col("prev_longitude").alias("start_lon"), F.col("prev_latitude").alias("start_lat"),
                    F.col("longitude").alias("end_lon"), F.col("latitude").alias("end_lat")))


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that jump farther than an aircraft can fly between two reports, as they do when
    several transmitters share one, with the speed anomalies they cause."""
    pos = positions(spark, data_dir)
    gap = seconds_between("prev_last_contact", "last_contact")
    prev = (with_recent_previous(pos.select("icao24", "last_contact", "longitude", "latitude", "callsign"),
                                 "icao24", "last_contact", ["longitude", "latitude"], MAX_GAP_S)
            .withColumn("_gap", gap)
            .withColumn("_metres", great_circle_m("prev_longitude", "prev_latitude", "longitude", "latitude"))
            .withColumn("_jump", F.when(F.col("_metres") / F.col("_gap") > IMPOSSIBLE_SPEED, F.col("_metres"))))
    jumping = prev.groupBy("icao24").agg(
        F.count("*").alias("positions"), F.count("_gap").alias("pairs"), F.count("_jump").alias("jumps"),
        F.max("_jump").alias("max_jump_m"), F.count_distinct("callsign").alias("callsigns")).filter("jumps > 0")
    anomalies = detect_anomalies(pos).groupBy("icao24").agg(F.count("*").alias("anomalies"))
    return jumping.join(anomalies, "icao24", "left").select(
        *jumping.columns, F.coalesce("anomalies", F.lit(0).cast("long")).alias("anomalies"))


def incidents(events: DataFrame, quiet: float = ANOMALY_TTL_S) -> DataFrame:
    """Each aircraft's anomalies grouped into incidents: a new one starts after more than ``quiet``
    seconds without an anomaly."""
    prev = with_previous(events, "icao24", "last_contact", [])
    opens = F.col("prev_last_contact").isNull() | (seconds_between("prev_last_contact", "last_contact") > quiet)
    grouped = forward_fill(prev.withColumn("_start", F.when(opens, F.col("last_contact"))),
                           "icao24", "last_contact", "_start", "_incident")
    return grouped.groupBy("icao24", "_incident").agg(
        F.min_by("prev_contact", "last_contact").alias("started"), F.max("last_contact").alias("ended"),
        F.count("*").alias("events"), F.min_by("prev_velocity", "last_contact").alias("speed_before"),
        F.max_by("new_velocity", "last_contact").alias("speed_after"), F.max("implied_accel").alias("peak_accel"),
        F.min(F.struct(-F.col("implied_accel"), "last_contact"))["last_contact"].alias("peak_at")).drop("_incident")


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents over all history, with the sector in which each was at its peak."""
    pos = positions(spark, data_dir)
    found = incidents(detect_anomalies(pos).checkpoint(eager=True))
    peaks = found.withColumn("last_contact", F.col("peak_at")).join(
        pos.select("icao24", "last_contact", "longitude", "latitude"), ["icao24", "last_contact"])
    return classify_sector(peaks, sector_grid(spark, data_dir)).select(*found.columns, "sector_code")


def aircraft_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per aircraft: positions, first and last sighting, track
    segments, anomalies, sectors visited and callsigns. Every part is an
    aggregate keyed by icao24, so the joins are between per-aircraft rows."""
    pos = positions(spark, data_dir)
    base = pos.groupBy("icao24").agg(
        F.count("*").alias("positions"), F.min("last_contact").alias("first_seen"),
        F.max("last_contact").alias("last_seen"),
        F.count_distinct("callsign").alias("callsigns"))
    segs = segments(pos).groupBy("icao24").agg(F.count("*").alias("segments"))
    anomalies = detect_anomalies(pos).groupBy("icao24").agg(F.count("*").alias("anomalies"))
    located = classify_sector(pos.select("icao24", "last_contact", "longitude", "latitude"),
                              sector_grid(spark, data_dir))
    visited = (located.filter(F.col("sector_code").isNotNull())
               .select("icao24", "sector_code").distinct()
               .groupBy("icao24").agg(F.count("*").alias("sectors")))
    return (base.join(segs, "icao24", "left").join(anomalies, "icao24", "left")
            .join(visited, "icao24", "left")
            .select("icao24", "positions", "first_seen", "last_seen",
                    F.coalesce("segments", F.lit(0)).cast("long").alias("segments"),
                    F.coalesce("anomalies", F.lit(0)).cast("long").alias("anomalies"),
                    F.coalesce("sectors", F.lit(0)).cast("long").alias("sectors"),
                    "callsigns"))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which aircraft came closer to each other than standard separation allows, and how close?"""
    # The stored positions have no altitude, so each is taken from its own vector.
    return _close_encounters(positions_from_vectors(vectors(spark, data_dir), order_cols=("seq", "baro_altitude")))
