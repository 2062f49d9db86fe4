"""The live fleet view: latest positions, sectors and recent anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.config import ACTIVE_WINDOW_S, ANOMALY_TTL_S
from flightlens.functions.text import anomaly_summary, fixed
from flightlens.operators.recency import latest_anomalies, latest_positions
from flightlens.operators.spatial import DEFAULT_CELL_DEGREES, SectorIndex, assign_sectors

EVIDENCE_FIELDS = ["prev_velocity", "new_velocity", "delta_v", "time_gap_seconds",
                   "implied_accel", "threshold"]
FEED_COLUMNS = ["icao24", "callsign", "velocity", "heading", "last_contact", "longitude",
                "latitude", "sector", "sector_code", "is_anomaly", "anomaly"]


def annotate_flights(latest: DataFrame, anomalies: DataFrame, with_summary: bool = False) -> DataFrame:
    """Left-join each active aircraft to its latest recent anomaly: flag it,
    nest the evidence, and show a missing callsign as UNKNOWN. Anomalies of
    aircraft absent on the left do not appear."""
    right = anomalies.select("icao24", *[F.col(c).alias(f"_a_{c}") for c in
                                         EVIDENCE_FIELDS + ["detected_at"]])
    joined = latest.join(right, "icao24", "left")
    matched = F.col("_a_detected_at").isNotNull()
    fields = [F.col(f"_a_{c}").alias(c) for c in EVIDENCE_FIELDS + ["detected_at"]]
    if with_summary:
        fields.append(anomaly_summary("_a_implied_accel", "_a_time_gap_seconds",
                                      "_a_threshold").alias("summary"))
    return joined.select(
        *[F.coalesce(F.col(c), F.lit("UNKNOWN")).alias(c) if c == "callsign" else F.col(c)
          for c in latest.columns],
        matched.alias("is_anomaly"),
        F.when(matched, F.struct(*fields)).alias("anomaly"))


def flight_feed(positions: DataFrame, anomalies: DataFrame, sectors: "DataFrame | SectorIndex",
                as_of: dt.datetime, active_window: float = ACTIVE_WINDOW_S,
                ttl: float = ANOMALY_TTL_S,
                cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """The fleet view at ``as_of``: one row per active aircraft with its
    newest position, the sector containing it and its latest recent anomaly
    (with the explanation sentence)."""
    latest = latest_positions(positions, as_of, active_window).select(
        "icao24", "callsign", "velocity", "heading", "last_contact", "longitude", "latitude")
    located = assign_sectors(latest, sectors, cell_degrees).withColumnRenamed(
        "sector_name", "sector").drop("sector_id")
    recent = latest_anomalies(anomalies, as_of, ttl)
    return annotate_flights(located, recent, with_summary=True).select(*FEED_COLUMNS)


def feed_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Each aircraft ``added``, ``kept`` or ``removed`` between two feeds."""
    p = previous.select("icao24", F.lit(True).alias("_p"))
    c = current.select("icao24", F.lit(True).alias("_c"))
    return p.join(c, "icao24", "full_outer").select(
        "icao24",
        F.when(F.col("_p").isNull(), F.lit("added"))
        .when(F.col("_c").isNull(), F.lit("removed")).otherwise(F.lit("kept")).alias("status"))


def fleet_summary(feed: DataFrame) -> DataFrame:
    """Active aircraft and how many of them carry a recent anomaly."""
    return feed.agg(F.count("*").alias("active"),
                    F.count_if(F.col("is_anomaly")).alias("flagged"))


def newest_anomaly(feed: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """The flagged aircraft with the newest anomaly (ties to the greatest
    icao24), unless that event is in ``seen``; the runner-up is never offered."""
    top = (feed.filter(F.col("is_anomaly"))
           .select("icao24", F.col("anomaly.detected_at").alias("detected_at"))
           .orderBy(F.col("detected_at").desc(), F.col("icao24").desc()).limit(1))
    if seen is not None:
        top = top.join(seen.select("icao24", "detected_at"), ["icao24", "detected_at"], "left_anti")
    return top


def _speed_text(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.concat(fixed(c, 1), F.lit(" m/s")))


def flight_report(feed: DataFrame) -> DataFrame:
    """Display text of each aircraft in the feed: speed, heading, sector and,
    for flagged aircraft, the evidence."""
    a = F.col("anomaly")
    flagged = F.col("is_anomaly")
    return feed.select(
        "icao24", "callsign",
        _speed_text(F.col("velocity")).alias("speed_text"),
        F.when(F.col("heading").isNull(), F.lit("N/A"))
        .otherwise(F.concat(fixed("heading", 1), F.lit("°"))).alias("heading_text"),
        F.when(F.col("sector").isNull(), F.lit("En route"))
        .otherwise(F.concat(F.col("sector"), F.lit(" ("), F.col("sector_code"), F.lit(")")))
        .alias("sector_text"),
        F.when(flagged, _speed_text(a.prev_velocity)).alias("prev_speed_text"),
        F.when(flagged, _speed_text(a.new_velocity)).alias("new_speed_text"),
        F.when(flagged, F.concat(fixed(a.delta_v, 1), F.lit(" m/s in "),
                                 fixed(a.time_gap_seconds, 0), F.lit("s"))).alias("delta_text"),
        F.when(flagged, F.concat(fixed(a.implied_accel, 1), F.lit(" m/s²"))).alias("accel_text"),
        F.when(flagged, F.concat(fixed(a.threshold, 1), F.lit(" m/s²"))).alias("threshold_text"),
        F.when(flagged, a.summary).alias("summary"))
