"""Fleet-view jobs at one instant, GeoJSON publishing and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.config import ACTIVE_WINDOW_S, ANOMALY_TTL_S, LOOKBACK_S
from flightlens.functions.time import utc
from flightlens.operators.feed import (annotate_flights as _annotate, feed_changes as _changes,
                                       flight_feed as _feed, flight_report as _report,
                                       fleet_summary as _summary, newest_anomaly as _newest)
from flightlens.operators.recency import (latest_anomalies as _latest_anomalies,
                                          latest_positions as _latest_positions, recent)
from flightlens.plans.common import (AS_OF, PREVIOUS_REFRESH, anomaly_log, open_log, open_positions, positions,
                                     positions_between, sector_grid, sectors)
from flightlens.session import work_path
from flightlens.sinks.geojson import anomalies_geojson, flights_geojson, tracks_geojson, write_feature_collection
from flightlens.sinks.tables import prune_history as _prune
from flightlens.sources.tables import read_table

# Retention runs at this instant (24 h retention, so the cutoff is 06:00 of the live day).
PRUNE_AS_OF = utc(2026, 3, 3, 6, 0, 0)


def _window(spark: SparkSession, data_dir: str, as_of, seconds: float) -> DataFrame:
    """Stored positions of the trailing window, read from its hour partitions only."""
    return positions_between(spark, data_dir, as_of - dt.timedelta(seconds=seconds), as_of)


def recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored positions of the detection lookback before AS_OF."""
    return recent(_window(spark, data_dir, AS_OF, LOOKBACK_S), "last_contact", AS_OF, LOOKBACK_S)


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest position of every aircraft active at AS_OF."""
    return _latest_positions(_window(spark, data_dir, AS_OF, ACTIVE_WINDOW_S), AS_OF)


def latest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest anomaly of every aircraft within the display TTL at AS_OF."""
    return _latest_anomalies(anomaly_log(spark, data_dir), AS_OF).select(
        "icao24", "callsign", "prev_velocity", "new_velocity", "delta_v", "time_gap_seconds",
        "implied_accel", "threshold", "last_contact", "detected_at")


def annotate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active aircraft joined to their latest recent anomaly, flagged and with nested evidence."""
    latest = _latest_positions(_window(spark, data_dir, AS_OF, ACTIVE_WINDOW_S), AS_OF).select(
        "icao24", "callsign", "velocity", "heading", "last_contact", "longitude", "latitude")
    return _annotate(latest, _latest_anomalies(anomaly_log(spark, data_dir), AS_OF))


def flight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet view at AS_OF: active aircraft, their sector and latest recent anomaly."""
    return _feed(_window(spark, data_dir, AS_OF, ACTIVE_WINDOW_S), anomaly_log(spark, data_dir),
                 sector_grid(spark, data_dir), AS_OF)


def feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft added, kept or removed between the previous refresh and AS_OF."""
    pos = _window(spark, data_dir, AS_OF, ACTIVE_WINDOW_S + (AS_OF - PREVIOUS_REFRESH).total_seconds())
    return _changes(_latest_positions(pos, PREVIOUS_REFRESH), _latest_positions(pos, AS_OF))


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and flagged aircraft counts of the fleet view."""
    return _summary(flight_feed(spark, data_dir))


def newest_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagged aircraft an alert pop-up would show at AS_OF."""
    return _newest(flight_feed(spark, data_dir))


def flight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of each aircraft in the fleet view."""
    return _report(flight_feed(spark, data_dir))


def publish_flights_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet view as GeoJSON Point features, one per aircraft, also
    written as one FeatureCollection document ordered by icao24."""
    features = flights_geojson(flight_feed(spark, data_dir)).checkpoint(eager=True)
    write_feature_collection(features, "icao24", work_path(spark, "flights-geojson"))
    return features


def sector_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and flagged aircraft and mean speed per sector (null: en route) at AS_OF."""
    return (flight_feed(spark, data_dir).groupBy("sector_code")
            .agg(F.count("*").alias("aircraft"), F.count_if("is_anomaly").alias("flagged"),
                 F.avg("velocity").alias("mean_speed")))


def sector_occupancy_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many aircraft the fleet view places in each sector at AS_OF, empty sectors included."""
    inside = (flight_feed(spark, data_dir).filter(F.col("sector_code").isNotNull())
              .groupBy("sector_code").agg(F.count("*").alias("aircraft")))
    listed = sectors(spark, data_dir).select("sector_id", F.col("code").alias("sector_code"),
                                             F.col("name").alias("sector_name"))
    return listed.join(inside, "sector_code", "left").select(
        "sector_id", "sector_code", "sector_name", F.coalesce("aircraft", F.lit(0).cast("long")).alias("aircraft"))


def flight_track_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track of each aircraft active at AS_OF over the detection lookback, as GeoJSON
    LineStrings, also written as one FeatureCollection document ordered by icao24."""
    features = tracks_geojson(latest_positions(spark, data_dir), recent_window(spark, data_dir)).checkpoint(eager=True)
    write_feature_collection(features, "icao24", work_path(spark, "tracks-geojson"))
    return features


def anomaly_feed_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomalies on display at AS_OF as GeoJSON Points where each was observed, also written
    as one FeatureCollection document."""
    events = recent(anomaly_log(spark, data_dir), "detected_at", AS_OF, ANOMALY_TTL_S)
    features = anomalies_geojson(events, read_table(spark, data_dir, "logged_positions")).checkpoint(eager=True)
    write_feature_collection(features, "icao24", work_path(spark, "anomalies-geojson"))
    return features


def hidden_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent anomalies of aircraft no longer active, with when each was last heard."""
    pos = positions(spark, data_dir)
    active = _latest_positions(_window(spark, data_dir, AS_OF, ACTIVE_WINDOW_S), AS_OF).select("icao24")
    hidden = (_latest_anomalies(anomaly_log(spark, data_dir), AS_OF, ANOMALY_TTL_S)
              .join(active, "icao24", "left_anti").select("icao24", "detected_at", "implied_accel"))
    heard = (pos.filter(F.col("last_contact") <= F.lit(AS_OF)).join(hidden.select("icao24"), "icao24", "left_semi")
             .groupBy("icao24").agg(F.max("last_contact").alias("last_heard")))
    return hidden.join(heard, "icao24", "left")


def prune_history(spark: SparkSession, data_dir: str, table: str | None = None, log: str | None = None) -> DataFrame:
    """Apply 24 h retention at PRUNE_AS_OF to the positions in ``table`` and the anomaly log ``log``, and
    say how many rows went. Tables that are not named are started from the landed data."""
    removed = _prune(spark, open_positions(spark, data_dir, table), open_log(spark, data_dir, log), PRUNE_AS_OF)
    return spark.createDataFrame([removed], "positions_pruned long, anomalies_pruned long")
