"""Trailing windows and newest-row-per-aircraft selections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.config import ACTIVE_WINDOW_S, ANOMALY_TTL_S
from flightlens.functions.time import minus_seconds


def recent(df: DataFrame, time_col: str, as_of: dt.datetime, seconds: float) -> DataFrame:
    """Rows with ``as_of - seconds <= time_col <= as_of``. The upper bound
    makes a historical replay blind to later rows. Both bounds are literals,
    so they reach the Parquet scan as pushed filters."""
    lo = F.lit(as_of - dt.timedelta(seconds=seconds)) if isinstance(as_of, dt.datetime) \
        else minus_seconds(as_of, seconds)
    return df.filter((F.col(time_col) >= lo) & (F.col(time_col) <= F.lit(as_of)))


def newest_per(df: DataFrame, key: str, *order_desc: str) -> DataFrame:
    """One row per ``key``: greatest by ``order_desc`` (a top-1 window group limit)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order_desc])
    return (df.withColumn("_newest", F.row_number().over(w))
            .filter(F.col("_newest") == 1).drop("_newest"))


def latest_positions(positions: DataFrame, as_of: dt.datetime,
                     active_window: float = ACTIVE_WINDOW_S) -> DataFrame:
    """Newest position of each aircraft heard within the active window."""
    return newest_per(recent(positions, "last_contact", as_of, active_window),
                      "icao24", "last_contact")


def latest_anomalies(anomalies: DataFrame, as_of: dt.datetime,
                     ttl: float = ANOMALY_TTL_S) -> DataFrame:
    """Newest anomaly per aircraft detected within the TTL (processing time),
    ties broken by the later observation."""
    return newest_per(recent(anomalies, "detected_at", as_of, ttl),
                      "icao24", "detected_at", "last_contact")
