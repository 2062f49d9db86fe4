"""Speed-change detection: consecutive pairs, threshold and evidence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.config import ACCEL_THRESHOLD, LOOKBACK_S, MAX_GAP_S
from flightlens.functions.text import alert_line, anomaly_summary, round_half_even
from flightlens.functions.time import seconds_between
from flightlens.operators.recency import recent
from flightlens.operators.sequence import DEFAULT_SLICE_S, with_previous, with_recent_previous
from flightlens.schemas import EVIDENCE_COLUMNS


def consecutive_pairs(positions: DataFrame, slice_seconds: int = DEFAULT_SLICE_S,
                      within: float | None = None) -> DataFrame:
    """Pair each speed-bearing position with the aircraft's previous one.

    Null speeds are dropped first, so they are bridged; the first row of an
    aircraft has no pair. ``time_gap_seconds`` is exact. With ``within``, pairs
    farther apart than so many seconds are left out, and the input is read only once.
    """
    speeds = positions.filter(F.col("velocity").isNotNull()).select(
        "icao24", "callsign", "velocity", "last_contact")
    paired = (with_previous(speeds, "icao24", "last_contact", ["velocity"], slice_seconds) if within is None
              else with_recent_previous(speeds, "icao24", "last_contact", ["velocity"], within))
    return paired.filter(F.col("prev_last_contact").isNotNull()).select(
        "icao24", "callsign",
        F.col("prev_velocity"), F.col("velocity").alias("new_velocity"),
        F.col("prev_last_contact").alias("prev_contact"), "last_contact",
        seconds_between("prev_last_contact", "last_contact").alias("time_gap_seconds"))


def implied_acceleration():
    """Unrounded |new - prev| / gap (null for a zero gap)."""
    return F.try_divide(F.abs(F.col("new_velocity") - F.col("prev_velocity")),
                        F.col("time_gap_seconds"))


def acceleration_outliers(pairs: DataFrame, threshold: float = ACCEL_THRESHOLD,
                          max_gap: float = MAX_GAP_S) -> DataFrame:
    """Pairs with ``0 < gap <= max_gap`` and unrounded acceleration strictly
    above ``threshold``; direction is ignored."""
    gap = F.col("time_gap_seconds")
    return pairs.filter((gap > 0) & (gap <= F.lit(float(max_gap)))
                        & (implied_acceleration() > F.lit(float(threshold))))


def anomaly_evidence(pairs: DataFrame, threshold: float = ACCEL_THRESHOLD) -> DataFrame:
    """Rounded ``delta_v`` and ``implied_accel`` (tested unrounded, stored at two
    decimals, half to even) and the threshold; pairs without a positive gap
    are skipped. The threshold itself is not applied here."""
    gap = F.col("time_gap_seconds")
    delta = F.abs(F.col("new_velocity") - F.col("prev_velocity"))
    return (pairs.filter(gap.isNotNull() & (gap > 0))
            .withColumn("delta_v", round_half_even(delta, 2))
            .withColumn("implied_accel", round_half_even(F.try_divide(delta, gap), 2))
            .withColumn("threshold", F.lit(float(threshold))))


def detect_anomalies(positions: DataFrame, threshold: float = ACCEL_THRESHOLD,
                     max_gap: float = MAX_GAP_S, as_of: dt.datetime | None = None,
                     lookback: float = LOOKBACK_S) -> DataFrame:
    """Evidence rows of implausible speed changes.

    Without ``as_of`` this is a backfill over all history; with it, one
    detection cycle that sees only positions in ``[as_of - lookback, as_of]``
    (the first row of an aircraft in that window has no predecessor).
    """
    if as_of is not None:
        positions = recent(positions, "last_contact", as_of, lookback)
    pairs = consecutive_pairs(positions, within=max_gap)
    return anomaly_evidence(acceleration_outliers(pairs, threshold, max_gap),
                            threshold).select(*EVIDENCE_COLUMNS)


def anomaly_alerts(evidence: DataFrame) -> DataFrame:
    """The explanation sentence and the operator alert line of each row."""
    summary = anomaly_summary("implied_accel", "time_gap_seconds", "threshold")
    return evidence.select(
        "icao24", "last_contact", summary.alias("summary"),
        alert_line("callsign", "icao24", summary).alias("alert"))


__all__ = ["consecutive_pairs", "acceleration_outliers", "anomaly_evidence",
           "detect_anomalies", "anomaly_alerts", "implied_acceleration"]
