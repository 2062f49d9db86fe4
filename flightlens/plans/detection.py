"""Detection jobs: pairs, outliers, evidence, the anomaly log and its audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.config import ACCEL_THRESHOLD, LOOKBACK_S, MAX_GAP_S
from flightlens.functions.time import utc, utc_hour
from flightlens.operators.kinematics import (acceleration_outliers as _outliers,
                                             anomaly_alerts as _alerts,
                                             anomaly_evidence as _evidence,
                                             consecutive_pairs as _pairs,
                                             detect_anomalies, implied_acceleration)
from flightlens.plans.common import AS_OF, anomaly_log, open_log, positions, positions_between
from flightlens.schemas import ANOMALY_COLUMNS, EVIDENCE_COLUMNS, KEY, PAIR_COLUMNS
from flightlens.session import work_path
from flightlens.sinks.tables import append_anomalies as _append

# Detection time stamped on evidence appended by a backfill run.
BACKFILL_DETECTED_AT = utc(2026, 3, 3, 0, 0, 0)
SWEEP_THRESHOLDS = [1.0 + 0.5 * i for i in range(9)]


def consecutive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every speed-bearing position paired with the aircraft's previous one, over all history."""
    return _pairs(positions(spark, data_dir)).select(*PAIR_COLUMNS)


def acceleration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive pairs within the comparable gap whose implied acceleration exceeds the
    threshold."""
    return _outliers(_pairs(positions(spark, data_dir))).select(*PAIR_COLUMNS)


def anomaly_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded speed change, implied acceleration and threshold for every pair with a positive
    gap."""
    return _evidence(_pairs(positions(spark, data_dir))).select(
        *PAIR_COLUMNS, "delta_v", "implied_accel", "threshold")


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explanation sentence and alert line of every stored anomaly."""
    return _alerts(anomaly_log(spark, data_dir))


def backfill_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence of every implausible speed change over all stored history."""
    return detect_anomalies(positions(spark, data_dir))


def run_backfill(spark: SparkSession, evidence: DataFrame, log_path: str, alerts_path: str,
                 detected_at=BACKFILL_DETECTED_AT) -> DataFrame:
    """Append evidence absent from the log (one ``detected_at`` for the run)
    and write an alert line per new row; stored evidence never changes."""
    new = _append(spark, evidence, log_path, detected_at)
    _alerts(new).write.mode("append").parquet(alerts_path)
    return new


def detect_anomalies_backfill(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Backfill detection over all history; new evidence is appended to the log
    at ``log_path`` (default: a copy of the landed log) and alerted. Returns all
    evidence rows, stored before or not."""
    evidence = backfill_evidence(spark, data_dir).checkpoint(eager=True)
    run_backfill(spark, evidence, open_log(spark, data_dir, log_path), work_path(spark, "alerts"))
    return evidence


def cycle_evidence(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """One detection cycle at ``as_of`` with ``is_new`` against the log."""
    window = positions_between(spark, data_dir, as_of - dt.timedelta(seconds=LOOKBACK_S), as_of)
    evidence = detect_anomalies(window, ACCEL_THRESHOLD, MAX_GAP_S, as_of=as_of, lookback=LOOKBACK_S)
    lo = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(LOOKBACK_S)} SECONDS")
    known = (anomaly_log(spark, data_dir)
             .filter((F.col("last_contact") >= lo) & (F.col("last_contact") <= F.lit(as_of)))
             .select(*KEY).distinct().withColumn("_known", F.lit(True)))
    return (evidence.join(known, KEY, "left")
            .select(*EVIDENCE_COLUMNS, F.col("_known").isNull().alias("is_new")))


def detect_anomalies_cycle(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Run one cycle: append the new rows to the log at ``log_path`` (default: a
    copy of the landed log) stamped ``detected_at = as_of`` and alert them;
    return the cycle's rows with ``is_new``."""
    rows = cycle_evidence(spark, data_dir).checkpoint(eager=True)
    new = rows.filter("is_new").select(*EVIDENCE_COLUMNS)
    run_backfill(spark, new, open_log(spark, data_dir, log_path), work_path(spark, "alerts"), detected_at=AS_OF)
    return rows


def append_anomalies(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Append recomputed evidence not yet in the anomaly log at ``log_path`` (default: a copy
    of the landed log) and return it."""
    evidence = backfill_evidence(spark, data_dir).checkpoint(eager=True)
    return _append(spark, evidence, open_log(spark, data_dir, log_path), BACKFILL_DETECTED_AT).select(*ANOMALY_COLUMNS)


def detection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of a backfill run, split into new and already logged."""
    known = anomaly_log(spark, data_dir).select(*KEY).distinct().withColumn("_known", F.lit(True))
    return (backfill_evidence(spark, data_dir).join(known, KEY, "left")
            .agg(F.count("*").alias("candidates"),
                 F.count_if(F.col("_known").isNull()).alias("new"),
                 F.count_if(F.col("_known").isNotNull()).alias("known")))


def missed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with a recomputation: keys only recomputed, only
    stored, or present in both with different evidence."""
    values = ["prev_velocity", "new_velocity", "delta_v", "time_gap_seconds", "implied_accel"]
    r = backfill_evidence(spark, data_dir).select(*KEY, *[F.col(c).alias("r_" + c) for c in values],
                                                  F.lit(True).alias("_r"))
    s = anomaly_log(spark, data_dir).select(*KEY, *[F.col(c).alias("s_" + c) for c in values],
                                            F.lit(True).alias("_s"))
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col("r_" + c).eqNullSafe(F.col("s_" + c))
    status = (F.when(F.col("_s").isNull(), F.lit("recomputed_only"))
              .when(F.col("_r").isNull(), F.lit("stored_only"))
              .when(differs, F.lit("differs")))
    return (r.join(s, KEY, "full_outer").select(*KEY, status.alias("status"))
            .filter(F.col("status").isNotNull()))


def comparable_accelerations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded implied acceleration of every pair with 0 < gap <= max gap."""
    pairs = _pairs(positions(spark, data_dir))
    gap = F.col("time_gap_seconds")
    return pairs.filter((gap > 0) & (gap <= MAX_GAP_S)).select(
        "icao24", implied_acceleration().alias("accel"))


def threshold_sweep(spark: SparkSession, data_dir: str,
                    thresholds: list[float] | None = None) -> DataFrame:
    """Anomalies and aircraft each candidate threshold would flag. Counts are
    summed per aircraft first (its greatest acceleration decides whether it
    counts), so no distinct aggregate is needed."""
    ts = thresholds or SWEEP_THRESHOLDS
    acc = comparable_accelerations(spark, data_dir)
    per_aircraft = acc.groupBy("icao24").agg(
        F.max("accel").alias("max_accel"),
        *[F.count_if(F.col("accel") > t).alias(f"n{i}") for i, t in enumerate(ts)])
    totals = per_aircraft.agg(
        *[F.sum(f"n{i}").alias(f"a{i}") for i in range(len(ts))],
        *[F.count_if(F.col("max_accel") > t).alias(f"p{i}") for i, t in enumerate(ts)])
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                              F.coalesce(F.col(f"a{i}"), F.lit(0)).cast("long").alias("anomalies"),
                              F.col(f"p{i}").cast("long").alias("aircraft"))
                     for i, t in enumerate(ts)])
    return totals.select(F.inline(rows))


def pair_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per whole-second gap (61 for over a minute), to tune the comparable-gap limit."""
    gap = F.col("time_gap_seconds")
    bucket = F.when(gap <= 60, gap.cast("int")).otherwise(F.lit(61))
    return (_pairs(positions(spark, data_dir)).groupBy(bucket.alias("bucket"))
            .agg(F.count("*").alias("pairs"))
            .withColumn("within_limit", F.col("bucket") <= F.lit(int(MAX_GAP_S))))


def implied_accel_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of implied acceleration over comparable pairs, to calibrate the
    threshold."""
    qs = [0.5, 0.9, 0.99, 0.999]
    acc = comparable_accelerations(spark, data_dir)
    agg = acc.agg(F.percentile_approx("accel", qs, 100000).alias("v"), F.count("*").alias("pairs"))
    rows = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return agg.select(F.inline(rows), "pairs").select("q", "value", "pairs")


def anomaly_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly log activity per UTC hour of detection."""
    return (anomaly_log(spark, data_dir).groupBy(utc_hour("detected_at").alias("hour"))
            .agg(F.count("*").alias("events"), F.count_distinct("icao24").alias("aircraft"),
                 F.max("implied_accel").alias("max_accel"),
                 F.avg("implied_accel").alias("mean_accel")))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft flagged at least twice, with their first and last detection and strongest event."""
    return (anomaly_log(spark, data_dir).groupBy("icao24")
            .agg(F.count("*").alias("events"), F.min("detected_at").alias("first_detected"),
                 F.max("detected_at").alias("last_detected"),
                 F.max("implied_accel").alias("max_accel"),
                 F.count_distinct("callsign").alias("callsigns"))
            .filter(F.col("events") >= 2))
