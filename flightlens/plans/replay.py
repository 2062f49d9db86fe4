"""Replays of the live system over a day of refresh ticks.

A row is expanded only to the ticks at which it is visible (a position to
the ticks before its successor and within the active window, an anomaly to
the ticks within its time-to-live, a vector version to the ticks of the
detection lookback), so the work is proportional to the rows, never to
rows times ticks.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.config import (ACCEL_THRESHOLD, ACTIVE_WINDOW_S, ALERT_MEMORY, ANOMALY_TTL_S,
                               DETECTION_INTERVAL_S, LOOKBACK_S, MAX_GAP_S, REFRESH_S)
from flightlens.functions.text import strip_blank_to_null
from flightlens.functions.time import epoch_to_timestamp
from flightlens.operators.kinematics import acceleration_outliers, anomaly_evidence, detect_anomalies
from flightlens.operators.sequence import with_previous
from flightlens.operators.spatial import classify_sector
from flightlens.operators.validity import in_box, is_airborne_valid
from flightlens.plans.common import (REPLAY_END, REPLAY_START, anomaly_log, positions, positions_between,
                                      sector_grid, vectors)
from flightlens.schemas import EVIDENCE_COLUMNS, KEY

_US = 1_000_000


def _us(ts: dt.datetime) -> int:
    return int(round(ts.timestamp() * _US))


def _tick_range(lo_us: Column, hi_us: Column, start: dt.datetime, end: dt.datetime,
                step_s: int) -> Column:
    """Tick numbers k with ``lo <= start + k*step <= hi`` inside [start, end]."""
    step = step_s * _US
    n = (_us(end) - _us(start)) // step
    k_lo = F.greatest(F.ceil((lo_us - F.lit(_us(start))) / F.lit(step)).cast("long"), F.lit(0).cast("long"))
    k_hi = F.least(F.floor((hi_us - F.lit(_us(start))) / F.lit(step)).cast("long"), F.lit(n).cast("long"))
    return F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi))


def _tick_ts(k: Column, start: dt.datetime, step_s: int) -> Column:
    return F.timestamp_micros(F.lit(_us(start)) + k * F.lit(step_s * _US))


def feed_at_ticks(pos: DataFrame, anomalies: DataFrame, secs,
                  start: dt.datetime = REPLAY_START, end: dt.datetime = REPLAY_END,
                  step_s: int = REFRESH_S, active_window: float = ACTIVE_WINDOW_S,
                  ttl: float = ANOMALY_TTL_S) -> DataFrame:
    """The fleet view at every tick: one row per (tick, icao24) shown."""
    # The sequencing reads its input twice (window and slice bridge); the
    # located rows are checkpointed so containment is tested once per position.
    located = classify_sector(pos.select("icao24", "last_contact", "longitude", "latitude"),
                              secs).checkpoint(eager=True)
    nxt = with_previous(located, "icao24", "last_contact", [], with_next=True)
    lc = F.unix_micros("last_contact")
    # Newest position at tick t: last_contact <= t < next last_contact, and t within the window.
    hi = F.least(lc + F.lit(int(active_window * _US)),
                 F.coalesce(F.unix_micros("next_last_contact") - 1, F.lit(2 ** 62)))
    shown = nxt.select("icao24", "last_contact", "longitude", "latitude", "sector_code",
                       F.explode(_tick_range(lc, hi, start, end, step_s)).alias("k"))
    det = F.unix_micros("detected_at")
    flagged = (anomalies.select("icao24", "detected_at", "last_contact", "implied_accel",
                                F.explode(_tick_range(det, det + F.lit(int(ttl * _US)), start, end,
                                                      step_s)).alias("k"))
               .groupBy("k", "icao24")
               .agg(F.max(F.struct("detected_at", "last_contact", "implied_accel")).alias("_a")))
    return (shown.join(flagged, ["k", "icao24"], "left")
            .select(_tick_ts(F.col("k"), start, step_s).alias("tick"), "icao24", "last_contact",
                    "longitude", "latitude", "sector_code",
                    F.col("_a").isNotNull().alias("is_anomaly"),
                    F.col("_a.implied_accel").alias("implied_accel"),
                    F.col("_a.detected_at").alias("detected_at")))


def feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet view at every 10 s refresh tick of the live day. Only rows
    that can be shown at a tick of the day are read: positions from the
    active window before the first tick, anomalies from the TTL before it."""
    pos = positions_between(spark, data_dir,
                            REPLAY_START - dt.timedelta(seconds=ACTIVE_WINDOW_S), REPLAY_END)
    lo = F.lit(REPLAY_START - dt.timedelta(seconds=ANOMALY_TTL_S))
    marks = anomaly_log(spark, data_dir).filter(F.col("detected_at").between(lo, F.lit(REPLAY_END)))
    return feed_at_ticks(pos, marks, sector_grid(spark, data_dir))


def tick_table(spark: SparkSession, start: dt.datetime = REPLAY_START,
               end: dt.datetime = REPLAY_END, step_s: int = REFRESH_S) -> DataFrame:
    """One row per refresh tick (a generated dimension of day / step rows)."""
    n = (_us(end) - _us(start)) // (step_s * _US)
    return spark.range(0, n + 1).select(F.col("id").alias("k"))


def fleet_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and flagged counts at every refresh tick of the live day, empty ticks included."""
    shown = feed_history(spark, data_dir)
    counts = shown.groupBy("tick").agg(F.count("*").alias("active"),
                                       F.count_if("is_anomaly").alias("flagged"))
    ticks = tick_table(spark).select(_tick_ts(F.col("k"), REPLAY_START, REFRESH_S).alias("tick"))
    return (ticks.join(counts, "tick", "left")
            .select("tick", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                    F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged")))


def alert_walker(memory: int = ALERT_MEMORY):
    """The sequential alert walk over per-tick candidates, as a closure so
    that it is shipped to executors by value."""
    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("tick")
        seen: set = set()
        out = []
        for tick, icao24, detected_at in zip(pdf["tick"], pdf["icao24"], pdf["detected_at"]):
            key = (icao24, detected_at)
            if key in seen:
                continue
            out.append((tick, icao24, detected_at))
            if len(seen) > memory:
                seen = set()
            seen.add(key)
        return pd.DataFrame(out, columns=["tick", "icao24", "detected_at"])
    return walk


def alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert pop-ups over the day. Per tick only the newest flagged aircraft
    is a candidate (ties to the greatest icao24), so the sequential walk over
    the remembered set sees at most one row per tick: its input is bounded
    by the number of ticks in the replay, whatever the data volume."""
    shown = feed_history(spark, data_dir).filter("is_anomaly")
    cand = (shown.groupBy("tick").agg(F.max(F.struct("detected_at", "icao24")).alias("_c"))
            .select(F.lit(0).alias("_replay"), "tick", F.col("_c.icao24").alias("icao24"),
                    F.col("_c.detected_at").alias("detected_at")))
    walk = alert_walker()
    return (cand.groupBy("_replay")
            .applyInPandas(lambda pdf: walk(pdf.drop(columns=["_replay"])),
                           "tick timestamp, icao24 string, detected_at timestamp"))


def vector_versions(v: DataFrame, *more: str) -> DataFrame:
    """For every key, the rows that become its first write as polls arrive, with the columns ``more``.

    At tick t the stored row of a key is the smallest ``seq`` among its rows
    polled by t. Only a row with a smaller ``seq`` than every earlier-polled
    row takes over, from its ``polled_at`` until the next such row.
    """
    valid = (v.filter(is_airborne_valid() & in_box())
             .select("icao24", epoch_to_timestamp("last_contact").alias("last_contact"),
                     "polled_at", "seq", strip_blank_to_null("callsign").alias("callsign"),
                     F.col("velocity").cast("double").alias("velocity"), *more)
             .filter(F.col("last_contact").isNotNull()))
    # Only the smallest seq of each poll can take over, so reduce per poll first
    # (partial aggregation shrinks a hot key's repeats on the map side).
    per_poll = (valid.groupBy("icao24", "last_contact", "polled_at")
                .agg(F.min(F.struct("seq", "callsign", "velocity", *more)).alias("_r"))
                .select("icao24", "last_contact", "polled_at", "_r.*"))
    key = ["icao24", "last_contact"]
    w = Window.partitionBy(*key).orderBy("polled_at", "seq")
    earlier_min = F.min("seq").over(w.rowsBetween(Window.unboundedPreceding, -1))
    versions = per_poll.withColumn("_m", earlier_min).filter(
        F.col("_m").isNull() | (F.col("seq") < F.col("_m"))).drop("_m")
    return versions.withColumn("valid_to", F.lead("polled_at").over(w))


def live_detection_log(v: DataFrame, start: dt.datetime = REPLAY_START,
                       end: dt.datetime = REPLAY_END, step_s: int = DETECTION_INTERVAL_S,
                       lookback: float = LOOKBACK_S, threshold: float = ACCEL_THRESHOLD,
                       max_gap: float = MAX_GAP_S) -> DataFrame:
    """The anomaly log the live detector would have written, tick by tick."""
    ver = vector_versions(v).filter(F.col("velocity").isNotNull())
    lc = F.unix_micros("last_contact")
    lo = F.greatest(lc, F.unix_micros("polled_at"))
    hi = F.least(lc + F.lit(int(lookback * _US)),
                 F.coalesce(F.unix_micros("valid_to") - 1, F.lit(2 ** 62)))
    seen = ver.select("icao24", "callsign", "velocity", "last_contact",
                      F.explode(_tick_range(lo, hi, start, end, step_s)).alias("k"))
    w = Window.partitionBy("icao24", "k").orderBy("last_contact")
    pairs = (seen.withColumn("prev_velocity", F.lag("velocity").over(w))
             .withColumn("prev_contact", F.lag("last_contact").over(w))
             .filter(F.col("prev_contact").isNotNull())
             .select("k", "icao24", "callsign", "prev_velocity",
                     F.col("velocity").alias("new_velocity"), "prev_contact", "last_contact",
                     ((F.unix_micros("last_contact") - F.unix_micros("prev_contact")) / F.lit(1e6))
                     .alias("time_gap_seconds")))
    flagged = anomaly_evidence(acceleration_outliers(pairs, threshold, max_gap), threshold)
    first = (flagged.groupBy("icao24", "last_contact")
             .agg(F.min_by(F.struct(*[c for c in EVIDENCE_COLUMNS if c not in ("icao24", "last_contact")],
                                    "k"), F.col("k")).alias("_e")))
    return first.select("icao24", "last_contact", "_e.*").select(
        *EVIDENCE_COLUMNS, _tick_ts(F.col("k"), start, step_s).alias("detected_at"))


def _seen_during_replay(spark: SparkSession, data_dir: str, window: float) -> DataFrame:
    """The vectors that can be seen at a tick of the live day (pushed to the scan): contact
    within ``window`` seconds before the first tick or later, and polled by the last tick."""
    start_s, end_s = int(REPLAY_START.timestamp() - window), int(REPLAY_END.timestamp())
    return vectors(spark, data_dir).filter(
        F.col("last_contact").between(start_s, end_s) & (F.col("polled_at") <= F.lit(REPLAY_END)))


def live_detection_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly log the live detector would have written over the live day."""
    return live_detection_log(_seen_during_replay(spark, data_dir, LOOKBACK_S))


def live_map_at_ticks(v: DataFrame, start: dt.datetime = REPLAY_START, end: dt.datetime = REPLAY_END,
                      step_s: int = REFRESH_S, active_window: float = ACTIVE_WINDOW_S) -> DataFrame:
    """The aircraft on the live map at every tick ``k``, each with its newest position among the vectors
    that had arrived by then. A silent aircraft is gone once its window has passed."""
    ver = vector_versions(v, "longitude", "latitude")
    contact = F.unix_micros("last_contact")
    until = F.least(contact + F.lit(int(active_window * _US)), F.coalesce(F.unix_micros("valid_to") - 1, F.lit(2 ** 62)))
    ticks = _tick_range(F.greatest(contact, F.unix_micros("polled_at")), until, start, end, step_s)
    return (ver.select("icao24", F.struct("last_contact", "callsign", "longitude", "latitude").alias("newest"), F.explode(ticks).alias("k"))
            .groupBy("icao24", "k").agg(F.max("newest").alias("newest")))


def map_visits(shown: DataFrame, start: dt.datetime = REPLAY_START, end: dt.datetime = REPLAY_END,
               step_s: int = REFRESH_S) -> DataFrame:
    """Join the ticks of each aircraft on the map into unbroken visits. An aircraft has at most one row
    per tick, so its part of the window is bounded by the length of the replay."""
    run = F.col("k") - F.row_number().over(Window.partitionBy("icao24").orderBy("k"))
    visits = shown.withColumn("run", run).groupBy("icao24", "run").agg(
        F.min("k").alias("first"), F.max("k").alias("last"), F.count("*").alias("ticks"),
        F.min_by("newest", "k").alias("came"), F.max_by("newest", "k").alias("went"))
    final = (_us(end) - _us(start)) // (step_s * _US)
    return visits.select(
        "icao24", _tick_ts(F.col("first"), start, step_s).alias("appeared"),
        F.when(F.col("last") < final, _tick_ts(F.col("last") + 1, start, step_s)).alias("vanished"), "ticks",
        F.coalesce("went.callsign", F.lit("UNKNOWN")).alias("callsign"),
        F.col("came.longitude").alias("first_longitude"), F.col("came.latitude").alias("first_latitude"),
        F.col("went.longitude").alias("last_longitude"), F.col("went.latitude").alias("last_latitude"))


def live_map_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """When did each aircraft appear on the live map, and when did it vanish after falling silent?"""
    return map_visits(live_map_at_ticks(_seen_during_replay(spark, data_dir, ACTIVE_WINDOW_S)))


def flag_times(log: DataFrame, shown: DataFrame, start: dt.datetime = REPLAY_START, end: dt.datetime = REPLAY_END,
               step_s: int = REFRESH_S, ttl: float = ANOMALY_TTL_S) -> DataFrame:
    """When each event of the log was the flag of an aircraft on the map (``icao24``, ``k``).

    An event is a candidate at the ticks of its time-to-live; of an aircraft's candidates the one
    detected last is its flag, so each event holds until a newer one replaces it.
    """
    det = F.unix_micros("detected_at")
    held = (log.select("icao24", F.struct("detected_at", "last_contact").alias("event"),
                       F.explode(_tick_range(det, det + F.lit(int(ttl * _US)), start, end, step_s)).alias("k"))
            .groupBy("icao24", "k").agg(F.max("event").alias("event")))
    seen = (held.join(shown.select("icao24", "k"), ["icao24", "k"])
            .groupBy("icao24", F.col("event.last_contact").alias("last_contact"))
            .agg(F.min("k").alias("first"), F.max("k").alias("last"), F.count("*").alias("ticks")))
    first = _tick_ts(F.col("first"), start, step_s)
    return log.select(*KEY, "detected_at").join(seen, KEY, "left").select(
        *KEY, "detected_at", first.alias("first_shown"), _tick_ts(F.col("last"), start, step_s).alias("last_shown"),
        F.coalesce("ticks", F.lit(0)).cast("long").alias("ticks_shown"),
        ((F.unix_micros(first) - F.unix_micros("last_contact")) / F.lit(1e6)).alias("latency_seconds"))


def live_service_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """When did each anomaly of the live day reach the map, for how long, and which never did?"""
    log = live_detection_replay(spark, data_dir).checkpoint(eager=True)
    return flag_times(log, live_map_at_ticks(_seen_during_replay(spark, data_dir, ACTIVE_WINDOW_S)))


def evidence_differences(streamed: DataFrame, backfill: DataFrame) -> DataFrame:
    """Events that only one side found, or whose callsign, earlier observation or speeds differ."""
    compared = ["callsign", "prev_contact", "prev_velocity", "new_velocity"]
    side = lambda df, name: df.select(*KEY, F.struct(*compared, "implied_accel").alias(name))
    s, b = F.col("_streamed"), F.col("_backfill")
    equal = F.struct(*[s[c] for c in compared]).eqNullSafe(F.struct(*[b[c] for c in compared]))
    status = (F.when(b.isNull(), "streamed_only").when(s.isNull(), "backfill_only").when(~equal, "differs"))
    return (side(streamed, "_streamed").join(side(backfill, "_backfill"), KEY, "full_outer")
            .select(*KEY, status.alias("status"), s["prev_contact"].alias("streamed_prev_contact"),
                    b["prev_contact"].alias("backfill_prev_contact"), s["implied_accel"].alias("streamed_accel"),
                    b["implied_accel"].alias("backfill_accel")).filter(F.col("status").isNotNull()))


def stream_vs_backfill_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late and out-of-order vectors did to live detection, against detection over all history."""
    return evidence_differences(live_detection_replay(spark, data_dir), detect_anomalies(positions(spark, data_dir)))
