"""Continuous anomaly detection with per-aircraft state.

Spark cannot ``lag`` over a stream, so each aircraft keeps a buffer of its
recent observations (first write wins) in the state store. Every trigger
merges the new rows, re-pairs consecutive speed-bearing observations and
emits each flagged newer observation once. Rows older than the watermark
minus the gap limit can no longer pair with anything new and are evicted;
an event-time timeout drops the state of aircraft that fell silent. The
watermark runs on ``least(last_contact, polled_at)``, so a future-dated row
cannot push it ahead for everyone. Rounding and the threshold record are
applied outside the state function, so stream and batch share them.

State is kept per aircraft and time slice and bounded by the watermark (about
two minutes of observations, one per second at most). A transponder address
shared by many transmitters therefore spreads over as many groups as one
trigger holds time slices of it.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from flightlens.config import ACCEL_THRESHOLD, COVERAGE_BOX, LOOKBACK_S, MAX_GAP_S
from flightlens.operators.kinematics import anomaly_evidence
from flightlens.operators.validity import in_box, is_airborne_valid
from flightlens.functions.text import strip_blank_to_null
from flightlens.functions.time import epoch_to_timestamp
from flightlens.schemas import EVIDENCE_COLUMNS
from flightlens.sinks.tables import append_anomalies

STATE_SCHEMA = ("lc array<long>, seq array<long>, vel array<double>, cs array<string>, "
                "emitted array<long>")
# Length of the time slices that state is kept for, in seconds.
SLICE_S = 600

PAIR_SCHEMA = ("icao24 string, callsign string, prev_velocity double, new_velocity double, "
               "prev_contact timestamp, last_contact timestamp, time_gap_seconds double")
_PAIR_COLUMNS = ["icao24", "callsign", "prev_velocity", "new_velocity", "prev_contact",
                 "last_contact", "time_gap_seconds"]


def pair_detector(threshold: float = ACCEL_THRESHOLD, max_gap: float = MAX_GAP_S,
                  horizon: float = LOOKBACK_S + MAX_GAP_S, slice_s: int = SLICE_S):
    """The state function of one aircraft's time slice, built as a closure so it ships by value.

    Rows from before the slice only serve as earlier observations; the slice they belong to flags them."""
    max_gap_us = int(max_gap * 1_000_000)

    def step(key, pdfs, state):
        icao24, begins = key[0], key[1] * slice_s * 1_000_000
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame(columns=_PAIR_COLUMNS)
            return
        buf: dict = {}
        emitted: set = set()
        if state.exists:
            lc, seq, vel, cs, em = state.get
            buf = {int(t): (s, v, c) for t, s, v, c in zip(lc, seq, vel, cs)}
            emitted = set(int(e) for e in em)
        arrived: dict = {}
        for pdf in pdfs:  # chunks of one trigger come in any order
            for t, s, v, c in pdf[["lc", "seq", "velocity", "callsign"]].itertuples(index=False, name=None):
                if t not in arrived or s < arrived[t][0]:
                    arrived[t] = (int(s), None if pd.isna(v) else float(v), None if pd.isna(c) else c)
        for t, row in arrived.items():
            buf.setdefault(int(t), row)
        speed = sorted((t, r) for t, r in buf.items() if r[1] is not None)
        out = []
        for (t0, r0), (t1, r1) in zip(speed, speed[1:]):
            gap_us = t1 - t0
            if t1 < begins or t1 in emitted or gap_us <= 0 or gap_us > max_gap_us:
                continue
            gap = gap_us / 1_000_000
            if abs(r1[1] - r0[1]) / gap > threshold:
                emitted.add(t1)
                out.append((icao24, r1[2], r0[1], r1[1], pd.Timestamp(t0, unit="us", tz="UTC"),
                            pd.Timestamp(t1, unit="us", tz="UTC"), gap))
        wm_us = state.getCurrentWatermarkMs() * 1000
        keep_from = wm_us - max_gap_us
        kept = sorted(t for t in buf if t >= keep_from)
        if kept:
            state.update((kept, [buf[t][0] for t in kept], [buf[t][1] for t in kept],
                          [buf[t][2] for t in kept], [e for e in sorted(emitted) if e >= keep_from]))
            state.setTimeoutTimestamp(max(wm_us // 1000, kept[-1] // 1000) + int(horizon * 1000))
        else:
            state.remove()
        yield pd.DataFrame(out, columns=_PAIR_COLUMNS)

    return step


def streaming_pairs(vectors: DataFrame, threshold: float = ACCEL_THRESHOLD,
                    max_gap: float = MAX_GAP_S, lookback: float = LOOKBACK_S, slice_s: int = SLICE_S) -> DataFrame:
    """Flagged observation pairs from a stream of state vectors.

    State is kept per aircraft and time slice. A row within ``max_gap`` of a slice's end is dealt to the next
    slice too, so no pair is lost, and an address that many transmitters share spreads over many groups
    however much of its history arrives at once."""
    slice_of = lambda us: F.floor(us / F.lit(slice_s * 1_000_000)).cast("long")
    rows = (vectors.filter(is_airborne_valid() & in_box(COVERAGE_BOX))
            .select("icao24", "seq", "polled_at",
                    epoch_to_timestamp("last_contact").alias("last_contact"),
                    F.col("velocity").cast("double").alias("velocity"),
                    strip_blank_to_null("callsign").alias("callsign"))
            .filter(F.col("last_contact").isNotNull())
            .withColumn("event_time", F.least("last_contact", "polled_at"))
            .withColumn("lc", F.unix_micros("last_contact"))
            .withColumn("slice", F.explode(F.array_distinct(F.array(
                slice_of(F.col("lc")), slice_of(F.col("lc") + F.lit(int(max_gap * 1_000_000))))))))
    return (rows.withWatermark("event_time", f"{int(lookback)} seconds")
            .groupBy("icao24", "slice")
            .applyInPandasWithState(pair_detector(threshold, max_gap, lookback + max_gap, slice_s),
                                    PAIR_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def start_detection_stream(spark: SparkSession, vectors: DataFrame, log_path: str,
                           checkpoint: str, threshold: float = ACCEL_THRESHOLD,
                           available_now: bool = True) -> StreamingQuery:
    """Run detection continuously, appending new evidence to the anomaly log
    with the trigger's processing time as ``detected_at``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        evidence = anomaly_evidence(batch, threshold).select(*EVIDENCE_COLUMNS).checkpoint(eager=True)
        append_anomalies(spark, evidence, log_path, dt.datetime.now(dt.timezone.utc))

    writer = (streaming_pairs(vectors, threshold).writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()
