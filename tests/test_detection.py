"""Speed-change detection on hand-made tracks."""

import datetime as dt

from pyspark.sql import functions as F

from flightlens.functions.time import utc
from flightlens.operators.kinematics import (anomaly_alerts, anomaly_evidence, consecutive_pairs,
                                             detect_anomalies)
from flightlens.operators.sequence import with_previous, with_recent_previous
from flightlens.plans.tracks import segments

T0 = utc(2026, 1, 15, 3, 30, 0)
T = utc(2026, 1, 15, 3)
SCHEMA = ("seq long, icao24 string, callsign string, velocity double, heading double, "
          "last_contact timestamp, longitude double, latitude double")


def _track(spark, points, icao24="c0ffee"):
    """A single aircraft's track, made up for the test."""
    rows = [(i, icao24, "TEST7", v, 90.0, T0 + dt.timedelta(seconds=s), -74.0, 40.0)
            for i, (s, v) in enumerate(points)]
    return spark.createDataFrame(rows, SCHEMA)


def _detect(spark, points):
    return detect_anomalies(_track(spark, points)).orderBy("last_contact").collect()




def test_evidence_of_a_single_pair(spark):
    (row,) = _detect(spark, [(0, 120.0), (10, 152.4)])
    assert (row.delta_v, row.implied_accel, row.time_gap_seconds, row.threshold) == (32.4, 3.24, 10.0, 2.0)
    assert row.prev_velocity == 120.0 and row.callsign == "TEST7"


def test_bounds_of_gap_and_threshold(spark):
    assert _detect(spark, [(0, 100.0), (10, 120.0)]) == []
    assert _detect(spark, [(0, 100.0), (10, 120.04)])[0].implied_accel == 2.0
    assert _detect(spark, [(0, 100.0), (25, 200.0)])[0].implied_accel == 4.0
    assert _detect(spark, [(0, 100.0), (26, 200.0)]) == []


def test_null_speed_is_bridged(spark):
    (row,) = _detect(spark, [(0, 100.0), (10, None), (20, 150.0)])
    assert (row.time_gap_seconds, row.implied_accel) == (20.0, 2.5)


def test_rounding_is_half_even_on_the_binary_value(spark):
    assert _detect(spark, [(0, 100.0), (8, 117.0)])[0].implied_accel == 2.12


def test_direction_is_ignored_and_both_pairs_found(spark):
    rows = _detect(spark, [(0, 100.0), (10, 170.0), (20, 100.0)])
    assert [r.delta_v for r in rows] == [70.0, 70.0]


def test_evidence_skips_bad_gaps_but_not_small_accelerations(spark):
    pairs = spark.createDataFrame(
        [("a", "X", 120.0, 152.4, T0, T0, g) for g in (0.0, -5.0, None)]
        + [("b", "X", 100.0, 110.0, T0, T0, 10.0)],
        "icao24 string, callsign string, prev_velocity double, new_velocity double, "
        "prev_contact timestamp, last_contact timestamp, time_gap_seconds double")
    (row,) = anomaly_evidence(pairs).collect()
    assert row.icao24 == "b" and row.implied_accel == 1.0


def test_alert_sentence_rounds_the_stored_value(spark):
    ev = detect_anomalies(_track(spark, [(0, 120.0), (10, 152.4)]))
    (row,) = anomaly_alerts(ev).collect()
    assert row.summary == "Implied acceleration 3.2 m/s² over 10s exceeds the 2.0 m/s² threshold"
    assert row.alert == "[ANOMALY] TEST7 (c0ffee): " + row.summary
    from pyspark.sql import functions as F
    ev2 = detect_anomalies(_track(spark, [(0, 152.4), (10, 120.0)])).withColumn("callsign", F.lit(""))
    assert anomaly_alerts(ev2).first().alert.startswith("[ANOMALY] UNKNOWN (c0ffee)")


def test_cycle_sees_only_the_lookback(spark):
    track = _track(spark, [(0, 100.0), (80, 100.0), (90, 200.0)])
    as_of = T0 + dt.timedelta(seconds=90)
    assert len(detect_anomalies(track, as_of=as_of, lookback=85).collect()) == 1
    assert detect_anomalies(track, as_of=T0 + dt.timedelta(seconds=85), lookback=85).collect() == []


def test_sliced_previous_row_equals_a_plain_lag(spark):
    """Splitting the per-aircraft window into time slices changes nothing,
    whatever the slice length (including slices with no rows)."""
    import random
    rnd = random.Random(7)
    pts = sorted(rnd.sample(range(0, 20000), 400))
    track = _track(spark, [(s, float(rnd.randint(100, 300))) for s in pts])
    expected = [(r.prev_contact, r.last_contact) for r in
                consecutive_pairs(track, slice_seconds=10 ** 9).orderBy("last_contact").collect()]
    for slice_s in (7, 60, 3600):
        got = [(r.prev_contact, r.last_contact) for r in
               consecutive_pairs(track, slice_seconds=slice_s).orderBy("last_contact").collect()]
        assert got == expected, slice_s
    nxt = with_previous(track, "icao24", "last_contact", [], slice_seconds=7, with_next=True)
    rows = nxt.orderBy("last_contact").collect()
    assert all(a.next_last_contact == b.last_contact for a, b in zip(rows, rows[1:]))
    assert rows[-1].next_last_contact is None


def test_recent_predecessors_across_slice_ends(spark):
    """Reports at, just before and just after a full hour, and gaps of exactly the reach and more."""
    seconds = [3550, 3575, 3600, 3625.5, 3626, 7199.9, 7200, 90000]
    track = spark.createDataFrame([("a", T + dt.timedelta(seconds=s)) for s in seconds], "icao24 string, at timestamp")
    found = with_recent_previous(track, "icao24", "at", [], 25).orderBy("at").collect()
    gaps = [r.prev_at and round((r["at"] - r.prev_at).total_seconds(), 1) for r in found]
    assert gaps == [None, 25, 25, None, 0.5, None, 0.1, None]


def test_segments_join_across_hours(spark):
    seconds = [3580, 3600, 3620, 3700, 7190, 7210]
    track = spark.createDataFrame([("a", T + dt.timedelta(seconds=s), float(s)) for s in seconds],
                                  "icao24 string, last_contact timestamp, velocity double")
    seconds_in = lambda c: F.unix_seconds(c) - int(T.timestamp())
    found = segments(track, 25).orderBy("segment_no").select(
        seconds_in("started"), seconds_in("ended"), "positions", "max_speed").collect()
    assert [tuple(r) for r in found] == [(3580, 3620, 3, 3620), (3700, 3700, 1, 3700), (7190, 7210, 2, 7210)]
