"""Reports over three made-up tracks whose results are worked out by hand."""

import datetime as dt
import tempfile

import pytest

from flightlens.plans import detection, feed, ingest
from flightlens.plans.common import AS_OF

VECTORS = ("seq long, polled_at timestamp, icao24 string, callsign string, last_contact long, "
           "longitude double, latitude double, on_ground boolean, velocity double, heading double")
LOG = ("icao24 string, callsign string, prev_velocity double, new_velocity double, delta_v double, "
       "time_gap_seconds double, implied_accel double, threshold double, prev_contact timestamp, "
       "last_contact timestamp, detected_at timestamp")
INSIDE, OUTSIDE = -74.5, -73.0


def _t(second):
    return AS_OF + dt.timedelta(seconds=second)


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="flightlens-worked-")
    tracks = [("aaa", -60, INSIDE, 100.0), ("aaa", -50, INSIDE, 150.0), ("aaa", -40, OUTSIDE, 150.0),
              ("aaa", -20, INSIDE, 190.0), ("aaa", -10, INSIDE, 221.0),
              ("bbb", -100, INSIDE, 100.0), ("bbb", -70, INSIDE, 300.0), ("bbb", -70, INSIDE, 310.0), ("bbb", -29, INSIDE, None),
              ("ccc", -25, OUTSIDE, 100.0), ("ccc", -15, OUTSIDE, 140.0)]
    rows = [(n, _t(s + 1), who, None, int(_t(s).timestamp()), lon, 40.5, False, speed, 0.0)
            for n, (who, s, lon, speed) in enumerate(tracks)]
    log = [("aaa", None, 100.0, 150.0, 50.0, 10.0, 5.0, 2.0, _t(-60), _t(-50), _t(-45)),
           ("ccc", None, 100.0, 141.0, 41.0, 10.0, 4.1, 2.0, _t(-25), _t(-15), _t(-5)),
           ("zzz", None, 100.0, 150.0, 50.0, 10.0, 5.0, 2.0, _t(-310), _t(-300), _t(-10))]
    sectors = [(1, "BOX", "Made-up box", "POLYGON((-75 40, -74 40, -74 41, -75 41, -75 40))")]
    # The first row has landed twice.
    spark.createDataFrame(rows + rows[:1], VECTORS).write.parquet(f"{path}/state_vectors.parquet")
    spark.createDataFrame(log, LOG).write.parquet(f"{path}/anomaly_events.parquet")
    spark.createDataFrame(sectors, "sector_id long, code string, name string, wkt string").write.parquet(f"{path}/sectors.parquet")
    return path


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_fleet_summary(spark, folder):
    """All three are active; zzz has an anomaly but no position."""
    assert _rows(feed.fleet_summary(spark, folder)) == {(3, 2)}


def test_detection_stats(spark, folder):
    """aaa at -50 and -10, ccc at -15; only the middle one is not logged."""
    assert _rows(detection.detection_stats(spark, folder)) == {(3, 1, 2)}


def test_missed_anomalies(spark, folder):
    found = {(r.icao24, int((r.last_contact.astimezone(dt.timezone.utc) - AS_OF).total_seconds()), r.status)
             for r in detection.missed_anomalies(spark, folder).collect()}
    assert found == {("aaa", -10, "recomputed_only"), ("ccc", -15, "differs"), ("zzz", -300, "stored_only")}


def test_threshold_sweep(spark, folder):
    """Comparable pairs accelerate by 5, 0, 2 and 3.1 (aaa) and by 4 (ccc); bbb's pairs lie too far apart."""
    assert _rows(detection.threshold_sweep(spark, folder)) == {
        (1.0, 4, 2), (1.5, 4, 2), (2.0, 3, 2), (2.5, 3, 2), (3.0, 3, 2), (3.5, 2, 2), (4.0, 1, 1), (4.5, 1, 1), (5.0, 0, 0)}


def test_repoll_report(spark, folder):
    assert _rows(ingest.repoll_report(spark, folder)) == {("aaa", 5, 5, 0, 0), ("bbb", 4, 3, 1, 1), ("ccc", 2, 2, 0, 0)}
