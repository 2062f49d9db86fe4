"""The fleet view, its GeoJSON and the replays, against direct recomputation."""

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightlens.functions.time import utc
from flightlens.operators.feed import flight_feed, flight_report, newest_anomaly
from flightlens.plans import common, replay
from flightlens.sinks.geojson import feature_collection, flights_geojson
from flightlens.sources.sectors import load_sectors
from tests.conftest import data_root

AS_OF = utc(2026, 3, 2, 18)
POS = ("seq long, icao24 string, callsign string, velocity double, heading double, "
       "last_contact timestamp, longitude double, latitude double")
LOG = ("icao24 string, callsign string, prev_velocity double, new_velocity double, delta_v double, "
       "time_gap_seconds double, implied_accel double, threshold double, prev_contact timestamp, "
       "last_contact timestamp, detected_at timestamp")


def _t(s):
    return AS_OF + dt.timedelta(seconds=s)


@pytest.fixture(scope="module")
def small(spark):
    # Positions, anomaly evidence and a sector made up for the tests.
    pos = spark.createDataFrame([
        (1, "aaa", "A1", 200.0, 90.0, _t(-40), -74.5, 40.3),
        (2, "aaa", "A1", 201.0, 91.0, _t(-9), -74.7, 40.5),
        (3, "bbb", None, None, None, _t(-30), -72.0, 39.0),
        (4, "ccc", "C", 100.0, 0.0, _t(-31), -72.0, 39.0),
        (5, "ddd", "D", 1.0, 1.0, _t(5), -72.0, 39.0)], POS)
    log = spark.createDataFrame([
        ("aaa", "A1", 120.0, 152.4, 32.4, 10.0, 3.24, 2.0, _t(-60), _t(-50), _t(-20)),
        ("aaa", "A1", 100.0, 130.0, 30.0, 10.0, 3.0, 2.0, _t(-40), _t(-30), _t(-20)),
        ("ccc", "C", 1.0, 50.0, 49.0, 10.0, 4.9, 2.0, _t(-40), _t(-31), _t(-10)),
        ("bbb", None, 1.0, 50.0, 49.0, 10.0, 4.9, 2.0, _t(-400), _t(-390), _t(-301))], LOG)
    sectors = load_sectors(spark.createDataFrame(
        [(1, "BOX", "Made-up box", "POLYGON((-75 40, -74 40, -74 41, -75 41, -75 40))")],
        "sector_id long, code string, name string, wkt string"))
    return pos, log, sectors


def test_feed_rows(small):
    pos, log, sectors = small
    rows = {r.icao24: r for r in flight_feed(pos, log, sectors, AS_OF).collect()}
    assert set(rows) == {"aaa", "bbb"}
    a = rows["aaa"]
    assert (a.sector, a.sector_code, a.is_anomaly, a.velocity) == ("Made-up box", "BOX", True, 201.0)
    # Ties on detected_at go to the later observation.
    assert a.anomaly.implied_accel == 3.0
    assert a.anomaly.summary == "Implied acceleration 3.0 m/s² over 10s exceeds the 2.0 m/s² threshold"
    b = rows["bbb"]
    assert (b.callsign, b.is_anomaly, b.anomaly, b.sector) == ("UNKNOWN", False, None, None)


def test_geojson_and_report(small):
    pos, log, sectors = small
    feed = flight_feed(pos, log, sectors, AS_OF)
    feats = {r.icao24: json.loads(r.feature) for r in flights_geojson(feed).collect()}
    a, b = feats["aaa"], feats["bbb"]
    assert a["geometry"] == {"type": "Point", "coordinates": [-74.7, 40.5]}
    assert a["properties"]["last_contact"] == "2026-03-02T17:59:51+00:00"
    assert a["properties"]["anomaly"]["detected_at"] == "2026-03-02T17:59:40+00:00"
    assert "anomaly" not in b["properties"] and b["properties"]["velocity"] is None
    assert b["properties"]["sector"] is None
    doc = json.loads(feature_collection(flights_geojson(feed), "icao24").first().document)
    assert [f["properties"]["icao24"] for f in doc["features"]] == ["aaa", "bbb"]
    rep = {r.icao24: r for r in flight_report(feed).collect()}
    assert (rep["aaa"].speed_text, rep["aaa"].heading_text, rep["aaa"].sector_text) == (
        "201.0 m/s", "91.0°", "Made-up box (BOX)")
    assert rep["aaa"].delta_text == "30.0 m/s in 10s" and rep["aaa"].accel_text == "3.0 m/s²"
    assert (rep["bbb"].speed_text, rep["bbb"].sector_text, rep["bbb"].summary) == ("N/A", "En route", None)


def test_newest_anomaly_suppresses_a_seen_event(spark, small):
    pos, log, sectors = small
    feed = flight_feed(pos, log, sectors, AS_OF)
    (top,) = newest_anomaly(feed).collect()
    assert top.icao24 == "aaa"
    seen = spark.createDataFrame([("aaa", _t(-20))], "icao24 string, detected_at timestamp")
    assert newest_anomaly(feed, seen).count() == 0


def test_feed_history_equals_the_feed_at_each_tick(spark):
    data_dir = f"{data_root()}/sf0.01"
    pos, log, secs = (common.positions(spark, data_dir), common.anomaly_log(spark, data_dir),
                      common.sectors(spark, data_dir).cache())
    hist = replay.feed_history(spark, data_dir)
    for tick in [utc(2026, 3, 2, h, m, s) for h, m, s in [(0, 0, 0), (9, 30, 10), (18, 0, 0), (23, 59, 50)]]:
        direct = flight_feed(pos, log, secs, tick).select(
            "icao24", "last_contact", "sector_code", "is_anomaly",
            F.col("anomaly.implied_accel").alias("implied_accel"),
            F.col("anomaly.detected_at").alias("detected_at"))
        at = hist.filter(F.col("tick") == F.lit(tick)).select(*direct.columns)
        assert direct.exceptAll(at).count() == 0 and at.exceptAll(direct).count() == 0, tick


def _brute_live_log(rows, ticks, lookback=85, max_gap=25, threshold=2.0):
    """Per tick: first write by seq among polled rows, window, pairs, log."""
    df = pd.DataFrame(rows, columns=["seq", "polled_at", "icao24", "lc", "velocity"])
    log = {}
    for t in ticks:
        vis = df[df.polled_at <= t].sort_values("seq").drop_duplicates(["icao24", "lc"])
        vis = vis[(vis.lc >= t - lookback) & (vis.lc <= t) & vis.velocity.notna()]
        for icao24, g in vis.sort_values("lc").groupby("icao24"):
            recs = list(zip(g.lc, g.velocity))
            for (l0, v0), (l1, v1) in zip(recs, recs[1:]):
                gap = l1 - l0
                if 0 < gap <= max_gap and abs(v1 - v0) / gap > threshold and (icao24, l1) not in log:
                    log[(icao24, l1)] = (t, v0)
    return log


def test_live_replay_equals_brute_force(spark):
    base = int(utc(2026, 3, 2, 0).timestamp())
    # A track with a late repoll carrying another speed, a late arrival beyond the
    # lookback and a row polled before an earlier-arriving seq (made up for the test).
    rows = [(1, base + 1, "a", base + 0, 100.0), (2, base + 11, "a", base + 10, 130.0),
            (3, base + 21, "a", base + 20, 131.0), (4, base + 31, "a", base + 30, 200.0),
            (5, base + 40, "a", base + 20, 300.0), (0, base + 45, "a", base + 20, 400.0),
            (6, base + 200, "a", base + 35, 100.0), (7, base + 51, "b", base + 50, 10.0),
            (8, base + 52, "b", base + 58, 100.0), (9, base + 62, "b", base + 60, None),
            (10, base + 71, "b", base + 70, 10.0)]
    vec = spark.createDataFrame(
        [(s, dt.datetime.fromtimestamp(p, dt.timezone.utc), a, lc, -74.0, 40.0, False, v, "CS", 0.0)
         for s, p, a, lc, v in rows],
        "seq long, polled_at timestamp, icao24 string, last_contact long, longitude double, "
        "latitude double, on_ground boolean, velocity double, callsign string, heading double")
    start, end = utc(2026, 3, 2, 0), utc(2026, 3, 2, 0, 5)
    got = {(r.icao24, int(r.last_contact.timestamp())): (int(r.detected_at.timestamp()), r.prev_velocity)
           for r in replay.live_detection_log(vec, start, end).collect()}
    ticks = list(range(base, base + 301, 10))
    assert got == _brute_live_log(rows, ticks)
    assert got


def test_alert_walk_forgets_after_the_memory_limit():
    walk = replay.alert_walker(memory=2)
    ticks = pd.to_datetime(list(range(8)), unit="s")
    pdf = pd.DataFrame({"tick": ticks, "icao24": ["a", "a", "b", "c", "d", "a", "a", "b"],
                        "detected_at": pd.to_datetime([1, 1, 2, 3, 4, 1, 1, 2], unit="s")})
    out = walk(pdf)
    # a, b, c fill the memory; d empties it; a and b are then alerted again once.
    assert list(out.icao24) == ["a", "b", "c", "d", "a", "b"]
