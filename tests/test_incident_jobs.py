"""Map layers and audits of anomalies, against rows worked out by hand. All flights are made up for the tests."""

import datetime as dt
import json

from flightlens.functions.time import utc
from flightlens.plans.replay import evidence_differences
from flightlens.plans.tracks import incidents
from flightlens.sinks.geojson import anomalies_geojson, tracks_geojson

NOON = utc(2026, 3, 2, 12)
EVENT = ("icao24 string, callsign string, prev_velocity double, new_velocity double, delta_v double, "
         "time_gap_seconds double, implied_accel double, threshold double, prev_contact timestamp, last_contact timestamp")


def at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def event(icao24, seconds, accel, before=100.0, after=150.0, callsign="X1"):
    return (icao24, callsign, before, after, abs(after - before), 10.0, accel, 2.0, at(seconds - 10), at(seconds))


def test_incidents_split_after_a_quiet_time(spark):
    events = spark.createDataFrame([event("aa", 0, 5.0), event("aa", 300, 5.0, 7.0, 9.0), event("aa", 601, 3.0),
                                    event("bb", 5_000, 4.0)], EVENT)
    found = {(r.icao24, r.started.timestamp()): r for r in incidents(events).collect()}
    assert len(found) == 3
    first = found["aa", at(-10).timestamp()]
    assert (first.events, first.speed_before, first.speed_after, first.peak_accel) == (2, 100.0, 9.0, 5.0)
    assert (first.peak_at.timestamp(), first.ended.timestamp()) == (at(0).timestamp(), at(300).timestamp())


def test_tracks_need_two_positions_for_a_line(spark):
    recent = spark.createDataFrame([("aa", at(10), 2.0, 3.0), ("aa", at(0), 1.0, 3.0), ("bb", at(0), 5.0, 6.0), ("cc", at(0), 0.0, 0.0)],
                                   "icao24 string, last_contact timestamp, longitude double, latitude double")
    latest = spark.createDataFrame([("aa", "A1"), ("bb", None)], "icao24 string, callsign string")
    found = {r.icao24: json.loads(r.feature) for r in tracks_geojson(latest, recent).collect()}
    assert found["aa"]["geometry"] == {"type": "LineString", "coordinates": [[1.0, 3.0], [2.0, 3.0]]}
    assert found["bb"] == {"type": "Feature", "geometry": None, "properties": {"icao24": "bb", "callsign": "UNKNOWN"}}
    assert len(found) == 2


def test_anomalies_without_a_stored_place_have_no_point(spark):
    events = spark.createDataFrame([(*event("aa", 0, 5.0), at(3)), (*event("aa", 60, 5.0, callsign=""), at(63))],
                                   EVENT + ", detected_at timestamp")
    places = spark.createDataFrame([("aa", at(0), 1.0, 3.0)] * 2 + [("bb", at(0), 9.0, 9.0)],
                                   "icao24 string, last_contact timestamp, longitude double, latitude double")
    found = sorted((json.loads(r.feature) for r in anomalies_geojson(events, places).collect()),
                   key=lambda f: f["properties"]["last_contact"])
    assert [f["geometry"] for f in found] == [{"type": "Point", "coordinates": [1.0, 3.0]}, None]
    assert found[0]["properties"]["detected_at"] == "2026-03-02T12:00:03+00:00"
    assert found[1]["properties"]["callsign"] == "UNKNOWN"


def test_differences_between_streamed_and_backfilled_evidence(spark):
    streamed = spark.createDataFrame([event("aa", 0, 5.0), event("bb", 0, 5.0, callsign=None), event("cc", 0, 5.0)], EVENT)
    backfill = spark.createDataFrame([event("aa", 0, 4.0, 110.0), event("bb", 0, 5.0, callsign=None), event("dd", 0, 3.0)], EVENT)
    found = {r.icao24: (r.status, r.streamed_accel, r.backfill_accel) for r in evidence_differences(streamed, backfill).collect()}
    assert found == {"aa": ("differs", 5.0, 4.0), "cc": ("streamed_only", 5.0, None), "dd": ("backfill_only", None, 3.0)}
