"""Decoding and validating single state vectors, on hand-made poll bodies."""

import json
from flightlens.functions.time import utc

EVERYWHERE = dict(min_lat=-90.0, max_lat=90.0, min_lon=-180.0, max_lon=180.0)


def vector(icao24="0c55aa", callsign="TST 42  ", last_contact=1772000003, longitude=12.25, latitude=-3.5,
           on_ground=False, velocity=88.25, heading=14.5):
    """A state vector with made-up values, its slots in the order in which a poll sends them."""
    return [icao24, callsign, "Nowhere", 1772000000, last_contact, longitude, latitude, 900.0, on_ground, velocity, heading,
            -1.5, None, 950.0, "7000", False, 1]


def test_ingest_quarantines_and_counts(spark, scratch_dir):
    from flightlens.plans.ingest import run_snapshot_ingest
    inside = vector(longitude=-74.0, latitude=40.0)
    # Poll bodies made up for the test, some deliberately truncated or malformed.
    bodies = [(1, json.dumps({"states": [inside, [1, 2], "x"]})), (2, '{"states": [1,'),
              (3, '{"time": 5}'), (4, json.dumps({"states": [inside]})),
              (4, json.dumps({"states": [inside]}))]
    snaps = spark.createDataFrame(bodies, "snapshot_id long, body string")
    table, report = f"{scratch_dir}/positions", f"{scratch_dir}/report"
    assert run_snapshot_ingest(spark, snaps, table, report).count() == 1
    quarantine = {(r.snapshot_id, r.slot): r.reason for r in spark.read.parquet(f"{report}/quarantine").collect()}
    assert quarantine == {(1, 1): "malformed_vector", (1, 2): "malformed_vector",
                          (2, None): "states_invalid", (3, None): "states_missing"}
    stats = {r.snapshot_id: (r.fetched, r.kept, r.inserted) for r in spark.read.parquet(f"{report}/stats").collect()}
    assert stats == {1: (3, 1, 1), 2: (0, 0, 0), 3: (0, 0, 0), 4: (1, 1, 0)}
    # A replay inserts nothing.
    assert run_snapshot_ingest(spark, snaps, table).count() == 0
