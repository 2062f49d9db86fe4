"""Jobs without reference SQL: approximations within their allowed error,
GeoJSON against the rows it publishes, and the replays against brute force
over the whole day."""

import datetime as dt
import json

import duckdb
import pytest

from flightlens.plans import detection, feed, replay
from flightlens.plans.reference_sql import (FEED_HISTORY_SQL, FLEET_VIEW_SQL,
                                     SPEED_PAIRS)
from tests.compare import TABLES
from tests.conftest import data_root

DATA = "sf0.01"


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def data_dir():
    return f"{data_root()}/{DATA}"


def _rank_ok(values, v, q, tol):
    n = len(values)
    rank = sum(1 for x in values if x <= v)
    if abs(rank - q * n) <= tol * n:
        return True
    # Checked by value: accept a value within 2% of one whose rank fits.
    lo, hi = sorted(values)[max(0, int(q * n - tol * n) - 1)], sorted(values)[min(n - 1, int(q * n + tol * n))]
    return lo * 0.98 <= v <= hi * 1.02


def test_implied_accel_quantiles(spark, data_dir):
    values = [a for (a,) in _duck(data_dir).sql(
        "WITH" + SPEED_PAIRS + " SELECT abs(new_velocity - prev_velocity) / time_gap_seconds "
        "FROM pairs WHERE time_gap_seconds > 0 AND time_gap_seconds <= 25").fetchall()]
    got = {r.q: r for r in detection.implied_accel_quantiles_approx(spark, data_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, r in got.items():
        assert r.pairs == len(values)
        assert _rank_ok(values, r.value, q, 0.001), (q, r.value)


def _iso(ts):
    if ts is None:
        return None
    ts = ts.astimezone(dt.timezone.utc)
    return ts.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "") + "+00:00"


def test_flights_geojson_publishes_the_feed(spark, data_dir):
    con = _duck(data_dir)
    rel = con.sql(FLEET_VIEW_SQL)
    names = rel.columns
    expected = {}
    for row in rel.fetchall():
        r = dict(zip(names, row))
        props = {k: r[k] for k in ("icao24", "callsign", "velocity", "heading", "sector",
                                   "sector_code", "is_anomaly")}
        props["last_contact"] = _iso(r["last_contact"])
        if r["is_anomaly"]:
            a = dict(r["anomaly"])
            a["detected_at"] = _iso(a["detected_at"])
            props["anomaly"] = a
        expected[r["icao24"]] = {"type": "Feature",
                                 "geometry": {"type": "Point", "coordinates": [r["longitude"], r["latitude"]]},
                                 "properties": props}
    got = {r.icao24: json.loads(r.feature) for r in feed.publish_flights_geojson(spark, data_dir).collect()}
    assert got == expected


def _walk(cands, memory=500):
    seen, out = set(), []
    for tick, icao24, detected_at in cands:
        if (icao24, detected_at) in seen:
            continue
        out.append((tick, icao24, detected_at))
        if len(seen) > memory:
            seen = set()
        seen.add((icao24, detected_at))
    return out


def test_alert_replay_equals_a_walk_over_the_feed_history(spark, data_dir):
    cands = _duck(data_dir).sql(
        "WITH h AS (" + FEED_HISTORY_SQL + ") SELECT epoch_us(tick), icao24, epoch_us(detected_at) FROM h "
        "WHERE is_anomaly QUALIFY row_number() OVER (PARTITION BY tick ORDER BY detected_at DESC, "
        "icao24 DESC) = 1 ORDER BY tick").fetchall()
    expected = _walk(cands)
    got = sorted((int(r.tick.timestamp() * 1e6), r.icao24, int(r.detected_at.timestamp() * 1e6))
                 for r in replay.alert_replay(spark, data_dir).collect())
    assert got == expected and len(got) > 0


def test_live_detection_replay_equals_brute_force(spark, data_dir):
    """Recompute the live detector tick by tick over the whole day."""
    v = _duck(data_dir).sql(
        "SELECT seq, epoch_us(polled_at) AS polled, icao24, last_contact * 1000000 AS lc, velocity "
        "FROM state_vectors WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL "
        "AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT coalesce(on_ground, false) "
        "AND latitude BETWEEN 38 AND 43 AND longitude BETWEEN -78 AND -70").df()
    start = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    log = {}
    v = v.sort_values("lc")
    lcs = v["lc"].to_numpy()
    for k in range(8640):
        t = start + k * 10_000_000
        lo_i, hi_i = lcs.searchsorted(t - 85_000_000, "left"), lcs.searchsorted(t, "right")
        w = v.iloc[lo_i:hi_i]
        w = w[w.polled <= t].sort_values("seq").drop_duplicates(["icao24", "lc"])
        w = w[w.velocity.notna()].sort_values(["icao24", "lc"])
        prev_a, prev_l, prev_v = w.icao24.shift(), w.lc.shift(), w.velocity.shift()
        same = prev_a == w.icao24
        gap = (w.lc - prev_l) / 1e6
        hit = same & (gap > 0) & (gap <= 25) & ((w.velocity - prev_v).abs() / gap > 2.0)
        for a, lc, pv in zip(w.icao24[hit], w.lc[hit], prev_v[hit]):
            log.setdefault((a, int(lc)), (t, pv))
    got = {(r.icao24, int(r.last_contact.timestamp() * 1e6)):
           (int(r.detected_at.timestamp() * 1e6), r.prev_velocity)
           for r in replay.live_detection_replay(spark, data_dir).collect()}
    assert got == log and len(got) > 0



@pytest.mark.parametrize("data_set", ["sf0.1", "odd"])
def test_read_snapshots_elements_parse_to_the_bodies_elements(spark, data_set):
    from flightlens.plans import ingest
    data_dir = f"{data_root()}/{data_set}"
    rows = _duck(data_dir).sql(
        "WITH s AS (SELECT DISTINCT ON (snapshot_id) snapshot_id, body FROM snapshots), "
        "d AS (SELECT snapshot_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM s), "
        "t AS (SELECT snapshot_id, json_extract(doc, '$.states') AS st FROM d "
        "      WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.states') = 'ARRAY') "
        "SELECT snapshot_id, CAST(i - 1 AS INTEGER), CAST(json_extract(st, '$[' || (i - 1) || ']') AS VARCHAR) "
        "FROM t, LATERAL (SELECT unnest(generate_series(1, CAST(json_array_length(st) AS BIGINT))) AS i)"
    ).fetchall()
    expected = {(sid, slot): json.loads(text) for sid, slot, text in rows}
    got = {(r.snapshot_id, r.slot): (None if r.element is None else json.loads(r.element))
           for r in ingest.read_snapshots(spark, data_dir).collect()}
    assert got == expected and len(got) > 0
