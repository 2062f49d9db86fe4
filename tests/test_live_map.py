"""The live map by the clock: replays against a walk from tick to tick, and a view that refreshes without input."""

import datetime as dt
import time

import pytest

from flightlens.functions.time import utc
from flightlens.operators.validity import in_box, is_airborne_valid
from flightlens.plans import common, replay
from flightlens.sinks.tables import append_positions
from flightlens.streaming.feed import start_feed_clock
from tests.conftest import data_root
from tests.test_tables import SCHEMA

DAY = int(utc(2026, 3, 2).timestamp())
TICKS = range(DAY, DAY + 24 * 3600, 10)


def walk_map(spark, data_dir):
    """{tick: {icao24: (last_contact, callsign, longitude, latitude)}} from the landed vectors, in plain Python."""
    rows = common.vectors(spark, data_dir).filter(is_airborne_valid() & in_box()).collect()
    at_tick = {}
    for r in rows:
        polled = r.polled_at.timestamp()
        for tick in range(-(-r.last_contact // 10) * 10, r.last_contact + 31, 10):
            if tick in TICKS and tick >= polled:
                stored = at_tick.setdefault(tick, {}).setdefault(r.icao24, {})
                if r.last_contact not in stored or r.seq < stored[r.last_contact].seq:
                    stored[r.last_contact] = r
    return {tick: {a: (at, ((stored[at].callsign or "").strip() or None), stored[at].longitude, stored[at].latitude)
                   for a, stored in shown.items() for at in [max(stored)]} for tick, shown in at_tick.items()}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_visits_and_flags_equal_a_walk_over_the_ticks(spark, data_set):
    data_dir = f"{data_root()}/{data_set}"
    shown = walk_map(spark, data_dir)
    visits, open_visits = [], {}
    for tick in [*TICKS, None]:
        now = shown.get(tick, {})
        for a in [a for a in open_visits if a not in now]:
            visits.append((a, *open_visits.pop(a), tick))
        for a, newest in now.items():
            first, ticks, came, _ = open_visits.get(a, (tick, 0, newest, None))
            open_visits[a] = (first, ticks + 1, came, newest)
    wanted = {(a, first): (gone, ticks, went[1] or "UNKNOWN", *came[2:], *went[2:]) for a, first, ticks, came, went, gone in visits}
    second = lambda t: t and int(t.timestamp())
    found = replay.live_map_visits(spark, data_dir).collect()
    assert {(r.icao24, second(r.appeared)): (second(r.vanished), *r[3:]) for r in found} == wanted
    assert len(found) == len(wanted) > 0

    log = [(r.icao24, second(r.last_contact), second(r.detected_at)) for r in replay.live_detection_replay(spark, data_dir).collect()]
    flags = {event[:2]: [] for event in log}
    for tick, now in shown.items():
        for a in now:
            held = [(found_at, at) for b, at, found_at in log if b == a and tick - 300 <= found_at <= tick]
            if held:
                flags[a, max(held)[1]].append(tick)
    for r in replay.live_service_replay(spark, data_dir).collect():
        ticks = flags.pop((r.icao24, second(r.last_contact)))
        assert (second(r.first_shown), second(r.last_shown), r.ticks_shown) == (min(ticks, default=None), max(ticks, default=None), len(ticks))
        assert r.latency_seconds == (min(ticks) - second(r.last_contact) if ticks else None)
    assert not flags


def test_silent_aircraft_leave_the_view_though_nothing_arrives(spark, scratch_dir):
    start, data_dir = utc(2026, 3, 2, 10), f"{data_root()}/sf0.001"
    heard = [(1, "aaa", 0), (2, "bbb", 15)]
    append_positions(spark, spark.createDataFrame(
        [(i, a, None, 1.0, 1.0, start + dt.timedelta(seconds=s), -74.0, 40.0) for i, a, s in heard], SCHEMA), f"{scratch_dir}/positions")
    # Every refresh shows an instant 20 s after the one before.
    instants = iter(start + dt.timedelta(seconds=20 * i) for i in range(1, 1_000))
    anomalies, sectors = common.anomaly_log(spark, data_dir), common.sector_grid(spark, data_dir)
    clock = start_feed_clock(spark, lambda: anomalies, sectors, f"{scratch_dir}/positions", f"{scratch_dir}/view", lambda: next(instants), "1 second")
    deadline = time.time() + 120
    while time.time() < deadline and clock.isActive and (clock.lastProgress or {}).get("batchId", 0) < 4:
        time.sleep(0.5)
    clock.stop()
    changes = spark.read.parquet(f"{scratch_dir}/view/changes").orderBy("as_of", "icao24").collect()
    seen = [(int((r.as_of - start.replace(tzinfo=None)).total_seconds()), r.icao24, r.status) for r in changes]
    assert seen == [(20, "aaa", "added"), (20, "bbb", "added"), (40, "aaa", "removed"), (40, "bbb", "kept"), (60, "bbb", "removed")]
