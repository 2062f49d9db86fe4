"""Close encounters against comparing every pair of positions."""

import math
from itertools import combinations

import pytest

from flightlens.functions.time import utc
from flightlens.operators.encounters import close_encounters
from flightlens.plans import common, tracks
from flightlens.sources.state_vectors import positions_from_vectors
from tests.conftest import data_root

POSITION = "icao24 string, last_contact timestamp, longitude double, latitude double, baro_altitude double"


def metres(a, b):
    lat1, lat2 = math.radians(a.latitude), math.radians(b.latitude)
    chord = (math.sin((lat2 - lat1) / 2) ** 2
             + math.cos(lat1) * math.cos(lat2) * math.sin(math.radians(b.longitude - a.longitude) / 2) ** 2)
    return 2 * 6_371_008.8 * math.asin(math.sqrt(chord))


def every_pair(rows):
    rows = sorted((r for r in rows if r.baro_altitude is not None), key=lambda r: r.last_contact)
    found = {}
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if (b.last_contact - a.last_contact).total_seconds() > 5:
                break
            if a.icao24 != b.icao24 and abs(a.baro_altitude - b.baro_altitude) < 304.8 and metres(a, b) < 9_260:
                found.setdefault(tuple(sorted((a.icao24, b.icao24))), []).append((metres(a, b), a.last_contact, b.last_contact))
    return {pair: (len(met), min(m[1] for m in met), max(m[2] for m in met), pytest.approx(min(met)[0]), min(met)[1])
            for pair, met in found.items()}


def found_pairs(df):
    return {(r.icao_a, r.icao_b): (r.encounters, r.first_at, r.last_at, r.min_distance_m, r.closest_at) for r in df.collect()}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_equals_comparing_every_pair(spark, data_set):
    data_dir = f"{data_root()}/{data_set}"
    rows = positions_from_vectors(common.vectors(spark, data_dir), order_cols=("seq", "baro_altitude")).collect()
    wanted = every_pair(rows)
    assert found_pairs(tracks.close_encounters(spark, data_dir)) == wanted and wanted


def test_a_crowded_sky_and_its_limits(spark):
    # Aircraft made up for the test, on a grid finer than the separation, at high latitudes too.
    at = lambda s: utc(2026, 3, 2, 10, 0, s)
    rows = [(f"{i:02d}", at(s + i % 4), -74 + i * 0.04, lat + (i % 5) * 0.03, 3_000.0 + 100 * (i % 7))
            for lat in (-0.01, 41.0, 70.0) for i in range(30) for s in (0, 6, 19)]
    rows += [("x1", at(0), 0.0, 0.0, 304.8), ("x2", at(0), 0.0, 0.0, 0.0), ("x3", at(5), 0.0, 0.0, 0.1), ("x4", at(11), 0.0, 0.0, 0.1),
             ("x5", at(0), 0.0, 0.0, None)]
    positions = spark.createDataFrame(rows, POSITION)
    found = found_pairs(close_encounters(positions))
    assert found == every_pair(positions.collect()) and len(found) > 50
    odd_ones = {pair for pair in combinations(["x1", "x2", "x3", "x4", "x5"], 2) if pair in found}
    assert odd_ones == {("x1", "x3"), ("x2", "x3")}
