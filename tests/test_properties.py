"""Properties over generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightlens.operators.spatial import assign_sectors
from flightlens.sources.sectors import load_sectors
from flightlens.sources.state_vectors import load_state_vectors

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

coord = st.integers(0, 40)  # grid steps of 0.05 degrees


@st.composite
def rectangles(draw):
    """Sectors as axis-parallel rectangles, some with a rectangular hole."""
    n = draw(st.integers(1, 4))
    ids = draw(st.permutations(list(range(1, n + 1))))
    out = []
    for sid in ids:
        x0, y0 = draw(coord), draw(coord)
        w, h = draw(st.integers(2, 20)), draw(st.integers(2, 20))
        hole = None
        if w >= 4 and h >= 4 and draw(st.booleans()):
            hole = (x0 + 1, y0 + 1, x0 + w - 1, y0 + h - 1)
        out.append((sid, (x0, y0, x0 + w, y0 + h), hole))
    return out


def _deg(v, axis):
    return round((-75.0 if axis == "x" else 39.0) + v * 0.05, 4)


def _ring(x0, y0, x1, y1):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return "(" + ", ".join(f"{_deg(x, 'x')} {_deg(y, 'y')}" for x, y in pts) + ")"


def _expected(rects, px, py):
    for sid, (x0, y0, x1, y1), hole in sorted(rects):
        inside = x0 < px < x1 and y0 < py < y1
        if hole is not None:
            hx0, hy0, hx1, hy1 = hole
            inside = inside and not (hx0 <= px <= hx1 and hy0 <= py <= hy1)
        if inside:
            return sid
    return None


@SETTINGS
@given(rects=rectangles(), points=st.lists(st.tuples(coord, coord), min_size=1, max_size=30),
       cell=st.sampled_from([0.05, 0.1, 0.3, 1.0]), strategy=st.sampled_from(["broadcast", "shuffle"]),
       salt=st.integers(1, 3))
def test_assignment_matches_the_definition(spark, rects, points, cell, strategy, salt):
    rows = [(sid, f"S{sid}", f"Sector {sid}",
             "POLYGON(" + _ring(*box) + (", " + _ring(*hole) if hole else "") + ")")
            for sid, box, hole in rects]
    sectors = load_sectors(spark.createDataFrame(rows, "sector_id long, code string, name string, wkt string"))
    pts = spark.createDataFrame([(f"p{i}", _deg(x, "x"), _deg(y, "y")) for i, (x, y) in enumerate(points)],
                                "icao24 string, longitude double, latitude double")
    got = {r.icao24: r.sector_id for r in assign_sectors(pts, sectors, cell, strategy, salt).collect()}
    assert got == {f"p{i}": _expected(rects, x, y) for i, (x, y) in enumerate(points)}


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.floats(0, 300)),
                     min_size=1, max_size=40),
       parts=st.integers(1, 7))
def test_first_write_ignores_order_and_partitioning(spark, rows, parts):
    t0 = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp())
    data = [(seq, f"a{a}", " CS ", t0 + s, -74.0, 40.0, False, v, 1.0)
            for seq, (a, s, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, icao24 string, callsign string, last_contact long, "
                                     "longitude double, latitude double, on_ground boolean, "
                                     "velocity double, heading double")
    expected = {}
    for seq, a, _, lc, *_, v, _h in data:
        expected.setdefault((a, lc), (seq, v))
    for variant in (df, df.repartition(parts), df.orderBy(df.seq.desc()).repartition(parts, "seq")):
        got = {(r.icao24, int(r.last_contact.timestamp())): (r.seq, r.velocity)
               for r in load_state_vectors(variant).collect()}
        assert got == expected
