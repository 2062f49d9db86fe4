"""Point-in-polygon sector assignment as a grid-indexed join.

Sectors are indexed by the grid cells their bounding boxes cover; each cell
row lists its candidate sectors in ``sector_id`` order with their edges. A
point joins only its own cell (an equi-join) and takes the first candidate
that strictly contains it, so every point yields exactly one row, and the
lowest id wins where outlines overlap. Points strictly inside a box always
fall in one of the box's cells, because ``floor(v / cell)`` is monotonic.

A sector whose box would cover too many cells is indexed with larger ones:
each level doubles their side, and points are looked up once for every level
in use, nearly always one.

When the index is small enough (checked before planning) it is broadcast
and the points are never shuffled; otherwise both sides are hash-partitioned
by cell, with an optional salt that spreads a busy cell over several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.geometry import contains, literal_edges, ring_edges

DEFAULT_CELL_DEGREES = 0.1
MOST_CELLS = 4096
# Estimated bytes per indexed edge and per cell row of the broadcast index.
_EDGE_BYTES = 48
_CELL_BYTES = 96
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def _cell(v: Column, cell: float | Column) -> Column:
    return F.floor(v / (cell if isinstance(cell, Column) else F.lit(float(cell)))).cast("long")


# Margin (degrees) by which a cell is widened when its edges are selected, far
# above the rounding error of ``floor(v / cell)`` and far below coordinate precision.
_CELL_MARGIN = 1e-6


def sector_cells(sectors: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """One row per (sector, covered cell) with the sector's box and the edges
    a point of that cell can need.

    A rightward ray from a point in the cell can only cross, or the point lie
    on, an edge whose latitude range meets the cell's latitude band and whose
    eastern end is at or east of the cell's western side; the other edges are
    dropped, which leaves the containment test exact and makes it cheap.
    """
    c = float(cell_degrees)
    across = lambda lo, hi: (_cell(F.col(hi), c) - _cell(F.col(lo), c) + 1).cast("double")
    covered = across("min_lon", "max_lon") * across("min_lat", "max_lat")
    level = F.greatest(F.lit(0), F.ceil(F.log2(covered / MOST_CELLS) / 2)).cast("int")
    side = F.col("side")
    cells = (sectors.select(
        "sector_id", "min_lon", "min_lat", "max_lon", "max_lat",
        ring_edges(F.col("rings")).alias("all_edges"), level.alias("level"))
        .withColumn("side", F.lit(c) * F.pow(F.lit(2.0), "level"))
        .withColumn("cx", F.explode(F.sequence(_cell(F.col("min_lon"), side), _cell(F.col("max_lon"), side))))
        .withColumn("cy", F.explode(F.sequence(_cell(F.col("min_lat"), side), _cell(F.col("max_lat"), side)))))
    band_lo = F.col("cy") * side - F.lit(_CELL_MARGIN)
    band_hi = (F.col("cy") + 1) * side + F.lit(_CELL_MARGIN)
    west = F.col("cx") * side - F.lit(_CELL_MARGIN)
    needed = F.filter("all_edges", lambda e: (F.greatest(e.y1, e.y2) >= band_lo)
                      & (F.least(e.y1, e.y2) <= band_hi) & (F.greatest(e.x1, e.x2) >= west))
    return cells.withColumn("edges", needed).drop("all_edges", "side")


def sector_index(sectors: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """``level, cx, cy, candidates``: each cell's sectors sorted by ``sector_id``."""
    cand = F.struct("sector_id", "min_lon", "min_lat", "max_lon", "max_lat", "edges")
    return (sector_cells(sectors, cell_degrees).groupBy("level", "cx", "cy")
            .agg(F.array_sort(F.collect_list(cand)).alias("candidates")))


def index_levels(index: DataFrame) -> tuple[int, ...]:
    """The cell levels in use."""
    return tuple(sorted(r.level for r in index.select("level").distinct().collect())) or (0,)


def index_size_bytes(index: DataFrame) -> int:
    """Estimated in-memory size of a sector index (a small aggregate action)."""
    row = index.select(
        F.count("*").alias("cells"),
        F.sum(F.aggregate("candidates", F.lit(0).cast("long"),
                          lambda acc, s: acc + F.size(s.edges) + 4)).alias("edges")).first()
    return int((row["cells"] or 0) * _CELL_BYTES + (row["edges"] or 0) * _EDGE_BYTES)


@dataclass(frozen=True)
class SectorIndex:
    """A materialised grid index, its estimated size in bytes, the levels in use, and
    the sector names (``sector_id, code, name``) the index refers to."""

    cells: DataFrame
    size_bytes: int
    cell_degrees: float
    names: DataFrame
    names_bytes: int
    levels: tuple[int, ...]


def build_sector_index(sectors: DataFrame,
                       cell_degrees: float = DEFAULT_CELL_DEGREES) -> SectorIndex:
    """Build the grid index once: it is checkpointed to the shared checkpoint
    folder (cutting the WKT-parsing lineage) and its size measured, so joins
    reuse it without recomputing either."""
    cells = sector_index(sectors, cell_degrees).checkpoint(eager=True)
    names = sectors.select("sector_id", "code", "name").checkpoint(eager=True)
    return SectorIndex(cells, index_size_bytes(cells), cell_degrees, names, names_size_bytes(names),
                       index_levels(cells))


def names_size_bytes(names: DataFrame) -> int:
    """Estimated in-memory size of the ``sector_id, code, name`` table."""
    row = names.agg(F.count("*").alias("n"),
                    F.sum(F.length("code") + F.length("name")).alias("chars")).first()
    return int((row["n"] or 0) * _CELL_BYTES + (row["chars"] or 0) * 2)


def _first_containing(candidates: Column, x: Column, y: Column) -> Column:
    inside = F.filter(candidates, lambda s: (
        (x > s.min_lon) & (x < s.max_lon) & (y > s.min_lat) & (y < s.max_lat)
        & contains(s.edges, x, y)))
    return F.get(inside, 0)


def assign_sectors(points: DataFrame, sectors: DataFrame | SectorIndex,
                   cell_degrees: float = DEFAULT_CELL_DEGREES, strategy: str = "auto",
                   salt_buckets: int = 1, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
                   lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Add ``sector_id``, ``sector_code`` and ``sector_name`` of the
    lowest-id sector strictly containing each point (nulls when none).

    ``sectors`` is the sector dimension or an index built from it by
    :func:`build_sector_index`. ``strategy`` is ``"broadcast"``, ``"shuffle"``
    or ``"auto"`` (broadcast when the index's estimated size is under
    ``broadcast_limit``).
    """
    if isinstance(sectors, SectorIndex):
        index, cell_degrees = sectors.cells, sectors.cell_degrees
        size, names, names_bytes = sectors.size_bytes, sectors.names, sectors.names_bytes
        levels = sectors.levels
    else:
        index = sector_index(sectors, cell_degrees)
        size = index_size_bytes(index) if strategy == "auto" else 0
        names = sectors.select("sector_id", "code", "name")
        names_bytes = names_size_bytes(names)
        levels = index_levels(index)
    if strategy == "auto":
        strategy = "broadcast" if size <= broadcast_limit else "shuffle"
    x, y = F.col(lon), F.col(lat)
    located, hits = points, []
    for level in levels:
        side = float(cell_degrees) * 2 ** level
        located = located.withColumn("_cx", _cell(x, side)).withColumn("_cy", _cell(y, side))
        cells = index.filter(F.col("level") == level).select(F.col("cx").alias("_cx"), F.col("cy").alias("_cy"), "candidates")
        keys = ["_cx", "_cy"]
        if strategy == "broadcast":
            cells = F.broadcast(cells)
        else:
            if salt_buckets > 1:
                located = located.withColumn("_salt", F.pmod(F.xxhash64(x, y, *[F.col(c) for c in points.columns[:2]]),
                                                             F.lit(salt_buckets)))
                cells = cells.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                       F.lit(salt_buckets - 1).cast("long"))))
                keys = keys + ["_salt"]
            cells = cells.hint("shuffle_hash")
        hit = _first_containing(F.col("candidates"), x, y).sector_id.alias(f"_hit{level}")
        located = located.join(cells, keys, "left").select(*points.columns, *hits, hit)
        hits.append(f"_hit{level}")
    lowest = F.least(*hits) if len(hits) > 1 else F.col(hits[0])
    located = located.select(*points.columns, lowest.alias("sector_id"))
    # Names come from the sector dimension, so the per-point candidate arrays
    # stay small. The names are broadcast when their measured size allows;
    # otherwise points outside every sector (null id, usually most of them)
    # bypass the join instead of all hashing to one partition.
    named = names.select("sector_id", F.col("code").alias("sector_code"),
                         F.col("name").alias("sector_name"))
    out_cols = [*points.columns, "sector_id", "sector_code", "sector_name"]
    if strategy == "broadcast" or names_bytes <= broadcast_limit:
        return located.join(F.broadcast(named), "sector_id", "left").select(*out_cols)
    inside = located.filter(F.col("sector_id").isNotNull()).join(named, "sector_id", "left")
    outside = (located.filter(F.col("sector_id").isNull())
               .withColumn("sector_code", F.lit(None).cast("string"))
               .withColumn("sector_name", F.lit(None).cast("string")))
    return inside.select(*out_cols).unionByName(outside.select(*out_cols))


def classify_sector(points: DataFrame, sectors: DataFrame | SectorIndex,
                    cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Sector of every point; the index is broadcast when its size allows."""
    return assign_sectors(points, sectors, cell_degrees, strategy="auto")


def classify_sector_grid(points: DataFrame, sectors: DataFrame | SectorIndex,
                         cell_degrees: float = 0.1,
                         salt_buckets: int = 8) -> DataFrame:
    """Same rows as :func:`classify_sector`, for sector tables too large to
    copy to every worker: a salted shuffle join on grid cells."""
    return assign_sectors(points, sectors, cell_degrees, strategy="shuffle",
                          salt_buckets=salt_buckets)


def positions_in_sector(positions: DataFrame, sectors: DataFrame, code: str) -> DataFrame:
    """All positions strictly inside the sector ``code``. The sector's box
    becomes literal filters that reach the Parquet scan, and its outline a
    constant that only rows inside the box are tested against; no join is needed. Only the
    one sector's outline (a bounded row) is read on the driver."""
    row = (sectors.filter(F.col("code") == code)
           .select("min_lon", "min_lat", "max_lon", "max_lat",
                   ring_edges(F.col("rings")).alias("edges"))
           .orderBy("sector_id").first())
    if row is None:
        return positions.limit(0)
    edges = [(e["x1"], e["y1"], e["x2"], e["y2"]) for e in row["edges"]]
    x, y = F.col("longitude"), F.col("latitude")
    in_box = ((x > row["min_lon"]) & (x < row["max_lon"])
              & (y > row["min_lat"]) & (y < row["max_lat"]))
    return positions.filter(in_box).filter(contains(literal_edges(edges), x, y))


def sector_box_overlaps(bounds: DataFrame, cell_degrees: float = 0.5) -> DataFrame:
    """Pairs ``a_id < b_id`` of sectors whose boxes overlap with positive area.

    Boxes meet only in the cells they share; a pair is reported by the one
    cell holding the lower-left corner of the two boxes' intersection, so no
    pair is produced twice and no distinct is needed.
    """
    cells = bounds.select(
        "sector_id", "code", "min_lon", "min_lat", "max_lon", "max_lat",
        F.explode(F.sequence(_cell(F.col("min_lon"), cell_degrees),
                             _cell(F.col("max_lon"), cell_degrees))).alias("cx")
    ).withColumn("cy", F.explode(F.sequence(_cell(F.col("min_lat"), cell_degrees),
                                            _cell(F.col("max_lat"), cell_degrees))))
    a, b = cells.alias("a"), cells.alias("b")
    cond = ((F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy"))
            & (F.col("a.sector_id") < F.col("b.sector_id"))
            & (F.col("a.min_lon") < F.col("b.max_lon")) & (F.col("b.min_lon") < F.col("a.max_lon"))
            & (F.col("a.min_lat") < F.col("b.max_lat")) & (F.col("b.min_lat") < F.col("a.max_lat")))
    corner_x = F.greatest(F.col("a.min_lon"), F.col("b.min_lon"))
    corner_y = F.greatest(F.col("a.min_lat"), F.col("b.min_lat"))
    return (a.join(b, cond, "inner")
            .filter((_cell(corner_x, cell_degrees) == F.col("a.cx"))
                    & (_cell(corner_y, cell_degrees) == F.col("a.cy")))
            .select(F.col("a.sector_id").alias("a_id"), F.col("b.sector_id").alias("b_id"),
                    F.col("a.code").alias("a_code"), F.col("b.code").alias("b_code")))
