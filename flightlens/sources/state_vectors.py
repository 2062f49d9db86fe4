"""State vectors to stored positions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightlens.config import COVERAGE_BOX, BoundingBox
from flightlens.operators.dedupe import first_write
from flightlens.operators.validity import airborne_only, normalize_positions, within_bbox
from flightlens.schemas import POSITION_COLUMNS


def positions_from_vectors(vectors: DataFrame, box: BoundingBox = COVERAGE_BOX,
                           order_cols: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Validate, keep the box, normalise and keep the first write of each
    (icao24, last_contact); arrival order is ``order_cols``."""
    valid = vectors.transform(airborne_only).transform(lambda d: within_bbox(d, box))
    normal = normalize_positions(valid, order_cols)
    return first_write(normal, ["icao24", "last_contact"], list(order_cols))


def load_state_vectors(vectors: DataFrame, box: BoundingBox = COVERAGE_BOX) -> DataFrame:
    """The positions table from typed state vectors (first write by ``seq``)."""
    return positions_from_vectors(vectors, box).select(*POSITION_COLUMNS)
