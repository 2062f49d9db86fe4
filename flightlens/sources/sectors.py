"""Airspace sector outlines from WKT text to the sector dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.geometry import parse_polygon_rings, polygon_problem, ring_bounds
from flightlens.schemas import SECTOR_COLUMNS


def parse_sectors(raw: DataFrame) -> DataFrame:
    """Raw rows with ``rings`` and ``problem`` (null when the outline is valid)."""
    rings = parse_polygon_rings(F.col("wkt"))
    parsed = raw.withColumn("rings", rings)
    return parsed.withColumn("problem", polygon_problem(F.col("wkt"), F.col("rings")))


def rejected_sectors(raw: DataFrame) -> DataFrame:
    """Quarantine: invalid outlines with the reason."""
    return (parse_sectors(raw).filter(F.col("problem").isNotNull())
            .select("sector_id", "code", "name", "wkt", F.col("problem").alias("reason")))


def load_sectors(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Valid outlines, first row (smallest ``sector_id``) per code, with rings
    and bounds. A code already in ``existing`` is never replaced."""
    valid = parse_sectors(raw).filter(F.col("problem").isNull())
    w = Window.partitionBy("code").orderBy("sector_id")
    first = valid.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")
    if existing is not None:
        first = first.join(existing.select("code"), "code", "left_anti")
    min_x, min_y, max_x, max_y = ring_bounds(F.col("rings"))
    return first.select("sector_id", "code", "name", "rings",
                        min_x.alias("min_lon"), min_y.alias("min_lat"),
                        max_x.alias("max_lon"), max_y.alias("max_lat")).select(*SECTOR_COLUMNS)


def sector_bounds(sectors: DataFrame) -> DataFrame:
    """Bounding box of each outline and its centre (the box centre, not the
    centroid), used to place labels."""
    return sectors.select(
        "sector_id", "code", "min_lon", "min_lat", "max_lon", "max_lat",
        ((F.col("min_lon") + F.col("max_lon")) / 2).alias("center_lon"),
        ((F.col("min_lat") + F.col("max_lat")) / 2).alias("center_lat"))
