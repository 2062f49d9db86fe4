"""Validation, coverage box and normalisation of received state vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.config import COVERAGE_BOX, BoundingBox
from flightlens.functions.text import strip_blank_to_null
from flightlens.functions.time import epoch_to_timestamp


def in_box(box: BoundingBox = COVERAGE_BOX, lon: str = "longitude",
           lat: str = "latitude") -> Column:
    """Inclusive box test; null coordinates are outside."""
    return (F.col(lat).between(box.min_lat, box.max_lat)
            & F.col(lon).between(box.min_lon, box.max_lon))


def is_airborne_valid() -> Column:
    """Key, time and coordinates present and not on the ground (null counts
    as airborne). Zero values are valid; ``icao24`` is not trimmed."""
    return (F.col("icao24").isNotNull() & (F.col("icao24") != "")
            & F.col("last_contact").isNotNull()
            & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
            & ~F.coalesce(F.col("on_ground"), F.lit(False)))


def within_bbox(df: DataFrame, box: BoundingBox = COVERAGE_BOX) -> DataFrame:
    """Rows inside the coverage box; the filter reaches the Parquet scan."""
    return df.filter(in_box(box))


def airborne_only(df: DataFrame) -> DataFrame:
    """Rows that can become stored airborne positions."""
    return df.filter(is_airborne_valid())


def normalize_positions(df: DataFrame, order_cols: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Position rows: stripped callsign (blank is null) and epoch seconds as a
    UTC timestamp. ``order_cols`` (arrival order) are carried along."""
    return df.select(
        *[F.col(c) for c in order_cols],
        "icao24",
        strip_blank_to_null("callsign").alias("callsign"),
        F.col("velocity").cast("double").alias("velocity"),
        F.col("heading").cast("double").alias("heading"),
        epoch_to_timestamp("last_contact").alias("last_contact"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
    ).filter(F.col("last_contact").isNotNull())


def rejection_reason(box: BoundingBox = COVERAGE_BOX) -> Column:
    """First reason a vector cannot become a stored position, or null."""
    return (F.when(F.col("icao24").isNull() | (F.col("icao24") == ""), F.lit("missing_icao24"))
            .when(F.col("last_contact").isNull(), F.lit("missing_time"))
            .when(F.col("longitude").isNull() | F.col("latitude").isNull(),
                  F.lit("missing_position"))
            .when(F.coalesce(F.col("on_ground"), F.lit(False)), F.lit("on_ground"))
            .when(~in_box(box), F.lit("outside_box")))
