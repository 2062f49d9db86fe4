"""Pairs of aircraft that came too close, as a join over cells of space and time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.geometry import EARTH_RADIUS_M, great_circle_m

# Standard separation: 5 nautical miles or 1,000 feet.
SEPARATION_M = 9_260.0
SEPARATION_ALTITUDE_M = 304.8
SAME_TIME_S = 5
# Cells are this many times as wide as the reach of a position, which then touches few of them.
CELL_REACHES = 4


def close_encounters(positions: DataFrame, distance_m: float = SEPARATION_M, altitude_m: float = SEPARATION_ALTITUDE_M,
                     seconds: int = SAME_TIME_S, altitude: str = "baro_altitude") -> DataFrame:
    """One row per pair of aircraft with positions at most ``seconds`` apart in time and less than
    ``distance_m`` and ``altitude_m`` apart in space: their number, times and closest approach.

    One side of a pair stands in its own cell only and the other in every cell it reaches into, so each
    pair meets exactly once and no position meets those far away. Positions without an altitude take
    no part. Meant for areas away from the poles and the 180th meridian.
    """
    turn = math.degrees(distance_m / EARTH_RADIUS_M) * 1.001
    second = F.unix_micros("last_contact") / 1e6
    latitude = F.radians(F.abs("latitude") + turn)
    # Of each axis: the value, how far the position reaches there, and the cells' width.
    axes = {"t": (second, F.lit(float(seconds)), CELL_REACHES * float(seconds)),
            "y": (F.col("latitude"), F.lit(turn), CELL_REACHES * turn),
            "x": (F.col("longitude"), F.lit(turn) / F.greatest(F.cos(latitude), F.lit(0.05)), CELL_REACHES * turn),
            "z": (F.col(altitude), F.lit(altitude_m), 2 * CELL_REACHES * altitude_m)}
    cell = lambda value, width: F.floor(value / F.lit(width))
    known = positions.filter(F.col(altitude).isNotNull())
    side = lambda name: [F.col(c).alias(f"{c}_{name}") for c in ("icao24", "last_contact", "longitude", "latitude", altitude)]
    first = known.select(*side("a"), *(cell(value, width).alias(axis) for axis, (value, _, width) in axes.items()))
    second_side = known
    for axis, (value, reach, width) in axes.items():
        touched: Column = F.sequence(cell(value - reach, width), cell(value + reach, width))
        second_side = second_side.withColumn(axis, F.explode(touched))
    pairs = first.join(second_side.select(*side("b"), *axes), list(axes)).filter(
        (F.col("icao24_a") < F.col("icao24_b"))
        & (F.abs(F.unix_micros("last_contact_a") - F.unix_micros("last_contact_b")) <= seconds * 1_000_000)
        & (F.abs(F.col(f"{altitude}_a") - F.col(f"{altitude}_b")) < altitude_m))
    near = pairs.select(
        F.col("icao24_a").alias("icao_a"), F.col("icao24_b").alias("icao_b"),
        F.least("last_contact_a", "last_contact_b").alias("earlier"), F.greatest("last_contact_a", "last_contact_b").alias("later"),
        great_circle_m("longitude_a", "latitude_a", "longitude_b", "latitude_b").alias("metres")).filter(F.col("metres") < distance_m)
    return near.groupBy("icao_a", "icao_b").agg(
        F.count("*").alias("encounters"), F.min("earlier").alias("first_at"), F.max("later").alias("last_at"),
        F.min("metres").alias("min_distance_m"), F.min(F.struct("metres", "earlier"))["earlier"].alias("closest_at"))
