"""First write wins: one row per key, the earliest by arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_write(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per ``keys``, the row that is first by ``order`` (ascending).

    A ``row_number() = 1`` filter plans a partial group limit before the
    exchange, so repeats of a hot key are cut down on the map side and only
    one candidate per key and task is shuffled.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return (df.withColumn("_write_rank", F.row_number().over(w))
            .filter(F.col("_write_rank") == 1).drop("_write_rank"))


def dedupe_observations(df: DataFrame) -> DataFrame:
    """Earliest-arriving (smallest ``seq``) vector of every (icao24, last_contact)."""
    return first_write(df.filter(F.col("icao24").isNotNull() & F.col("last_contact").isNotNull()),
                       ["icao24", "last_contact"], ["seq"])
