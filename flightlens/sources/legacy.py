"""Upgrade of the legacy position history to the positions schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.dedupe import first_write
from flightlens.schemas import POSITION_COLUMNS


def upgrade_legacy_positions(legacy: DataFrame) -> DataFrame:
    """One row per (icao24, last_contact), the smallest id winning; ``seq`` is
    that id and zoneless times are read as UTC (the session zone is UTC).
    Running it on its own output changes nothing."""
    typed = legacy.select(
        (F.col("seq") if "seq" in legacy.columns else F.col("id")).cast("long").alias("seq"),
        "icao24", "callsign",
        F.col("velocity").cast("double"), F.col("heading").cast("double"),
        F.col("last_contact").cast("timestamp").alias("last_contact"),
        F.col("longitude").cast("double"), F.col("latitude").cast("double"))
    return first_write(typed, ["icao24", "last_contact"], ["seq"]).select(*POSITION_COLUMNS)


def legacy_duplicates_report(legacy: DataFrame) -> DataFrame:
    """Keys stored more than once: copies, the id kept, and whether copies
    disagree on any value (null equal to null)."""
    values = ["callsign", "velocity", "heading", "longitude", "latitude"]
    fingerprint = F.struct(*[F.col(c) for c in values])
    return (legacy.groupBy("icao24", "last_contact")
            .agg(F.count("*").alias("copies"), F.min("id").alias("kept_id"),
                 F.count_distinct(fingerprint).alias("_variants"))
            .filter(F.col("copies") >= 2)
            .select("icao24", "last_contact", "copies", "kept_id",
                    (F.col("_variants") > 1).alias("differing")))
