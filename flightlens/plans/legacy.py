"""Legacy history: upgrade, merge into the positions table, and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.plans.common import open_positions
from flightlens.schemas import POSITION_COLUMNS
from flightlens.session import use_utc, work_path
from flightlens.sinks.tables import append_positions, write_table
from flightlens.sources.legacy import (legacy_duplicates_report as _dups,
                                       upgrade_legacy_positions as _upgrade)
from flightlens.sources.tables import read_table


def legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy position history, as stored."""
    use_utc(spark)
    return read_table(spark, data_dir, "legacy_positions")


def upgrade_legacy_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy history in the positions schema, duplicate keys removed,
    written as an hour-partitioned table and read back."""
    path = work_path(spark, "legacy-upgraded")
    write_table(_upgrade(legacy(spark, data_dir)), path, "last_contact")
    return spark.read.parquet(path).select(*POSITION_COLUMNS)


def merge_legacy_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the upgraded legacy rows whose key is not already stored to a
    positions table (a copy of the stored one, so other jobs keep theirs);
    stored rows win and a re-run appends nothing. Returns the appended rows."""
    return append_positions(spark, _upgrade(legacy(spark, data_dir)), open_positions(spark, data_dir))


def legacy_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy keys stored more than once, the copy kept and whether copies disagree."""
    return _dups(legacy(spark, data_dir))
