"""Inputs shared by the jobs, built from the landed tables of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.time import utc
from flightlens.operators.spatial import DEFAULT_CELL_DEGREES, SectorIndex, build_sector_index
from flightlens.session import use_utc, work_path
from flightlens.sinks.tables import PART, content_state, path_exists, read_stored, write_table
from flightlens.sources.sectors import load_sectors, rejected_sectors
from flightlens.sources.state_vectors import load_state_vectors
from flightlens.sources.tables import read_table, table_path

# The instant the fleet view and one detection cycle are computed for.
AS_OF = utc(2026, 3, 2, 18, 0, 0)
# The refresh before AS_OF.
PREVIOUS_REFRESH = utc(2026, 3, 2, 17, 59, 50)
# The replayed day: refresh ticks every 10 s from its start.
REPLAY_START = utc(2026, 3, 2, 0, 0, 0)
REPLAY_END = utc(2026, 3, 2, 23, 59, 50)


# Stored tables (positions, sector dimension, grid indexes), built once per
# session and state of the landed table they come from.
_DIMENSIONS: dict = {}


def _session_key(spark: SparkSession) -> tuple:
    """Identifies one running application, so a new session never sees
    frames bound to a stopped one."""
    return (spark.sparkContext.applicationId, id(spark))


def _landed_state(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Changes whenever files of a landed table are added, removed or replaced."""
    return (data_dir, name, *content_state(spark, table_path(data_dir, name)))


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed state vectors, as received."""
    use_utc(spark)
    return read_table(spark, data_dir, "state_vectors")


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positions table (validated, boxed, normalised, first write wins).

    As in a deployment, where ingest maintains the table and analytics read
    it, the table is built from the landed vectors and stored hour-partitioned,
    files sorted by aircraft and time, in the shared work folder. It is built
    again once other vectors have landed.
    """
    return read_stored(spark, stored_positions_path(spark, data_dir)).drop(PART)


def positions_between(spark: SparkSession, data_dir: str, lo: dt.datetime,
                      hi: dt.datetime) -> DataFrame:
    """Stored positions with ``lo <= last_contact <= hi``, reading only the
    hour partitions that can hold them."""
    table = read_stored(spark, stored_positions_path(spark, data_dir))
    lo_h, hi_h = int(lo.timestamp() // 3600), int(hi.timestamp() // 3600)
    return (table.filter(F.col(PART).between(lo_h, hi_h))
            .filter(F.col("last_contact").between(F.lit(lo), F.lit(hi))).drop(PART))


def stored_positions_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the stored positions table (hour-partitioned)."""
    key = (_session_key(spark), _landed_state(spark, data_dir, "state_vectors"), "positions")
    if key not in _DIMENSIONS:
        path = work_path(spark, "positions")
        write_table(load_state_vectors(vectors(spark, data_dir)), path, "last_contact")
        _DIMENSIONS[key] = path
    return _DIMENSIONS[key]


def sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector dimension, loaded from the raw outlines and stored in the
    shared work folder, as a deployment keeps it as a table. Outlines that land
    later are added to it."""
    use_utc(spark)
    key = (_session_key(spark), _landed_state(spark, data_dir, "sectors"), "sectors")
    if key not in _DIMENSIONS:
        table = _DIMENSIONS.setdefault((_session_key(spark), data_dir, "sector table"), work_path(spark, "sectors"))
        store_sectors(spark, read_table(spark, data_dir, "sectors"), table)
        _DIMENSIONS[key] = f"{table}/sectors"
    return spark.read.parquet(_DIMENSIONS[key])


def store_sectors(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Add the valid outlines of ``raw`` to the table ``path/sectors``, where a
    stored code always wins, and the invalid ones to ``path/quarantine``."""
    new = load_sectors(raw, read_stored(spark, f"{path}/sectors")).checkpoint(eager=True)
    new.write.mode("append").parquet(f"{path}/sectors")
    rejected_sectors(raw).write.mode("append").parquet(f"{path}/quarantine")


def sector_grid(spark: SparkSession, data_dir: str,
                cell_degrees: float = DEFAULT_CELL_DEGREES) -> SectorIndex:
    """The grid index of the sector dimension, built once per session."""
    key = (_session_key(spark), _landed_state(spark, data_dir, "sectors"), "grid", cell_degrees)
    if key not in _DIMENSIONS:
        _DIMENSIONS[key] = build_sector_index(sectors(spark, data_dir), cell_degrees)
    return _DIMENSIONS[key]


def anomaly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored anomaly evidence."""
    use_utc(spark)
    return read_table(spark, data_dir, "anomaly_events")


def open_positions(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """The positions table that a job changes: the one at ``path``, or a new one that starts with the
    stored positions, so that other jobs keep theirs."""
    path = path or work_path(spark, "positions")
    if not path_exists(spark, path):
        write_table(positions(spark, data_dir), path, "last_contact")
    return path


def open_log(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """The anomaly log that detection runs append to: the one at ``path``, or a new one that
    starts with the landed evidence."""
    path = path or work_path(spark, "anomalies")
    if not path_exists(spark, path):
        write_table(anomaly_log(spark, data_dir), path, "detected_at")
    return path
