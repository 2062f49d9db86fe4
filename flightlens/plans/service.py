"""The collector as it runs through a day: store what arrives, drop what has expired."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.config import RETENTION_S
from flightlens.functions.time import utc_hour
from flightlens.operators.validity import airborne_only, within_bbox
from flightlens.plans.common import open_log, vectors
from flightlens.plans.legacy import legacy
from flightlens.session import work_path
from flightlens.sinks.tables import append_positions, path_exists, prune_history, read_stored, write_table
from flightlens.sources.legacy import upgrade_legacy_positions
from flightlens.sources.state_vectors import load_state_vectors

HOUR = dt.timedelta(hours=1)


def ingest_service_day(spark: SparkSession, data_dir: str, table: str | None = None, log: str | None = None,
                       retention: float = RETENTION_S) -> DataFrame:
    """Ingest the landed vectors hour by hour of arrival, with retention after each hour.

    The positions table starts with the upgraded legacy history, the anomaly log with the landed
    evidence. One row per hour that brought vectors: how many were received and valid, how many
    positions were new, what retention removed, and how many positions are stored then. Running it again
    over the same ``table`` and ``log`` stores only what retention had removed.
    """
    table, log = table or work_path(spark, "positions"), open_log(spark, data_dir, log)
    if not path_exists(spark, table):
        write_table(upgrade_legacy_positions(legacy(spark, data_dir)), table, "last_contact")
    stored = read_stored(spark, table).count()

    landed = vectors(spark, data_dir)
    per_hour = lambda rows, name: rows.groupBy(utc_hour("polled_at").alias("hour")).agg(F.countDistinct("seq").alias(name))
    kept = per_hour(landed.transform(airborne_only).transform(within_bbox), "kept")
    hours = per_hour(landed, "received").join(kept, "hour", "left").select(
        F.unix_seconds("hour").alias("second"), "received", F.coalesce("kept", F.lit(0))).orderBy("second").collect()
    report = []
    for second, received, valid in hours:
        hour = dt.datetime.fromtimestamp(second, dt.timezone.utc)
        arrived = landed.filter((F.col("polled_at") >= F.lit(hour)) & (F.col("polled_at") < F.lit(hour + HOUR)))
        inserted = append_positions(spark, load_state_vectors(arrived), table).count()
        positions_pruned, anomalies_pruned = prune_history(spark, table, log, hour + HOUR, retention)
        stored += inserted - positions_pruned
        report.append((hour, received, valid, inserted, positions_pruned, anomalies_pruned, stored))
    return spark.createDataFrame(report, "hour timestamp, received long, kept long, inserted long, positions_pruned long, "
                                         "anomalies_pruned long, positions_stored long")
