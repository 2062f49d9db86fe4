"""Poll responses as the collector lands them: one JSON file per poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUMBERED = r"(\d+)\.json(?:\.gz)?$"
_PATH_BITS = 31


def read_poll_files(spark: SparkSession, folder: str, number: str = NUMBERED, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per file anywhere below ``folder``: ``snapshot_id, fetched_at, body``.

    ``fetched_at`` is when the file landed. ``snapshot_id`` is the first group of the pattern
    ``number`` in the file's path; files of one number count as copies of one poll. A file
    without a number gets one that grows with its landing time in seconds, the path deciding
    between files of one second. Bodies are read whole, so a response may span lines; one that is
    cut short is kept for the quarantine. Spark skips files without a byte. With ``stream`` the result is a streaming
    DataFrame of the files as they land.
    """
    reader = spark.readStream if stream else spark.read
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    path, landed = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    arrival = (F.shiftleft(F.unix_seconds(landed), _PATH_BITS)
               + F.pmod(F.xxhash64(path), F.lit(1 << _PATH_BITS)))
    numbered = F.regexp_extract(path, number, 1).try_cast("long")
    return files.select(F.coalesce(numbered, arrival).alias("snapshot_id"), landed.alias("fetched_at"),
                        F.col("value").alias("body"))
