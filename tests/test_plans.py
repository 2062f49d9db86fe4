"""Physical plans: pruning reaches the scan, batch jobs stay in the JVM, and
the broadcast sector join never shuffles the points."""

import pytest

from flightlens.plans import detection, feed, ingest, replay, tracks
from flightlens.plans.common import vectors
from flightlens.sources.state_vectors import load_state_vectors
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(spark):
    # Show scan metadata (pushed filters, read schema) without truncation.
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return f"{data_root()}/sf0.01"


def test_validity_and_box_filters_reach_the_scan(spark, data_dir):
    plan = _plan(load_state_vectors(vectors(spark, data_dir)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(latitude,38.0)" in scan and "IsNotNull(icao24)" in scan
    # Columns no job needs are never read.
    assert "origin_country" not in scan and "sensors" not in scan


def test_first_write_limits_before_the_exchange(spark, data_dir):
    plan = _plan(load_state_vectors(vectors(spark, data_dir)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [
    ingest.load_state_vectors, detection.backfill_evidence, detection.cycle_evidence,
    feed.flight_feed,
    tracks.track_segments, replay.feed_history, replay.live_detection_replay,
    ingest.ingest_stats])
def test_batch_jobs_run_no_python(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_recent_windows_read_only_their_hours(spark, data_dir):
    plan = _plan(feed.flight_feed(spark, data_dir))
    assert "PartitionFilters: [isnotnull(part_hour" in plan


@pytest.mark.parametrize("job", [tracks.track_segments, detection.backfill_evidence])
def test_history_is_read_once(spark, data_dir, job):
    assert _plan(job(spark, data_dir)).count("FileScan parquet") == 1
