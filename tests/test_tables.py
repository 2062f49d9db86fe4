"""Idempotent appends, retention and the legacy upgrade."""

import datetime as dt

from pyspark.sql import functions as F

from flightlens.functions.time import epoch_to_timestamp, utc
from flightlens.operators.validity import airborne_only, within_bbox
from flightlens.plans import common, detection, feed, ingest, legacy, service
from flightlens.sinks.tables import append_anomalies, append_positions, prune_history, prune_table, read_stored, write_table
from flightlens.sources.legacy import upgrade_legacy_positions
from flightlens.sources.state_vectors import load_state_vectors
from tests.conftest import data_root

SCHEMA = ("seq long, icao24 string, callsign string, velocity double, heading double, "
          "last_contact timestamp, longitude double, latitude double")
T0 = utc(2026, 3, 2, 5, 59, 59)


def _pos(spark, rows):
    """Positions made up for the test."""
    return spark.createDataFrame(
        [(i, a, None, v, None, T0 + dt.timedelta(seconds=s), -74.0, 40.0) for i, a, s, v in rows],
        SCHEMA)


def test_append_twice_equals_once(spark, scratch_dir):
    path = f"{scratch_dir}/positions"
    batch = _pos(spark, [(1, "a", 0, 100.0), (2, "a", 1, 110.0), (3, "b", 3600, None)])
    assert append_positions(spark, batch, path).count() == 3
    assert append_positions(spark, batch, path).count() == 0
    replay = _pos(spark, [(9, "a", 0, 300.0), (10, "c", 5, 1.0)])
    new = append_positions(spark, replay, path).collect()
    assert [r.icao24 for r in new] == ["c"]
    stored = spark.read.parquet(path)
    assert stored.count() == 4 and stored.filter("icao24 = 'a' AND velocity = 300").count() == 0


def test_empty_batch_is_a_no_op(spark, scratch_dir):
    path = f"{scratch_dir}/positions"
    append_positions(spark, _pos(spark, [(1, "a", 0, 1.0)]), path)
    assert append_positions(spark, _pos(spark, []), path).count() == 0


def test_prefix_then_rest_equals_all(spark):
    """Loading the vectors polled before a split and appending the rest gives
    exactly the positions of loading everything at once."""
    data_dir = f"{data_root()}/sf0.01"
    v = common.vectors(spark, data_dir)
    split = F.lit(ingest.APPEND_SPLIT).cast("timestamp")
    stored = load_state_vectors(v.filter(F.col("polled_at") < split))
    appended = ingest.append_positions(spark, data_dir)
    combined = stored.unionByName(appended)
    everything = load_state_vectors(v)
    assert combined.exceptAll(everything).count() == 0
    assert everything.exceptAll(combined).count() == 0


def test_anomaly_append_stamps_and_never_changes(spark, scratch_dir):
    path = f"{scratch_dir}/anomalies"
    ev = spark.createDataFrame(
        [("a", "X", 1.0, 50.0, 49.0, 10.0, 4.9, 2.0, T0, T0 + dt.timedelta(seconds=10))],
        "icao24 string, callsign string, prev_velocity double, new_velocity double, "
        "delta_v double, time_gap_seconds double, implied_accel double, threshold double, "
        "prev_contact timestamp, last_contact timestamp")
    first = append_anomalies(spark, ev, path, utc(2026, 3, 3)).collect()
    assert len(first) == 1 and first[0].detected_at.year == 2026
    changed = ev.withColumn("implied_accel", F.lit(9.9))
    assert append_anomalies(spark, changed, path, utc(2026, 3, 4)).count() == 0
    assert spark.read.parquet(path).first().implied_accel == 4.9


def test_retention_keeps_the_cutoff_row_and_takes_effect(spark, scratch_dir):
    table, log = f"{scratch_dir}/p", f"{scratch_dir}/a"
    write_table(_pos(spark, [(1, "a", 0, 1.0), (2, "a", 1, 1.0), (3, "a", 7200, 1.0)]), table, "last_contact")
    write_table(spark.createDataFrame([("a", T0), ("b", T0 + dt.timedelta(seconds=1))],
                                      "icao24 string, detected_at timestamp"), log, "detected_at")
    as_of = T0 + dt.timedelta(seconds=1) + dt.timedelta(hours=24)
    assert prune_history(spark, table, log, as_of) == (1, 1)
    assert sorted(r.seq for r in read_stored(spark, table).collect()) == [2, 3]
    assert [r.icao24 for r in read_stored(spark, log).collect()] == ["b"]
    assert prune_history(spark, table, log, as_of) == (0, 0)

    # A removed key may be stored again, until retention runs again; stored keys still block repeats.
    late = _pos(spark, [(9, "a", 0, 5.0), (10, "a", 1, 5.0)])
    assert [r.seq for r in append_positions(spark, late, table).collect()] == [9]
    assert append_positions(spark, late, table).count() == 0
    assert sorted(r.seq for r in read_stored(spark, table).collect()) == [2, 3, 9]
    assert prune_history(spark, table, log, as_of + dt.timedelta(hours=1)) == (2, 1)
    assert [r.seq for r in read_stored(spark, table).collect()] == [3]
    assert prune_history(spark, table, log, as_of) == (0, 0)


def test_interrupted_retention_changes_nothing(spark, scratch_dir):
    table = f"{scratch_dir}/p"
    rows = _pos(spark, [(1, "a", 0, 1.0), (2, "a", 1, 1.0)])
    write_table(rows, table, "last_contact")
    prune_table(spark, table, "last_contact", T0 + dt.timedelta(seconds=1))
    # Survivors that were written without the note that makes them visible.
    rows.withColumn("part_hour", F.lit(0)).write.partitionBy("part_hour").parquet(f"{table}/generation=gstopped")
    assert [r.seq for r in read_stored(spark, table).collect()] == [2]


def test_retention_job_removes_nothing_the_second_time(spark, scratch_dir):
    tables = f"{data_root()}/sf0.001", f"{scratch_dir}/p", f"{scratch_dir}/a"
    first, second = feed.prune_history(spark, *tables).first(), feed.prune_history(spark, *tables).first()
    assert first.positions_pruned > 0 and tuple(second) == (0, 0)


def walk_service_day(vectors, legacy, events):
    """The service day row by row: a set of stored keys, hour after hour."""
    stored, log, day = set(legacy), list(events), dt.timedelta(hours=24)
    arrivals = {}
    for polled, seq, key in vectors:
        arrivals.setdefault(polled.replace(minute=0, second=0, microsecond=0), {})[seq] = key
    for hour, rows in sorted(arrivals.items()):
        valid = {key for key in rows.values() if key}
        new, cutoff = valid - stored, hour + dt.timedelta(hours=1) - day
        stored |= new
        gone, old = {k for k in stored if k[1] < cutoff}, [e for e in log if e < cutoff]
        stored, log = stored - gone, [e for e in log if e >= cutoff]
        yield hour, len(rows), sum(1 for k in rows.values() if k), len(new), len(gone), len(old), len(stored)


def test_service_day_equals_a_walk_over_the_rows(spark, scratch_dir):
    data_dir = f"{data_root()}/sf0.001"
    rows = common.vectors(spark, data_dir)
    valid = rows.transform(airborne_only).transform(within_bbox).select("seq").distinct().withColumn("valid", F.lit(True))
    arrived = rows.join(valid, "seq", "left").select(
        "polled_at", "seq", "valid", "icao24", epoch_to_timestamp("last_contact").alias("at")).collect()
    vectors = [(r.polled_at, r.seq, (r.icao24, r.at) if r.valid else None) for r in arrived]
    old = [(r.icao24, r.last_contact) for r in legacy.upgrade_legacy_positions(spark, data_dir).collect()]
    events = [r.detected_at for r in common.anomaly_log(spark, data_dir).collect()]
    table = f"{scratch_dir}/p"
    found = service.ingest_service_day(spark, data_dir, table).orderBy("hour").collect()
    assert list(map(tuple, found)) == list(walk_service_day(vectors, old, events))
    assert read_stored(spark, table).count() == found[-1].positions_stored


def test_legacy_upgrade_is_idempotent_and_reads_utc(spark):
    legacy = spark.createDataFrame(
        [(1, "a", " X ", 1.0, None, dt.datetime(2026, 3, 1, 10), -74.0, 40.0),
         (2, "a", "Y", 2.0, None, dt.datetime(2026, 3, 1, 10), -74.0, 40.0),
         (3, "b", None, None, None, dt.datetime(2026, 3, 1, 11), -80.0, 10.0)],
        "id long, icao24 string, callsign string, velocity double, heading double, "
        "last_contact timestamp_ntz, longitude double, latitude double")
    once = upgrade_legacy_positions(legacy)
    rows = {r.icao24: r for r in once.collect()}
    assert rows["a"].seq == 1 and rows["a"].callsign == " X " and rows["b"].longitude == -80.0
    assert once.select(F.unix_seconds("last_contact")).orderBy(F.lit(1)).first()[0] in (
        1772359200, 1772362800)
    twice = upgrade_legacy_positions(once)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_vectors_landed_later_appear_in_the_next_query(spark, scratch_dir):
    rows = spark.read.parquet(f"{data_root()}/sf0.001/state_vectors.parquet")
    landed = f"{scratch_dir}/state_vectors.parquet"
    rows.filter("seq % 2 = 0").write.parquet(landed)
    before = common.positions(spark, scratch_dir).count()
    rows.filter("seq % 2 = 1").write.mode("append").parquet(landed)
    assert before < common.positions(spark, scratch_dir).count() == load_state_vectors(rows).count()


def test_stored_sector_code_wins_over_a_later_outline(spark, scratch_dir):
    schema = "sector_id long, code string, name string, wkt string"
    shape = "POLYGON((0 0, 1 0, 1 1, 0 0))"
    common.store_sectors(spark, spark.createDataFrame([(5, "A", "first", shape)], schema), scratch_dir)
    common.store_sectors(spark, spark.createDataFrame([(1, "A", "later", shape), (2, "B", "new", shape)], schema), scratch_dir)
    assert {(r.code, r.name) for r in spark.read.parquet(f"{scratch_dir}/sectors").collect()} == {("A", "first"), ("B", "new")}


def test_detection_jobs_add_nothing_to_their_log_the_second_time(spark, scratch_dir):
    data_dir, log = f"{data_root()}/sf0.01", f"{scratch_dir}/log"
    new = detection.append_anomalies(spark, data_dir, log).count()
    landed = common.anomaly_log(spark, data_dir).count()
    assert new > 0 and spark.read.parquet(log).count() == landed + new
    assert detection.append_anomalies(spark, data_dir, log).count() == 0
    detection.detect_anomalies_backfill(spark, data_dir, log)
    detection.detect_anomalies_cycle(spark, data_dir, log)
    assert spark.read.parquet(log).count() == landed + new


def test_loading_twice_adds_no_rows(spark, scratch_dir):
    data_dir, table = f"{data_root()}/sf0.001", f"{scratch_dir}/positions"
    once = ingest.load_state_vectors(spark, data_dir, table).count()
    assert once > 0 and ingest.load_state_vectors(spark, data_dir, table).count() == once
