"""Streaming jobs agree with their batch forms and survive restarts."""

import datetime as dt

from pyspark.sql import functions as F

from flightlens.functions.time import utc
from flightlens.operators.kinematics import anomaly_alerts, detect_anomalies
from flightlens.plans import common
from flightlens.sources.state_vectors import load_state_vectors
from flightlens.streaming.detection import start_detection_stream
from tests.conftest import data_root


def _land_in_parts(df, folder, key, parts):
    """Write ``df`` as several files ordered by ``key``, one per landing."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        (df.filter((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
         .coalesce(1).write.parquet(f"{folder}/part={i:03d}"))


def test_detection_stream_in_order_equals_batch(spark, scratch_dir):
    """In-order input: the stream flags exactly the backfill's observations."""
    t0 = utc(2026, 3, 2, 10)
    rows = []
    for k, (s, v) in enumerate([(0, 100.0), (10, 150.0), (20, 150.0), (30, 100.0), (40, None),
                                (50, 160.0), (200, 100.0), (210, 300.0)]):
        rows.append((k, t0 + dt.timedelta(seconds=s + 1), "abc123", "CS1",
                     int((t0 + dt.timedelta(seconds=s)).timestamp()), -74.0, 40.0, False, v, 0.0))
    schema = ("seq long, polled_at timestamp, icao24 string, callsign string, last_contact long, "
              "longitude double, latitude double, on_ground boolean, velocity double, heading double")
    vec = spark.createDataFrame(rows, schema)
    landed = f"{scratch_dir}/vectors"
    for i in range(0, len(rows), 3):
        spark.createDataFrame(rows[i:i + 3], schema).coalesce(1).write.parquet(f"{landed}/part={i:03d}")
    stream = (spark.readStream.schema(spark.read.parquet(landed).schema)
              .option("maxFilesPerTrigger", 1).parquet(landed))
    log = f"{scratch_dir}/log"
    start_detection_stream(spark, stream, log, f"{scratch_dir}/ckpt").awaitTermination()
    got = sorted((r.last_contact, r.implied_accel) for r in spark.read.parquet(log).collect())
    expected = sorted((r.last_contact, r.implied_accel)
                      for r in detect_anomalies(load_state_vectors(vec)).collect())
    assert got == expected and len(got) == 4


def _vectors(rows):
    return [(k, p, "abc123" if a is None else a, "CS1", lc, -74.0, 40.0, False, v, 0.0)
            for k, (p, a, lc, v) in enumerate(rows)]


VECTOR_SCHEMA = ("seq long, polled_at timestamp, icao24 string, callsign string, last_contact long, "
                 "longitude double, latitude double, on_ground boolean, velocity double, heading double")


def test_detection_stream_survives_a_restart_and_emits_once(spark, scratch_dir):
    t0 = utc(2026, 3, 2, 10)
    base = int(t0.timestamp())

    def at(s):
        return t0 + dt.timedelta(seconds=s + 1)

    first = _vectors([(at(0), None, base, 100.0), (at(10), None, base + 10, 150.0),
                      (at(20), None, base + 20, 150.0)])
    # After the restart: a landed copy of an earlier poll (made up for the test),
    # then the rest of the track.
    second = [(r[0] + 100, *r[1:]) for r in first[1:2]] + [
        (10, at(30), "abc123", "CS1", base + 30, -74.0, 40.0, False, 100.0, 0.0),
        (11, at(40), "abc123", "CS1", base + 40, -74.0, 40.0, False, 101.0, 0.0)]
    landed, log, ckpt = f"{scratch_dir}/vectors", f"{scratch_dir}/log", f"{scratch_dir}/ckpt"
    spark.createDataFrame(first, VECTOR_SCHEMA).coalesce(1).write.parquet(f"{landed}/part=0")
    schema = spark.read.parquet(landed).schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landed)
        start_detection_stream(spark, stream, log, ckpt).awaitTermination()

    run()
    assert spark.read.parquet(log).count() == 1
    spark.createDataFrame(second, VECTOR_SCHEMA).coalesce(1).write.parquet(f"{landed}/part=1")
    run()
    got = sorted((r.last_contact, r.implied_accel) for r in spark.read.parquet(log).collect())
    assert [a for _, a in got] == [5.0, 5.0]


def test_feed_stream_change_log_matches_the_batch_feed(spark, scratch_dir):
    from flightlens.operators.feed import flight_feed
    from flightlens.plans.common import sector_grid
    from flightlens.streaming.feed import start_feed_stream

    t0 = utc(2026, 3, 2, 10)
    base = int(t0.timestamp())
    polls = [  # (poll second, [(icao24, last_contact second, velocity)])
        (10, [("aaa", 5, 100.0), ("bbb", 8, 90.0)]),
        (30, [("aaa", 25, 101.0)]),
        (60, [("aaa", 55, 102.0), ("ccc", 58, 50.0)])]
    landed = f"{scratch_dir}/vectors"
    seq = 0
    for i, (p, rows) in enumerate(polls):
        out = []
        for a, lc, v in rows:
            out.append((seq, t0 + dt.timedelta(seconds=p), a, "CS", base + lc, -74.0, 40.0, False, v, 0.0))
            seq += 1
        spark.createDataFrame(out, VECTOR_SCHEMA).coalesce(1).write.parquet(f"{landed}/part={i}")
    data_dir = f"{data_root()}/sf0.001"
    anomalies = common.anomaly_log(spark, data_dir)
    secs = sector_grid(spark, data_dir)
    stream = (spark.readStream.schema(spark.read.parquet(landed).schema)
              .option("maxFilesPerTrigger", 1).parquet(landed))
    work = f"{scratch_dir}/feed"
    start_feed_stream(spark, stream, lambda: anomalies, secs, f"{scratch_dir}/positions", work).awaitTermination()
    changes = {(r.batch_id, r.icao24): r.status for r in spark.read.parquet(f"{work}/changes").collect()}
    assert changes == {(0, "aaa"): "added", (0, "bbb"): "added",
                       (1, "aaa"): "kept", (1, "bbb"): "kept",
                       (2, "aaa"): "kept", (2, "bbb"): "removed", (2, "ccc"): "added"}
    vec = spark.read.parquet(landed)
    last = flight_feed(load_state_vectors(vec), anomalies, secs, t0 + dt.timedelta(seconds=60))
    shown = spark.read.parquet(f"{work}/feed").filter("batch_id = 2").select(*last.columns)
    assert shown.exceptAll(last).count() == 0 and last.exceptAll(shown).count() == 0


def test_feed_shows_anomalies_found_meanwhile_and_a_retry_changes_nothing(spark, scratch_dir):
    from flightlens.streaming.feed import refresh_batch

    t0 = utc(2026, 3, 2, 10)
    log, work, secs = f"{scratch_dir}/log", f"{scratch_dir}/feed", common.sector_grid(spark, f"{data_root()}/sf0.001")
    event = common.anomaly_log(spark, f"{data_root()}/sf0.001").limit(1).withColumn("icao24", F.lit("abc123"))
    event.limit(0).write.parquet(log)

    def refresh(n):
        rows = [(n, t0 + dt.timedelta(seconds=10 * n), "abc123", "CS", int(t0.timestamp()) + 10 * n - 2, -74.0, 40.0, False, 90.0, 0.0)]
        refresh_batch(spark, spark.createDataFrame(rows, VECTOR_SCHEMA), n, f"{scratch_dir}/positions",
                      lambda: spark.read.parquet(log), secs, work)
        return spark.read.parquet(f"{work}/feed").filter(F.col("batch_id") == n).first().is_anomaly

    assert refresh(1) is False
    event.withColumn("detected_at", F.lit(t0 + dt.timedelta(seconds=15))).write.mode("append").parquet(log)
    assert refresh(2) is True and refresh(2) is True
    changes = spark.read.parquet(f"{work}/changes").orderBy("batch_id").collect()
    assert [(r.batch_id, r.status) for r in changes] == [(1, "added"), (2, "kept")]


def test_detection_keeps_the_first_write_of_a_busy_address(spark, scratch_dir):
    """One trigger with more rows of an address than an Arrow chunk holds, shuffled, repeats included."""
    import random
    rng, t0 = random.Random(3), utc(2026, 3, 2, 10)
    base = int(t0.timestamp())
    rows = [(seq, t0 + dt.timedelta(hours=2), "abc123", "CS1", base + rng.randint(0, 6_000), -74.0, 40.0, False, float(rng.randint(80, 120)), 0.0)
            for seq in range(15_000)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/vectors")
    stream = spark.readStream.schema(VECTOR_SCHEMA).parquet(f"{scratch_dir}/vectors")
    start_detection_stream(spark, stream, f"{scratch_dir}/log", f"{scratch_dir}/ckpt").awaitTermination()
    wanted = detect_anomalies(load_state_vectors(spark.createDataFrame(rows, VECTOR_SCHEMA)))
    found = spark.read.parquet(f"{scratch_dir}/log").select(*wanted.columns)
    assert wanted.count() == found.count() > 100 and found.exceptAll(wanted).count() == 0
