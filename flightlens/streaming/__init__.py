"""Structured Streaming versions of the ingest, detection, feed and alert jobs.

Each job checkpoints its progress; the sinks are idempotent (anti joins on
the observation key, or Spark's exactly-once file sink), so a restart after
a stop neither loses nor repeats rows.
"""
