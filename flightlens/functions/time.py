"""Time expressions. They work on epoch values, so results do not depend on
the session time zone; jobs still run the session in UTC for formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds whose microseconds still fit a timestamp's 64 bits.
_MAX_EPOCH_S = (2 ** 63 - 1) // 1_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_to_timestamp(col: Column | str) -> Column:
    """UTC timestamp of epoch seconds, far past and future included; only values that no
    timestamp can hold are null."""
    c = _c(col)
    return F.when(c.between(-_MAX_EPOCH_S, _MAX_EPOCH_S), F.timestamp_seconds(c))


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Exact seconds from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1_000_000.0)


def floor_to(col: Column | str, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the epoch (UTC)."""
    micros = F.unix_micros(_c(col))
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(micros / F.lit(step)).cast("long") * F.lit(step))


def utc_hour(col: Column | str) -> Column:
    """Timestamp truncated to the UTC hour."""
    return floor_to(col, 3600)


def epoch_hour(col: Column | str) -> Column:
    """Hours since the epoch, the partition value of time-partitioned tables."""
    return F.floor(F.unix_micros(_c(col)) / F.lit(3_600_000_000)).cast("long")


def minus_seconds(ts: dt.datetime | Column, seconds: float) -> Column:
    """``ts - seconds`` as a timestamp column."""
    base = F.lit(ts) if isinstance(ts, dt.datetime) else ts
    return F.timestamp_micros(F.unix_micros(base) - F.lit(int(round(seconds * 1_000_000))))


def iso_utc(col: Column | str) -> Column:
    """ISO-8601 text ending in ``+00:00``, with six fraction digits only when
    the fraction is non-zero (the session time zone must be UTC)."""
    c = _c(col)
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ssxxx")
    frac = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.when(c.isNull(), F.lit(None)).when(
        F.pmod(F.unix_micros(c), F.lit(1_000_000)) == 0, whole).otherwise(frac)


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0,
        second: int = 0) -> dt.datetime:
    """A timezone-aware UTC datetime, for job parameters."""
    return dt.datetime(year, month, day, hour, minute, second, tzinfo=dt.timezone.utc)
