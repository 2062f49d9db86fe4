"""Comparing Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["state_vectors", "snapshots", "legacy_positions", "anomaly_events", "sectors"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def _flat(c, data_type):
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    return c


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StructType):
            for sub in f.dataType.fields:
                cols.append(_flat(c[sub.name], sub.dataType).alias(f"{f.name}.{sub.name}"))
        else:
            cols.append(_flat(c, f.dataType).alias(f.name))
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    parts = []
    for name, dtype in zip(rel.columns, rel.types):
        if dtype.id == "struct":
            for sub, sub_type in dtype.children:
                parts.append((f'"{name}"."{sub}"', str(sub_type)))
        else:
            parts.append((f'"{name}"', str(dtype)))
    sel = ", ".join(f"epoch_us({e})" if t.startswith("TIMESTAMP") else e for e, t in parts)
    rows = con.sql(f"SELECT {sel} FROM ({sql})").fetchall()
    return list(rel.columns), Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df: DataFrame, data_dir: str, sql: str) -> None:
    names, expected = duck_rows(data_dir, sql)
    assert list(df.columns) == list(names), (df.columns, names)
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
