"""Per-aircraft "previous row" over time, split so no aircraft is one task.

A plain ``lag`` over ``partitionBy(icao24)`` sends all of an aircraft's history
to a single task; a transponder address shared by many transmitters can hold
a large share of all rows. Rows are therefore windowed per aircraft and time
slice, and the first row of every slice takes its predecessor from the last
row of the aircraft's nearest earlier slice. The bridge table has one row per
(aircraft, slice), so it stays small, and joining it on the window's own
partition keys does not shuffle the rows again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SLICE_S = 3600


def _slice_of(order_col: str, slice_seconds: int):
    return F.floor(F.unix_micros(F.col(order_col)) / F.lit(slice_seconds * 1_000_000)).cast("long")


def with_previous(df: DataFrame, entity: str, order_col: str, carry: Sequence[str],
                  slice_seconds: int = DEFAULT_SLICE_S, prefix: str = "prev_",
                  with_next: bool = False) -> DataFrame:
    """Add ``prefix + c`` for every ``c`` in ``carry`` (plus ``order_col``),
    taken from the previous row of the same ``entity`` ordered by ``order_col``
    (a timestamp, unique per entity). With ``with_next``, also add ``next_``
    columns from the following row."""
    cols = list(dict.fromkeys([order_col, *carry]))
    slice_col = _slice_of(order_col, slice_seconds)
    df1 = df.withColumn("_slice", slice_col)
    w = Window.partitionBy(entity, "_slice").orderBy(order_col)
    df1 = df1.withColumn("_pos", F.row_number().over(w))
    if with_next:
        df1 = df1.withColumn("_is_last", F.lead(F.col(order_col)).over(w).isNull())
    for c in cols:
        df1 = df1.withColumn(f"_lag_{c}", F.lag(c).over(w))
        if with_next:
            df1 = df1.withColumn(f"_lead_{c}", F.lead(c).over(w))

    # Per (entity, slice): the values of its first and last row. This is an
    # aggregate of the input, combined on the map side, so only about one row
    # per entity, slice and task is shuffled for it; one max_by / min_by per
    # column keeps fixed-width buffers, so it plans as a hash aggregate.
    order = F.col(order_col)
    per_slice = (df.withColumn("_slice", slice_col).groupBy(entity, "_slice")
                 .agg(*[F.max_by(c, order).alias(f"_last_{c}") for c in cols],
                      *([F.min_by(c, order).alias(f"_first_{c}") for c in cols] if with_next else [])))
    ws = Window.partitionBy(entity).orderBy("_slice")
    bridge = per_slice.select(
        entity, "_slice",
        *[F.lag(f"_last_{c}").over(ws).alias(f"_carry_prev_{c}") for c in cols],
        *([F.lead(f"_first_{c}").over(ws).alias(f"_carry_next_{c}") for c in cols]
          if with_next else []))

    out = df1.join(bridge, [entity, "_slice"], "left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_pos") == 1, F.col(f"_carry_prev_{c}"))
                             .otherwise(F.col(f"_lag_{c}")))
        if with_next:
            out = out.withColumn("next_" + c, F.when(F.col("_is_last"), F.col(f"_carry_next_{c}"))
                                 .otherwise(F.col(f"_lead_{c}")))
    drop = ["_slice", "_pos", *[f"_carry_prev_{c}" for c in cols], *[f"_lag_{c}" for c in cols]]
    if with_next:
        drop += ["_is_last", *[f"_carry_next_{c}" for c in cols], *[f"_lead_{c}" for c in cols]]
    return out.drop(*drop)


def with_recent_previous(df: DataFrame, entity: str, order_col: str, carry: Sequence[str],
                         reach: float, prefix: str = "prev_") -> DataFrame:
    """:func:`with_previous` for a predecessor at most ``reach`` seconds back; an earlier one
    reads as null. Rows near the end of a slice are also dealt to the next slice, so that one
    window over one read of the input finds every predecessor. Adds ``slice`` too, by which
    (with ``entity``) the result is partitioned."""
    cols = list(dict.fromkeys([order_col, *carry]))
    size = max(DEFAULT_SLICE_S, math.ceil(reach))
    micros, reach_micros = F.unix_micros(F.col(order_col)), F.lit(round(reach * 1_000_000))
    own = _slice_of(order_col, size)
    near_end = F.pmod(micros, F.lit(size * 1_000_000)) + reach_micros >= size * 1_000_000
    dealt = df.withColumn("_own", own).withColumn("slice", F.explode(
        F.when(near_end, F.array("_own", F.col("_own") + 1)).otherwise(F.array("_own"))))
    w = Window.partitionBy(entity, "slice").orderBy(order_col)
    lagged = dealt.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols]).filter("slice = _own")
    near = micros - F.unix_micros(F.col(f"_lag_{order_col}")) <= reach_micros
    return lagged.select(*df.columns, "slice", *[F.when(near, F.col(f"_lag_{c}")).alias(prefix + c) for c in cols])


def forward_fill(df: DataFrame, entity: str, order_col: str, value_col: str, out_col: str,
                 slice_seconds: int = DEFAULT_SLICE_S) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` of the same ``entity``
    at or before each row by ``order_col``, computed per time slice with a
    small per-slice bridge (see :func:`with_previous`)."""
    slice_col = _slice_of(order_col, slice_seconds)
    df1 = df.withColumn("_slice", slice_col)
    w = (Window.partitionBy(entity, "_slice").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df1 = df1.withColumn("_fill_in_slice", F.last(value_col, ignorenulls=True).over(w))
    # Every non-empty slice gets a bridge row, even one without a value.
    present = F.when(F.col(value_col).isNotNull(), F.col(order_col))
    per_slice = (df.withColumn("_slice", slice_col).groupBy(entity, "_slice")
                 .agg(F.max_by(F.col(value_col), present).alias("_slice_last")))
    ws = (Window.partitionBy(entity).orderBy("_slice")
          .rowsBetween(Window.unboundedPreceding, -1))
    bridge = per_slice.select(entity, "_slice",
                              F.last("_slice_last", ignorenulls=True).over(ws).alias("_carry"))
    return (df1.join(bridge, [entity, "_slice"], "left")
            .withColumn(out_col, F.coalesce(F.col("_fill_in_slice"), F.col("_carry")))
            .drop("_slice", "_fill_in_slice", "_carry"))
