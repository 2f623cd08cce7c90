"""Event-time windows over keyed records, in batch form.

Window bounds are epoch-aligned in milliseconds. A record is *admitted* to a
window unless the window's end plus grace is at or before the record's stream
time (see :mod:`eventide.operators.streamtime`). Three emit modes exist:

* changes: one row per admitted record with the window's count so far;
* final: one row per window once the stream time reaches end plus grace;
* labels: every record marked admitted or late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.streamtime import DEFAULT_PARTITION, partition_high_water


def epoch_ms(ts: str | Column = "ts") -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c)


def tumbling_start_ms(ts: str | Column, size_ms: int) -> Column:
    return F.floor(epoch_ms(ts) / F.lit(size_ms)) * F.lit(size_ms)


def hopping_starts_ms(ts: str | Column, size_ms: int, step_ms: int) -> Column:
    """Array of the starts ``s`` (multiples of ``step_ms``, ``s >= 0``) with s <= ts < s + size."""
    t = epoch_ms(ts)
    last = F.floor(t / F.lit(step_ms)) * F.lit(step_ms)
    n = -(-size_ms // step_ms)
    starts = F.array(*[last - F.lit(k * step_ms) for k in range(n)])
    return F.filter(starts, lambda s: (s >= 0) & (t < s + F.lit(size_ms)))


def ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def utc_hour(ts: str | Column = "ts") -> Column:
    """Start of the UTC hour of ``ts``, whatever the session time zone."""
    return F.timestamp_millis(F.floor(epoch_ms(ts) / F.lit(3_600_000)) * F.lit(3_600_000))


def utc_date(ts: str | Column = "ts") -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_ms(ts) / F.lit(86_400_000)).cast("int"))


def assign_tumbling(df: DataFrame, size_ms: int, ts: str = "ts", out: str = "window_start_ms") -> DataFrame:
    return df.withColumn(out, tumbling_start_ms(ts, size_ms))


def assign_hopping(df: DataFrame, size_ms: int, step_ms: int, ts: str = "ts", out: str = "window_start_ms") -> DataFrame:
    """One row per (record, window): each record lands in size/step windows."""
    return df.withColumn(out, F.explode(hopping_starts_ms(ts, size_ms, step_ms)))


def admitted(window_start_ms: str, size_ms: int, grace_ms: int = 0, stream_time: str = "stream_time") -> Column:
    """True unless window end + grace <= stream time (a first record is always admitted)."""
    end = F.col(window_start_ms) + F.lit(size_ms + grace_ms)
    st = epoch_ms(stream_time)
    return st.isNull() | (end > st)


def window_changes(
    df: DataFrame,
    key: str = "key",
    window_start_ms: str = "window_start_ms",
    order: str = "log_offset",
    name: str = "count",
) -> DataFrame:
    """Running count per (key, window) in arrival order, one row per admitted record.

    A window partition is bounded by the window's span of event time, so a
    plain window function is used here.
    """
    w = Window.partitionBy(key, window_start_ms).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.count(F.lit(1)).over(w))


def final_window_counts(
    admitted_rows: DataFrame,
    all_rows: DataFrame,
    size_ms: int,
    grace_ms: int = 0,
    key: str = "key",
    window_start_ms: str = "window_start_ms",
    partition: Sequence[str] = DEFAULT_PARTITION,
    ts: str = "ts",
) -> DataFrame:
    """Counts of windows that closed: their partition's stream time reached end + grace.

    A window with an admitted record closes exactly when some later record of
    its partition has ``ts >= end + grace``; since every record before the
    first admitted one had a smaller timestamp, that is the same as the
    partition's final high-water mark reaching ``end + grace``. The
    per-window partial counts are combined map-side; the high-water table has
    one row per log partition.
    """
    counts = admitted_rows.groupBy(*partition, key, window_start_ms).agg(F.count(F.lit(1)).alias("count"))
    return closed_windows(counts, all_rows, size_ms, grace_ms, key, window_start_ms, partition, ts)


def closed_windows(
    counts: DataFrame,
    all_rows: DataFrame,
    size_ms: int,
    grace_ms: int = 0,
    key: str = "key",
    window_start_ms: str = "window_start_ms",
    partition: Sequence[str] = DEFAULT_PARTITION,
    ts: str = "ts",
) -> DataFrame:
    """Keep the per-window ``counts`` whose partition high-water mark reached end + grace."""
    high = partition_high_water(all_rows, partition, ts).withColumn("_hw_ms", epoch_ms("high_water"))
    closed = counts.join(high, list(partition), "inner").where(
        F.col(window_start_ms) + F.lit(size_ms + grace_ms) <= F.col("_hw_ms")
    )
    return closed.select(key, window_start_ms, "count")
