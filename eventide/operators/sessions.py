"""Gap-based sessions per key.

A session is a maximal run of a key's events, in event-time order, where
consecutive events are at most ``gap_ms`` apart (a gap of exactly ``gap_ms``
still merges). The session ends at its last event; the gap is not added.

Sessions are found with two running scans per key instead of one sort of a
whole key: the previous event time decides whether an event starts a new
session, and the latest start carried forward names the session. Both scans
are blocked by event time, so a very busy key (a crawler) is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import ScanSpec, prefix_scan, time_block


def sessionize(
    df: DataFrame,
    key: str = "key",
    ts: str = "ts",
    tiebreak: str = "log_offset",
    gap_ms: int = 5000,
    block_ms: int | None = 60_000,
) -> DataFrame:
    """Add ``session_start`` (timestamp) and ``session_count`` (events so far in it).

    Events are taken in ``(ts, tiebreak)`` order within each key.
    """
    order = [ts, tiebreak]
    block = time_block(ts, block_ms) if block_ms else None
    first = prefix_scan(
        df,
        [key],
        order,
        [
            ScanSpec("_prev_ts", "max", F.col(ts), inclusive=False),
            ScanSpec("_seen", "sum", F.lit(1), inclusive=True),
        ],
        block=block,
    )
    gap = F.unix_millis(F.col(ts)) - F.unix_millis(F.col("_prev_ts"))
    flagged = first.withColumn("_is_start", F.col("_prev_ts").isNull() | (gap > F.lit(gap_ms)))
    start_marker = F.when(F.col("_is_start"), F.struct(F.col(ts).alias("t"), F.col("_seen").alias("n")))
    second = prefix_scan(
        flagged, [key], order, [ScanSpec("_start", "max", start_marker, inclusive=True)], block=block
    )
    return second.select(
        *[c for c in df.columns],
        F.col("_start.t").alias("session_start"),
        (F.col("_seen") - F.col("_start.n") + F.lit(1)).alias("session_count"),
    )


def session_summaries(sessioned: DataFrame, key: str = "key", ts: str = "ts") -> DataFrame:
    """One row per session: key, session_start, session_end, count."""
    return sessioned.groupBy(key, "session_start").agg(
        F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("count")
    )
