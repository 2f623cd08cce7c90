"""Keyed joins between streams and tables.

* ``interval_join``: stream-stream pairs of one key within a time band.
* ``asof_lookup``: each stream record meets the table value in force at its
  position in one merged arrival sequence (a stream-table join).
* ``table_join_changelog``: the changelog of an inner join of two tables.
* ``replicated_lookup``: a left join against a small table copied to every
  task, after checking that it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import ScanSpec, prefix_scan, time_block


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str = "key",
    ts: str = "ts",
    before_ms: int = 10_000,
    after_ms: int = 10_000,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Every (left, right) pair with equal key and ``-before_ms <= r.ts - l.ts <= after_ms``.

    Both sides must already carry distinct column names apart from ``key``;
    the left's ``ts`` column is renamed ``l_ts`` and the right's ``r_ts``.
    The join key includes an event-time bucket: each left row keeps its own
    bucket and each right row is copied to the few buckets its band touches,
    so one busy key is spread over many join partitions, and every pair is
    found exactly once. Null keys never match.
    """
    width = bucket_ms or max(before_ms, after_ms, 1)
    lt = left.withColumnRenamed(ts, "l_ts").withColumn("_lms", F.unix_millis("l_ts"))
    rt = right.withColumnRenamed(ts, "r_ts").withColumn("_rms", F.unix_millis("r_ts"))
    lt = lt.where(F.col(key).isNotNull()).withColumn("_bucket", F.floor(F.col("_lms") / F.lit(width)))
    lo = F.floor((F.col("_rms") - F.lit(after_ms)) / F.lit(width))
    hi = F.floor((F.col("_rms") + F.lit(before_ms)) / F.lit(width))
    rt = rt.where(F.col(key).isNotNull()).withColumn("_bucket", F.explode(F.sequence(lo, hi)))
    rt = rt.withColumnRenamed(key, "_rkey")
    joined = lt.join(
        rt,
        (F.col(key) == F.col("_rkey")) & (lt["_bucket"] == rt["_bucket"]),
        "inner",
    ).where((F.col("_rms") - F.col("_lms")).between(-before_ms, after_ms))
    return joined.drop("_lms", "_rms", "_bucket", "_rkey")


def asof_lookup(
    stream: DataFrame,
    table: DataFrame,
    key: str = "key",
    ts: str = "ts",
    order: str | Sequence[str] = "log_offset",
    table_value: str = "value",
    out: str = "table_value",
    block_ms: int | None = 60_000,
    also: Sequence[str] = (),
) -> DataFrame:
    """Attach to each stream row the table value in force at its position, and ``also`` other columns of that table row.

    Both inputs form one sequence per key ordered by ``(ts, table first,
    order)``. A table row with a null value deletes the key. The carried
    value is a struct, so a deletion is carried too (a plain
    ``last(ignorenulls)`` would skip it and revive the old value). Later table
    rows never change earlier results. ``out`` is null when nothing is in
    force. Stream rows keep all their columns; table rows are not returned.
    """
    stream_cols = stream.columns
    order = [order] if isinstance(order, str) else list(order)
    s = stream.withColumn("_side", F.lit(1)).withColumn("_tval", F.lit(None).cast("string"))
    t = table.select(
        key, ts, *order, F.col(table_value).cast("string").alias("_tval"), *[F.col(c).alias(f"_also_{c}") for c in also]
    ).withColumn("_side", F.lit(0))
    merged = s.unionByName(t, allowMissingColumns=True)
    marker = F.when(F.col("_side") == 0, F.struct(ts, *order, F.col("_tval").alias("v"), *[f"_also_{c}" for c in also]))
    block = time_block(ts, block_ms) if block_ms else None
    scanned = prefix_scan(
        merged, [key], [ts, "_side", *order], [ScanSpec("_in_force", "max", marker, inclusive=True)], block=block
    )
    found = [F.col(f"_in_force._also_{c}").alias(c) for c in also]
    return scanned.where(F.col("_side") == 1).select(*stream_cols, F.col("_in_force.v").alias(out), *found)


def table_join_changelog(
    changes: DataFrame,
    left_topic: str,
    right_topic: str,
    key: str = "key",
    ts: str = "ts",
    order: str = "log_offset",
    topic: str = "topic",
    value: str = "value",
    block_ms: int | None = 60_000,
) -> DataFrame:
    """Changelog of the inner join of two changelog topics sharing one key space.

    Records of both topics are processed per key in ``(ts, order, topic)``
    order. After a record: when both sides exist, emit ``left|right`` (as
    ``left_value``/``right_value``); when it deleted one side while both
    existed just before, emit a tombstone; otherwise nothing. Returns the
    emitting records with ``left_value``, ``right_value`` and ``joined``.
    """
    rows = changes.where(F.col(key).isNotNull() & F.col(topic).isin(left_topic, right_topic))

    def side(name: str) -> Column:
        return F.when(
            F.col(topic) == F.lit(name),
            F.struct(F.col(ts).alias("t"), F.col(order).alias("o"), F.col(topic).alias("p"), F.col(value).alias("v")),
        )

    block = time_block(ts, block_ms) if block_ms else None
    scanned = prefix_scan(
        rows,
        [key],
        [ts, order, topic],
        [
            ScanSpec("_l_now", "max", side(left_topic), inclusive=True),
            ScanSpec("_r_now", "max", side(right_topic), inclusive=True),
            ScanSpec("_l_before", "max", side(left_topic), inclusive=False),
            ScanSpec("_r_before", "max", side(right_topic), inclusive=False),
        ],
        block=block,
    )
    l_now, r_now = F.col("_l_now.v"), F.col("_r_now.v")
    both_now = l_now.isNotNull() & r_now.isNotNull()
    both_before = F.col("_l_before.v").isNotNull() & F.col("_r_before.v").isNotNull()
    emitted = scanned.where(both_now | both_before)
    return emitted.select(
        *rows.columns,
        F.when(both_now, l_now).alias("left_value"),
        F.when(both_now, r_now).alias("right_value"),
        F.when(both_now, F.concat(l_now, F.lit("|"), r_now)).alias("joined"),
    )


def replicated_lookup(
    stream: DataFrame,
    table: DataFrame,
    stream_key: Column,
    table_key: str,
    max_bytes: int = 256 << 20,
    how: str = "left",
) -> DataFrame:
    """Join ``stream`` to a lookup ``table`` that is copied whole to every task.

    The table is broadcast only after adding up its size (a small job over a
    small table) and finding at most ``max_bytes``; a larger table falls back
    to a shuffle join on the key, which gives the same rows.
    """
    row_bytes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in table.columns]
    size = table.agg(F.sum(sum(row_bytes[1:], row_bytes[0]).cast("bigint"))).first()[0] or 0
    side = F.broadcast(table) if size <= max_bytes else table
    return stream.join(side, stream_key == F.col(table_key), how)
