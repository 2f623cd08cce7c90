"""Anchored deduplication within a time window.

Per key, in arrival order, a record is accepted when the key has no anchor
or its event time is more than ``window_ms`` after the anchor; an accepted
record becomes the new anchor, a rejected one leaves it. Because the anchor
only moves on acceptance, a running "time since the previous record" would
reject chains that must be accepted; the rule is sequential.

It is still split into blocks of log positions, so that one very busy key is
spread over many tasks, using one property: before any block, the anchor
``A`` lies in ``[M - W, M]``, where ``M`` is the largest earlier event time
of the key (the anchor is some earlier record's time, and every earlier
record was either accepted or within ``W`` of the anchor, which never
decreases). So the first record accepted in a block is the first one later
than ``A + W``, which can only be one of the block's running maxima with a
time in ``(M, M + W]``, or the first one beyond. The computation runs in
three passes:

1. per ``(key, block)``: for each such possible start, where the chain of
   acceptances inside the block ends (its outgoing anchor);
2. per key, over the small block summaries in order: the incoming anchor
   of every block;
3. per ``(key, block)``: replay the rule from the known incoming anchor.

Passes 1 and 3 see one block at a time; pass 2 sees, per block, only the
records of one window of event time. All passes stream sorted partitions
through ``mapInPandas`` and are exact.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUMMARY = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("blk", T.LongType()),
        T.StructField("starts", T.ArrayType(T.LongType())),
        T.StructField("ends", T.ArrayType(T.LongType())),
    ]
)
_INCOMING = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("blk", T.LongType()),
        T.StructField("anchor_in", T.LongType()),
    ]
)
_ACCEPTED = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)


def _groups(frames: Iterator[pd.DataFrame], columns: list[str]):
    """Yield ``(key, blk, {column: list})`` for runs of equal (key, blk) in sorted frames."""
    current, acc = None, None
    for pdf in frames:
        if pdf.empty:
            continue
        keys, blks = pdf["key"].tolist(), pdf["blk"].tolist()
        cols = {c: pdf[c].tolist() for c in columns}
        start = 0
        for i in range(len(keys) + 1):
            boundary = i == len(keys) or (i > 0 and (keys[i], blks[i]) != (keys[i - 1], blks[i - 1]))
            if boundary and i > start:
                gid = (keys[start], blks[start])
                part = {c: v[start:i] for c, v in cols.items()}
                if gid == current:
                    for c in columns:
                        acc[c].extend(part[c])
                else:
                    if current is not None:
                        yield current[0], current[1], acc
                    current, acc = gid, part
                start = i
    if current is not None:
        yield current[0], current[1], acc


def _chain_ends(ts: list[int], window_ms: int) -> list[int]:
    """For each record, the time of the last acceptance of the chain that starts there.

    ``nxt(i)`` is the first later record more than ``window_ms`` after ``i``,
    found right to left with a stack of the visible later maxima.
    """
    n = len(ts)
    end = [0] * n
    stack_idx: list[int] = []
    stack_neg_ts: list[int] = []
    for i in range(n - 1, -1, -1):
        threshold = ts[i] + window_ms
        # The stack holds the later records not hidden by a later-or-equal time
        # nearer to i; from bottom to top their times decrease.
        p = bisect.bisect_left(stack_neg_ts, -threshold)
        nxt = stack_idx[p - 1] if p > 0 else None
        end[i] = ts[i] if nxt is None else end[nxt]
        while stack_idx and ts[stack_idx[-1]] <= ts[i]:
            stack_idx.pop()
            stack_neg_ts.pop()
        stack_idx.append(i)
        stack_neg_ts.append(-ts[i])
    return end


def _summarize(window_ms: int, batch_rows: int = 10_000):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        for key, blk, g in _groups(frames, ["ts_ms", "prev_max"]):
            ts, prev = g["ts_ms"], g["prev_max"][0]
            end = _chain_ends(ts, window_ms)
            if prev is None or pd.isna(prev):
                starts, ends = [ts[0]], [end[0]]
            else:
                prev = int(prev)
                starts, ends, running = [], [], None
                for i, t in enumerate(ts):
                    if running is None or t > running:
                        running = t
                        if t > prev:
                            starts.append(t)
                            ends.append(end[i])
                            if t > prev + window_ms:
                                break
            out.append((key, blk, starts, ends))
            if len(out) >= batch_rows:
                yield pd.DataFrame.from_records(out, columns=["key", "blk", "starts", "ends"])
                out = []
        if out:
            yield pd.DataFrame.from_records(out, columns=["key", "blk", "starts", "ends"])

    return run


def _incoming(window_ms: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, anchor = object(), None
        for pdf in frames:
            out = []
            for key, blk, starts, ends in zip(pdf["key"], pdf["blk"], pdf["starts"], pdf["ends"]):
                if key != current:
                    current, anchor = key, None
                out.append((key, blk, anchor))
                starts, ends = list(starts), list(ends)
                if anchor is None:
                    anchor = ends[0]
                else:
                    p = bisect.bisect_right(starts, anchor + window_ms)
                    if p < len(starts):
                        anchor = ends[p]
            if out:
                yield pd.DataFrame.from_records(out, columns=["key", "blk", "anchor_in"])

    return run


def _replay(window_ms: int, batch_rows: int = 10_000):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for key, _blk, g in _groups(frames, ["log_offset", "value", "ts_ms", "anchor_in"]):
            anchor = g["anchor_in"][0]
            anchor = None if anchor is None or pd.isna(anchor) else int(anchor)
            for off, val, t in zip(g["log_offset"], g["value"], g["ts_ms"]):
                if anchor is None or t - anchor > window_ms:
                    anchor = t
                    rows.append((key, off, val, t))
            if len(rows) >= batch_rows:
                yield pd.DataFrame.from_records(rows, columns=["key", "log_offset", "value", "ts_ms"])
                rows = []
        if rows:
            yield pd.DataFrame.from_records(rows, columns=["key", "log_offset", "value", "ts_ms"])

    return run


def accepted_records(
    df: DataFrame,
    window_ms: int = 600_000,
    key: str = "key",
    order: str = "log_offset",
    ts: str = "ts",
    value: str = "value",
    block_size: int = 1 << 16,
) -> DataFrame:
    """Records accepted by the anchored rule (null values included), with
    columns ``key, log_offset, value, ts``. Records with a null key are dropped.
    """
    staged = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"),
        F.col(order).alias("log_offset"),
        F.col(value).cast("string").alias("value"),
        F.unix_millis(F.col(ts)).alias("ts_ms"),
        F.floor(F.col(order) / F.lit(block_size)).alias("blk"),
    )
    earlier = Window.partitionBy("key").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = staged.groupBy("key", "blk").agg(F.max("ts_ms").alias("blk_max"))
    blocks = blocks.select(F.col("key").alias("_k"), F.col("blk").alias("_b"), F.max("blk_max").over(earlier).alias("prev_max"))

    def by_block(frame: DataFrame, extra: DataFrame) -> DataFrame:
        joined = frame.join(extra, (F.col("key") == F.col("_k")) & (F.col("blk") == F.col("_b")), "inner").drop("_k", "_b")
        return joined.repartition("key", "blk").sortWithinPartitions("key", "blk", "log_offset")

    summaries = by_block(staged, blocks).select("key", "blk", "log_offset", "ts_ms", "prev_max").mapInPandas(
        _summarize(window_ms), _SUMMARY
    )
    incoming = (
        summaries.repartition("key").sortWithinPartitions("key", "blk").mapInPandas(_incoming(window_ms), _INCOMING)
    )
    incoming = incoming.select(F.col("key").alias("_k"), F.col("blk").alias("_b"), "anchor_in")
    accepted = by_block(staged, incoming).select("key", "blk", "log_offset", "value", "ts_ms", "anchor_in").mapInPandas(
        _replay(window_ms), _ACCEPTED
    )
    return accepted.select("key", "log_offset", "value", F.timestamp_millis("ts_ms").alias("ts"))


def dedup(df: DataFrame, window_ms: int = 600_000, **cols: str) -> DataFrame:
    """Emitted records: accepted ones with a non-null value."""
    return accepted_records(df, window_ms, **cols).where(F.col("value").isNotNull())


def surviving_anchors(accepted: DataFrame, now: DataFrame, ttl_ms: int = 600_000) -> DataFrame:
    """Anchors kept by eviction at time ``now`` (a one-row frame with column ``now``).

    The anchor of a key is its last accepted record's time, which is also its
    latest, since each acceptance moves forward by more than the window.
    """
    anchors = accepted.groupBy("key").agg(F.max("ts").alias("anchor"))
    age = F.unix_millis("now") - F.unix_millis("anchor")
    # ``now`` is an ungrouped aggregate: exactly one row, safe to broadcast.
    return (
        anchors.join(F.broadcast(now), how="inner", on=F.lit(True))
        .where(age <= ttl_ms)
        .select("key", "anchor", age.alias("age_ms"))
    )
