"""Stream time: the clock that decides when event-time windows close.

The stream time seen by a record is the largest event timestamp among the
records that arrived before it in the same log partition. It only moves
forward, and any key moves it. Windowed operators drop a record whose window
(plus grace) ended at or before its stream time, and emit a final result for
a window once the stream time reaches its end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import ScanSpec, offset_block, prefix_scan

DEFAULT_PARTITION = ("topic", "partition_id")

#: Records that a task sorts, on average at most, however many there are.
TASK_RECORDS = 1 << 18


def with_stream_time(
    df: DataFrame,
    partition: Sequence[str] = DEFAULT_PARTITION,
    order: str = "log_offset",
    ts: str = "ts",
    advances: Column | None = None,
    name: str = "stream_time",
    block_size: int = 1 << 18,
    drop_replays: bool = False,
) -> DataFrame:
    """Add ``name``: max ``ts`` of earlier-arrived records (null for the first).

    ``advances`` limits which records move the clock (all by default). A log
    partition is serial by nature, so the running maximum is computed in
    blocks of ``block_size`` positions and the blocks are stitched together.

    With ``drop_replays`` the input may still hold consumer replays (whole-row
    copies); they are removed inside the same exchange that groups the
    blocks, since copies share their position, which saves a separate
    shuffle of all rows. The records are counted first, so that more of them
    take more tasks instead of larger ones.
    """
    if drop_replays:
        tasks = -(-df.count() // TASK_RECORDS)
        more = [tasks] if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
        df = df.withColumn("_st_block", offset_block(order, block_size))
        df = df.repartition(*more, *partition, "_st_block").distinct()
        block = F.col("_st_block")
    else:
        block = offset_block(order, block_size)
    clock = F.col(ts) if advances is None else F.when(advances, F.col(ts))
    spec = ScanSpec(name, "max", clock, inclusive=False)
    out = prefix_scan(df, partition, [order], [spec], block=block)
    return out.drop("_st_block") if drop_replays else out


def partition_high_water(
    df: DataFrame, partition: Sequence[str] = DEFAULT_PARTITION, ts: str = "ts", name: str = "high_water"
) -> DataFrame:
    """Final stream time of each log partition (one row per partition)."""
    return df.groupBy(*partition).agg(F.max(ts).alias(name))
