"""Streaming counts of tower pings in overlapping windows, one update for every ping.

The state is one stored row for each log partition (its stream time) and one for each
open window of a tower. Within a micro-batch, counts are computed like in the batch
job and continue from the stored ones, so a busy tower is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.streamtime import partition_high_water, with_stream_time
from eventide.operators.windows import assign_hopping, epoch_ms, ms_to_ts
from eventide.sinks.batches import BatchTables, run_batches, unseen_records
from eventide.streaming.exports import exported_stream, run_to_end

LOG = ["topic", "partition_id"]
COUNTED = [*LOG, "key", "window_start_ms"]


def hopping_ping_counts_stream(
    src: DataFrame, output_dir: str, checkpoint_dir: str, size_ms: int = 60_000, step_ms: int = 30_000, output: str = "ping-counts", **kw
) -> StreamingQuery:
    """Each ping's count in every open window that holds it; see ``ping_counts``."""

    def job(tables: BatchTables, records: DataFrame) -> None:
        pings = unseen_records(tables, records).where(F.col("key").isNotNull()).select(*LOG, "log_offset", "key", "ts")
        clocks, open_windows = tables.read_last("stream_times"), tables.read_last("open_windows")
        reached = partition_high_water(pings, name="reached")
        clocked = with_stream_time(pings)
        if clocks is not None:
            reached = partition_high_water(reached.unionByName(clocks), ts="reached", name="reached")
            # One row for each log partition.
            clocked = clocked.join(F.broadcast(clocks), LOG, "left").withColumn("stream_time", F.greatest("stream_time", "reached")).drop("reached")
        tables.add("stream_times", reached)
        reached = tables.pending("stream_times")

        windows = assign_hopping(clocked, size_ms, step_ms)
        is_open = F.col("stream_time").isNull() | (F.col("window_start_ms") + size_ms > epoch_ms("stream_time"))
        so_far = Window.partitionBy(*COUNTED).orderBy("log_offset").rowsBetween(Window.unboundedPreceding, 0)
        counted = windows.where(is_open).withColumn("count", F.count("*").over(so_far))
        if open_windows is not None:
            counted = counted.join(open_windows.withColumnRenamed("count", "before"), COUNTED, "left")
            counted = counted.withColumn("count", F.col("count") + F.coalesce("before", F.lit(0))).drop("before")
        tables.add(output, counted.select(*COUNTED, "log_offset", "ts", "count"))

        totals = tables.pending(output).select(*COUNTED, "count")
        totals = totals if open_windows is None else totals.unionByName(open_windows)
        totals = totals.groupBy(*COUNTED).agg(F.max("count").alias("count")).join(F.broadcast(reached), LOG)
        tables.add("open_windows", totals.where(F.col("window_start_ms") + size_ms > epoch_ms("reached")).drop("reached"))

    return run_batches(src, job, output_dir, checkpoint_dir, **kw)


def ping_counts(spark: SparkSession, folder: str, output: str = "ping-counts") -> DataFrame:
    """All updates so far, keyed by ``<tower>@<window start in ms>``."""
    return BatchTables(spark, folder).read(output).select(
        "partition_id",
        "log_offset",
        "key",
        ms_to_ts(F.col("window_start_ms")).alias("window_start"),
        F.concat_ws("@", "key", F.col("window_start_ms").cast("string")).alias("out_key"),
        "count",
    )


def stream_count_pings_hopping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming hopping-window counts run over the ping export."""
    folder = run_to_end(spark, "stream_count_pings_hopping", exported_stream(spark, base_dir, "sensor_readings"), hopping_ping_counts_stream)
    return ping_counts(spark, folder)
