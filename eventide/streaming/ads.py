"""Streaming join of ad impressions with clicks, and a live campaign report, without a limit on lateness.

Both sides are stored by hour of event time. A micro-batch reads only the hours that
its own records touch, so a record that is days late costs one old hour, not a
wider state. Records may arrive in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.joins import interval_join
from eventide.sinks.batches import BatchTables, run_batches
from eventide.sources.topics import RECORD_ID
from eventide.streaming.exports import exported_stream, run_to_end

HOUR_MS = 3_600_000
SIDES = ("impressions", "clicks")
PAIR_IDS = [f"{side}_{c}" for side in ("left", "right") for c in RECORD_ID]


def _hour(ts: str | Column) -> Column:
    return F.floor(F.unix_millis(ts) / HOUR_MS).cast("int")


def _whole(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "hour")


def _stored(tables: BatchTables, name: str, hours: Sequence[int], like: DataFrame) -> DataFrame:
    rows = tables.read(name)
    return like.limit(0) if rows is None else rows.where(F.col("hour").isin(list(hours))).select(like.columns)


def _named(side: DataFrame, name: str) -> DataFrame:
    return side.select(*[F.col(c).alias(f"{name}_{c}") for c in (*RECORD_ID, "value")], "key", "ts")


def add_pairs(tables: BatchTables, records: DataFrame, band_ms: int, output: str) -> tuple[DataFrame, DataFrame]:
    """Store new impressions and clicks, add their pairs to ``output`` and return (new impressions, new pairs)."""
    records = records.where(F.col("topic").isin(*SIDES) & F.col("key").isNotNull() & F.col("value").isNotNull())
    records = records.select(*RECORD_ID, "key", "value", "ts", _hour("ts").alias("hour")).dropDuplicates(list(RECORD_ID))
    band = F.make_dt_interval(secs=F.lit(band_ms / 1000))
    around = F.explode(F.array_distinct(F.array(_hour(F.col("ts") - band), "hour", _hour(F.col("ts") + band))))
    hours = [r.hour for r in records.select(around.alias("hour")).distinct().collect()]  # hours, not records

    new, old = [], []
    for side in SIDES:
        before = _stored(tables, side, hours, records)
        new.append(records.where(F.col("topic") == side).join(before.select(*RECORD_ID), list(RECORD_ID), "left_anti"))
        old.append(before)
    for side, rows in zip(SIDES, new, strict=True):
        tables.add(side, rows, merge=_whole, partition_by=["hour"])
    new = [tables.pending(side).select(records.columns) for side in SIDES]

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        return interval_join(_named(left, "left"), _named(right, "right"), "key", "ts", band_ms, band_ms)

    pairs = joined(new[0], new[1].unionByName(old[1])).unionByName(joined(old[0], new[1]))
    tables.add(output, pairs.withColumn("hour", _hour("l_ts")), merge=_whole, partition_by=["hour"])
    return new[0], tables.pending(output)


def impression_click_join_stream(
    src: DataFrame, output_dir: str, checkpoint_dir: str, band_ms: int = 10_000, output: str = "attributed-clicks", **kw
) -> StreamingQuery:
    """Pairs of an impression and a click of the same key within the band, however late; see ``attributed_clicks``."""
    return run_batches(src, lambda tables, records: add_pairs(tables, records, band_ms, output) and None, output_dir, checkpoint_dir, **kw)


def attributed_clicks(spark: SparkSession, folder: str, output: str = "attributed-clicks") -> DataFrame:
    """All pairs so far, under the impression's key."""
    pairs = BatchTables(spark, folder).read(output)
    value = F.concat_ws("|", "left_value", "right_value")
    return pairs.select(F.col("left_log_offset").alias("left_offset"), F.col("right_log_offset").alias("right_offset"), "key", value.alias("value"), F.greatest("l_ts", "r_ts").alias("ts"))


def campaign_report_stream(
    src: DataFrame, output_dir: str, checkpoint_dir: str, band_ms: int = 10_000, output: str = "campaign-report", **kw
) -> StreamingQuery:
    """Impressions, clicked impressions and pairs of each campaign, corrected by late records; see ``campaign_report``."""

    def job(tables: BatchTables, records: DataFrame) -> None:
        earlier = tables.read("pairs")
        impressions, pairs = add_pairs(tables, records, band_ms, "pairs")
        ids = [c for c in PAIR_IDS if c.startswith("left")]
        clicked = pairs.groupBy(*ids, "hour").agg(F.first("left_value").alias("value"), F.count("*").alias("pairs")).withColumn("clicked", F.lit(1))
        if earlier is not None:
            hours = [r.hour for r in pairs.select("hour").distinct().collect()]
            known = earlier.where(F.col("hour").isin(hours)).select(*ids).distinct().withColumn("known", F.lit(1))
            clicked = clicked.join(known, ids, "left").withColumn("clicked", F.when(F.col("known").isNull(), 1).otherwise(0))
        changes = impressions.select("value", F.lit(1).alias("impressions"), F.lit(0).alias("clicked"), F.lit(0).alias("pairs"))
        changes = changes.unionByName(clicked.select("value", F.lit(0).alias("impressions"), "clicked", "pairs"))
        tables.add(output, _added_up(changes.withColumn("campaign", F.substring_index("value", "|", 1))), merge=_added_up)

    return run_batches(src, job, output_dir, checkpoint_dir, **kw)


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("campaign").agg(*[F.sum(c).alias(c) for c in ("impressions", "clicked", "pairs")])


def campaign_report(spark: SparkSession, folder: str, output: str = "campaign-report") -> DataFrame:
    """The report over all records read so far, one row for each campaign."""
    counts = _added_up(BatchTables(spark, folder).read(output))
    return counts.withColumn("ctr", F.col("clicked") / F.col("impressions"))


def stream_impression_click_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming impression-click join run over the ad export."""
    folder = run_to_end(spark, "stream_impression_click_join", exported_stream(spark, base_dir, "ad_events"), impression_click_join_stream)
    return attributed_clicks(spark, folder)


def stream_campaign_click_through(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live campaign report run over the ad export."""
    folder = run_to_end(spark, "stream_campaign_click_through", exported_stream(spark, base_dir, "ad_events"), campaign_report_stream)
    return campaign_report(spark, folder)
