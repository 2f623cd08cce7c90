"""Data-shape reports over all topic exports: lateness and key skew.

These size the settings of the windowed and keyed jobs: how far records
arrive behind their partition's stream time decides grace periods and
streaming lateness bounds; the share of the busiest key and partition
decides block sizes for the running scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.streamtime import with_stream_time
from eventide.plans.ingest import TOPIC_EXPORTS
from eventide.sources.topics import read_topic_export, table_path


def _exports(spark: SparkSession, base_dir: str, *also: str) -> DataFrame:
    frames = [
        read_topic_export(spark, table_path(base_dir, t))
        .select("topic", "partition_id", "log_offset", "key", "ts", *also)
        .withColumn("source_table", F.lit(t))
        for t in TOPIC_EXPORTS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export, topic and partition: records, how many arrived behind the
    partition's stream time, and how far behind (maximum and approximate 99th
    percentile, in ms). Replays are removed first; every record moves the clock.
    """
    clocked = with_stream_time(_exports(spark, base_dir), partition=("source_table", "topic", "partition_id"), drop_replays=True)
    behind = F.unix_millis("stream_time") - F.unix_millis("ts")
    late = F.when(behind > 0, behind)
    return clocked.groupBy("source_table", "topic", "partition_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(late).alias("behind_stream_time"),
        F.max(late).alias("max_behind_ms"),
        F.percentile_approx(late, 0.99, 10_000).alias("p99_behind_ms"),
    )


def topic_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export and topic: deliveries, records, consumer replays, producer resends, missing keys and values.

    Records that repeat key, value and time are one message sent again.
    """
    topic = ["source_table", "topic"]
    records = _exports(spark, base_dir, "value").groupBy(*topic, "partition_id", "log_offset", "key", "value", "ts").agg(F.count("*").alias("copies"))
    messages = records.groupBy(*topic, "key", "value", "ts").agg(F.sum("copies").alias("copies"), F.count("*").alias("sent"))
    return messages.groupBy(*topic).agg(
        F.sum("copies").alias("deliveries"),
        F.sum("sent").alias("records"),
        F.sum(F.col("copies") - F.col("sent")).alias("replays"),
        F.sum(F.col("sent") - 1).alias("resends"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("sent"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("sent"))), F.lit(0)).alias("null_values"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def hot_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export and topic: records, distinct keys, the busiest key with its
    share of records, and the busiest partition's share. Null keys count as one key.

    Both levels are ordinary aggregates (counts per key, then the maximum per
    topic), combined map-side, so a hot key costs no more than any other.
    """
    records = _exports(spark, base_dir).distinct()
    per_key = records.groupBy("source_table", "topic", "key").agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.groupBy("source_table", "topic").agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("keys"),
        F.max_by("key", F.struct("n", F.coalesce("key", F.lit("")))).alias("busiest_key"),
        F.max("n").alias("busiest_key_records"),
    )
    per_partition = records.groupBy("source_table", "topic", "partition_id").agg(F.count(F.lit(1)).alias("n"))
    partitions = per_partition.groupBy("source_table", "topic").agg(F.max("n").alias("busiest_partition_records"))
    joined = keys.join(partitions, ["source_table", "topic"])
    return joined.select(
        "source_table",
        "topic",
        "records",
        "keys",
        "busiest_key",
        (F.col("busiest_key_records") / F.col("records")).alias("busiest_key_share"),
        (F.col("busiest_partition_records") / F.col("records")).alias("busiest_partition_share"),
    )


_EXPORTS = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS source_table, topic, partition_id, log_offset, key, ts FROM {t}" for t in TOPIC_EXPORTS
)

HOT_KEY_REPORT_SQL = f"""
WITH r AS ({_EXPORTS}),
k AS (SELECT source_table, topic, key, count(*) AS n FROM r GROUP BY ALL),
kk AS (SELECT source_table, topic, sum(n) AS records, count(*) AS keys, arg_max({{'k': key}}, (n, coalesce(key, ''))).k AS busiest_key,
              max(n) AS top FROM k GROUP BY ALL),
p AS (SELECT source_table, topic, max(n) AS ptop FROM (SELECT source_table, topic, partition_id, count(*) AS n FROM r GROUP BY ALL) GROUP BY ALL)
SELECT source_table, topic, CAST(records AS BIGINT) AS records, keys, busiest_key,
       top / records AS busiest_key_share, ptop / records AS busiest_partition_share
FROM kk JOIN p USING (source_table, topic)
"""

_DELIVERIES = " UNION ALL ".join(f"SELECT '{t}' AS source_table, topic, partition_id, log_offset, key, value, ts FROM {t}" for t in TOPIC_EXPORTS)

TOPIC_QUALITY_REPORT_SQL = f"""
WITH d AS ({_DELIVERIES}), r AS (SELECT DISTINCT * FROM d),
m AS (SELECT source_table, topic, count(*) AS messages FROM (SELECT DISTINCT source_table, topic, key, value, ts FROM r) GROUP BY ALL),
n AS (SELECT source_table, topic, count(*) AS deliveries FROM d GROUP BY ALL)
SELECT source_table, topic, any_value(deliveries) AS deliveries, count(*) AS records, any_value(deliveries) - count(*) AS replays,
       count(*) - any_value(messages) AS resends, count(*) - count(key) AS null_keys, count(*) - count(value) AS null_values,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM r JOIN m USING (source_table, topic) JOIN n USING (source_table, topic) GROUP BY ALL
"""
