"""Jobs that read named topics and write keyed records to named topics.

Every topic, read or written, has a name that jobs know it under; the session setting
``eventide.topic.<name>`` gives the actual one:

    spark.conf.set("eventide.topic.orders", "shop.orders.v2")
    write_records(spark, "enrich_orders_by_product", "/data/exports", "/data/topics")

Written records hold key, value and event time, in one folder for each topic. All
topics of a job are committed by one write.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.aggregates import running_count
from eventide.operators.dedup import accepted_records
from eventide.plans import ads, catalog, clicks, devices, logs, loyalty, payments, preferences, rides, towers
from eventide.sinks.storage import fresh_folder


@dataclass(frozen=True)
class Records:
    """How a job's result becomes records: SQL expressions for key, value, event time and the known topic name."""

    job: Callable[..., DataFrame]
    topic: str
    value: str = "value"
    key: str = "key"
    ts: str = "ts"
    also: Sequence[str] = ("ts",)


def _preference_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_count(preferences.preference_updates(spark, base_dir))


def _folded_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = rides.counted_fares(spark, base_dir).groupBy("key").agg(F.max("ts").alias("ts"))
    folded = rides.ride_reduce_aggregate(spark, base_dir).join(latest, "key")
    both = F.expr("stack(2, 'rides-reduced', reduced, 'rides-aggregated', aggregated) as (destination, value)")
    return folded.select("key", "ts", both)


TOPIC_JOBS = {
    "clean_log_words": Records(logs.clean_log_words, "'clean-words'", "word"),
    "count_pings_hopping": Records(towers.count_pings_hopping, "'ping-counts-hopping'", "count", "out_key"),
    "count_pings_tumbling": Records(towers.count_pings_tumbling, "'ping-counts'", "count", "out_key"),
    "dedup_payments": Records(payments.dedup_payments, "'accepted-payments'", also=()),
    # A window's result is as old as its end.
    "early_final_ping_counts": Records(towers.early_final_ping_counts, "phase || '-ping-counts'", "count", ts="window_start + interval 1 minute", also=()),
    "enrich_orders_by_product": Records(catalog.enrich_orders_by_product, "'orders-by-product'"),
    "enrich_orders_global_catalog": Records(catalog.enrich_orders_global_catalog, "'orders-enriched'"),
    "fanout_fanin_status_codes": Records(devices.fanout_fanin_status_codes, "'status-codes'"),
    "final_ping_counts": Records(towers.final_ping_counts, "'final-ping-counts'", "count", ts="window_start + interval 5 seconds", also=()),
    "join_impressions_clicks": Records(ads.join_impressions_clicks, "'attributed-clicks'", also=()),
    "join_shipments_products": Records(catalog.join_shipments_products, "'shipments-products'"),
    "materialize_preference_views": Records(_preference_counts, "'preference-counts'", "count", also=()),
    "member_benefits_changelog": Records(loyalty.member_benefits_changelog, "'member-benefits'"),
    "outbox_orders": Records(catalog.outbox_orders, "destination"),
    "rekey_clicks_by_user": Records(clicks.rekey_clicks_by_user, "'clicks-by-user'"),
    "ride_count_changelog": Records(rides.ride_count_changelog, "'ride-counts'", "count"),
    "ride_reduce_aggregate": Records(_folded_fares, "destination", also=()),
    "route_device_parity": Records(devices.route_device_parity, "route || '-codes'"),
    "route_payment_retries": Records(payments.route_payment_retries, "'payments-' || destination", also=("ts", "partition_id")),
    "session_click_changes": Records(clicks.session_click_changes, "'click-sessions'", "count", "out_key", "session_end", ()),
}


def actual_name(spark: SparkSession, topic: str) -> str:
    return spark.conf.get(f"eventide.topic.{topic}", topic)


def topic_records(spark: SparkSession, job: str, base_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """The records that a job writes: ``topic, key, value, ts`` and ``also`` other columns of its result."""
    made = TOPIC_JOBS[job]
    result = made.job(spark, base_dir, also=made.also) if made.also else made.job(spark, base_dir)
    fields = {"topic": made.topic, "key": made.key, "value": made.value, "ts": made.ts}
    records = result.select(*[F.expr(e if c == "ts" else f"cast({e} as string)").alias(c) for c, e in fields.items()], *also)
    settings = {name.removeprefix("eventide.topic."): value for name, value in spark.conf.getAll.items() if name.startswith("eventide.topic.")}
    if not settings:
        return records
    names = F.create_map(*[F.lit(x) for pair in settings.items() for x in pair])
    return records.withColumn("topic", F.coalesce(names[F.col("topic")], "topic"))


def write_records(spark: SparkSession, job: str, base_dir: str, output_dir: str, mode: str = "append", also: Sequence[str] = ()) -> None:
    """Run a job over the topics in ``base_dir`` and write its records below ``output_dir``, by topic."""
    records = topic_records(spark, job, base_dir, also).hint("rebalance", "topic")
    records.write.mode(mode).partitionBy("topic").parquet(output_dir)


def read_topic(spark: SparkSession, output_dir: str, topic: str) -> DataFrame:
    """Records written to a topic, by the name that jobs know it under."""
    return spark.read.parquet(output_dir).where(F.col("topic") == actual_name(spark, topic))


def charge_payments_once(spark: SparkSession, base_dir: str, window_ms: int = 600_000) -> DataFrame:
    """Payments to charge: what the retry router lets through, without copies sent within ten minutes.

    Two jobs in a chain. The router writes each destination to its own topic; the
    deduplication reads the settled payments from theirs and writes what it accepts.
    """
    folder, source = fresh_folder(spark, "charge_payments_once"), ["source_topic", "partition_id", "log_offset"]
    write_records(spark, "route_payment_retries", base_dir, f"{folder}/topics", also=source)
    settled = read_topic(spark, f"{folder}/topics", "payments-output").where(F.col("key").isNotNull())

    # One number for the order of position, source topic and partition.
    sources = sorted(payments.ALL_TOPICS)
    partitions = (settled.agg(F.max("partition_id")).first()[0] or 0) + 1
    rank = F.array_position(F.array(*[F.lit(t) for t in sources]), F.col("source_topic")) - 1
    step = len(sources) * partitions
    placed = settled.withColumn("place", F.col("log_offset") * step + rank * partitions + F.col("partition_id"))
    accepted = accepted_records(placed, window_ms, order="place")
    within = F.pmod("log_offset", F.lit(step))
    charged = accepted.select(
        F.array(*[F.lit(t) for t in sources])[F.floor(within / partitions).cast("int")].alias("source_topic"),
        F.pmod(within, F.lit(partitions)).cast("int").alias("partition_id"),
        F.floor(F.col("log_offset") / step).alias("log_offset"),
        "key",
        "value",
        "ts",
        F.lit(actual_name(spark, "charged-payments")).alias("topic"),
    )
    charged.write.mode("append").partitionBy("topic").parquet(f"{folder}/charged")
    return read_topic(spark, f"{folder}/charged", "charged-payments").drop("topic")
