"""Jobs between named topics: settings rename what they read and write, and change no record."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.plans import dead_letters, payments, topic_jobs
from eventide.sources.topics import TOPICS, read_records
from helpers import rows, spark_rows


@pytest.fixture()
def renamed(spark, small_dir, scratch):
    """The small exports with every topic under another name, and one unrelated topic with a known name."""
    for name in {"sensor_readings", "click_stream", "device_status", "payment_msgs", "product_changes", "order_topics", "ad_events", "loyalty_changes", "ride_fares", "pref_updates", "log_lines"}:
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        foreign = table.limit(5).withColumn("log_offset", F.col("log_offset") + 10**9)
        table.withColumn("topic", F.concat(F.lit("v2."), "topic")).unionByName(foreign).write.parquet(f"{scratch}/{name}.parquet")
    for topic in TOPICS:
        spark.conf.set(f"eventide.topic.{topic}", f"v2.{topic}")
    yield scratch
    for name in list(spark.conf.getAll):
        if name.startswith("eventide.topic."):
            spark.conf.unset(name)


def test_every_job_between_renamed_topics(spark, small_dir, renamed):
    found = {job: spark_rows(topic_jobs.topic_records(spark, job, renamed)) for job in topic_jobs.TOPIC_JOBS}
    for topic in TOPICS:
        spark.conf.unset(f"eventide.topic.{topic}")
    for job, (columns, records) in found.items():
        assert columns == ["topic", "key", "value", "ts"] and records
        assert records == spark_rows(topic_jobs.topic_records(spark, job, small_dir))[1], job
        assert all(r[3] is not None for r in records), job


def test_records_are_written_by_topic(spark, small_dir, scratch):
    spark.conf.set("eventide.topic.payments-dlq", "rejected")
    try:
        topic_jobs.write_records(spark, "route_payment_retries", small_dir, f"{scratch}/topics")
        dead = topic_jobs.read_topic(spark, f"{scratch}/topics", "payments-dlq")
        assert {r.topic for r in dead.select("topic").distinct().collect()} == {"rejected"}
        assert dead.count() == payments.route_payment_retries(spark, small_dir).where("destination = 'dlq'").count() > 0
    finally:
        spark.conf.unset("eventide.topic.payments-dlq")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_payments_are_charged_once(spark, folder, request):
    base = request.getfixturevalue(folder)
    records = read_records(spark, base, payments.TABLE, columns=["key", "value", "ts"]).toPandas()
    expected, anchors = [], {}
    for r in records.sort_values(["log_offset", "topic", "partition_id"]).itertuples():
        if pd.isna(r.key) or pd.isna(r.value) or r.value.startswith(("fail:", "retry1:", "retry2:")):
            continue
        if r.key not in anchors or (r.ts - anchors[r.key]) > pd.Timedelta(minutes=10):
            anchors[r.key] = r.ts
            expected.append((r.topic, r.partition_id, r.log_offset, r.key, r.value, r.ts))
    columns, found = spark_rows(topic_jobs.charge_payments_once(spark, base))
    made = pd.DataFrame(expected, columns=["source_topic", "partition_id", "log_offset", "key", "value", "ts"])
    assert found == rows(made, columns)


def test_dead_letters_are_added_once(spark, odd_dir, scratch):
    rejected = dead_letters.rejected_records(spark, odd_dir).persist()
    first = dead_letters.add_dead_letters(spark, rejected.where("reason != 'malformed_click'"), scratch).count()
    assert 0 < first < rejected.count()
    for _ in range(2):
        stored = dead_letters.add_dead_letters(spark, rejected, scratch)
        assert spark_rows(stored.select(rejected.columns))[1] == spark_rows(rejected)[1]
    assert {r.reason for r in stored.select("reason").distinct().collect()} == {"failed_payment", "undecodable_purchase", "malformed_click"}
