"""The command-line runner writes results, dead letters and per-destination folders."""

from __future__ import annotations

import os

from eventide.cli import available_jobs, main


def test_lists_every_job():
    jobs = available_jobs()
    assert {"dedup_payments", "count_pings_tumbling", "ingest_topic_exports", "hot_key_report"} <= set(jobs)


def test_runs_a_routing_job_with_dead_letters(spark, small_dir, scratch):
    assert main(["parse_charge_values", "--input", small_dir, "--output", f"{scratch}/out", "--dead-letter", f"{scratch}/dlq"]) == 0
    parsed = spark.read.parquet(f"{scratch}/out").count()
    rejected = spark.read.parquet(f"{scratch}/dlq").count()
    total = spark.read.parquet(f"{small_dir}/payment_msgs.parquet").select("topic", "partition_id", "log_offset").distinct().count()
    assert parsed + rejected == total
    assert main(["route_payment_retries", "--input", small_dir, "--output", f"{scratch}/routed"]) == 0
    assert {d for d in os.listdir(f"{scratch}/routed") if d.startswith("destination=")} >= {"destination=output", "destination=dlq"}
