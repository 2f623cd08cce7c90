"""One key holding all rows is still processed by many tasks in the blocked operators."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators.aggregates import running_count
from eventide.operators.dedup import accepted_records
from eventide.operators.sessions import sessionize

SCHEMA = "topic string, partition_id int, log_offset long, key string, value string, ts timestamp"


@pytest.fixture()
def hot_key(spark):
    """2,000 records of one key, one second apart, over 8 shuffle partitions."""
    rows = [("t", 0, i, "hot", "v", datetime.fromtimestamp(i, timezone.utc)) for i in range(2000)]
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.adaptive.enabled", previous)


def _tasks(df) -> int:
    return df.select(F.spark_partition_id().alias("p")).distinct().count()


def test_running_count_spreads_a_hot_key(hot_key):
    counted = running_count(hot_key, block_size=100)
    assert _tasks(counted) > 1
    assert counted.agg(F.max("count")).first()[0] == 2000


def test_sessions_spread_a_hot_key(hot_key):
    sessioned = sessionize(hot_key, block_ms=60_000)
    assert _tasks(sessioned) > 1
    assert sessioned.select("session_start").distinct().count() == 1


def test_dedup_spreads_a_hot_key(hot_key):
    accepted = accepted_records(hot_key, window_ms=10_000, block_size=100)
    assert _tasks(accepted) > 1
    assert accepted.count() == len(range(0, 2000, 11))
