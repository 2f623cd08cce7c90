"""Hour and day buckets are UTC whatever the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans import ads, clicks, logs, payments

JOBS = [
    payments.dead_letter_volume_hourly,
    payments.accepted_charge_totals_daily,
    ads.unattributed_clicks,
    logs.log_level_counts_hourly,
    clicks.approx_distinct_users_hourly,
]


def _instants(df):
    """Rows with timestamps as epoch milliseconds, so the session zone does not show."""
    cols = [
        F.unix_millis(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name).cast("string")
        for f in df.schema.fields
    ]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("job", JOBS)
def test_buckets_do_not_depend_on_session_zone(spark, small_dir, job):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _instants(job(spark, small_dir))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = _instants(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == other
