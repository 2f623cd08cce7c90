"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from eventide.plans import catalog, clicks, devices, logs, payments, towers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        payments.route_payment_retries,
        payments.retry_with_backoff,
        logs.clean_log_words,
        logs.mask_log_lines,
        clicks.rekey_clicks_by_user,
        devices.route_device_parity,
        devices.fanout_fanin_status_codes,
        catalog.decode_purchases,
        towers.count_pings_tumbling,
        clicks.session_click_counts,
    ],
)
def test_relational_jobs_run_no_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_catalog_lookup_is_broadcast(spark, small_dir):
    plan = _plan(catalog.enrich_orders_global_catalog(spark, small_dir))
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan


def test_topic_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(catalog.decode_purchases(spark, small_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,purchases)]" in plan
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "headers" not in read


def test_no_window_spans_a_whole_log_partition(spark, small_dir):
    """Only the per-block summary table (ordered by block) is windowed per log partition."""
    plan = _plan(towers.count_pings_tumbling(spark, small_dir))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert windows
    for partition_spec, order_spec in windows:
        names = {re.sub(r"#\d+L?", "", c.strip()) for c in partition_spec.split(",")}
        if names == {"topic", "partition_id"}:
            assert order_spec.strip().startswith("__scan_block")
