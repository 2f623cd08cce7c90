"""Operators on small hand-built inputs, including the classic cases of each pattern.

Records are given as ``(key, value, event ms)`` in arrival order; the arrival
position becomes ``log_offset``. All records share one topic partition unless
stated otherwise.
"""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import streamtime
from eventide.operators.aggregates import fold_concat, fold_concat_changes, latest_value_view, running_count
from eventide.operators.dedup import accepted_records, surviving_anchors
from eventide.operators.joins import asof_lookup, interval_join, table_join_changelog
from eventide.operators.routing import retry_destination
from eventide.operators.scan import ScanSpec, prefix_scan
from eventide.operators.sessions import session_summaries, sessionize
from eventide.operators.streamtime import with_stream_time
from eventide.operators.windows import admitted, assign_tumbling, final_window_counts, window_changes
from eventide.plans.clicks import rekey_by_user
from eventide.plans.devices import fanout_fanin, parity_route
from eventide.plans.towers import count_pings_hopping, early_final_ping_counts, final_counts, tumbling_count_changes
from eventide.sources.tables import table_snapshot

SCHEMA = "topic string, partition_id int, log_offset long, key string, value string, ts timestamp"


def events(spark, rows, topic="t", partition=0, start=0):
    data = [
        (topic, partition, start + i, k, v, datetime.fromtimestamp(ms / 1000, timezone.utc))
        for i, (k, v, ms) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


def _write_table(spark, df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_tumbling_changes(spark):
    df = events(spark, [("k", "x", 0), ("k", "y", 1000), ("k", "z", 6000)])
    got = [r["count"] for r in tumbling_count_changes(with_stream_time(df), 5000).orderBy("log_offset").collect()]
    assert got == [1, 2, 1]


def test_hopping_changes_from_epoch_zero(spark, scratch):
    df = events(spark, [("k1", "a", 0), ("k1", "b", 1000), ("k1", "c", 60000)])
    _write_table(spark, df, scratch, "sensor_readings")
    got = sorted((r.out_key, r["count"]) for r in count_pings_hopping(spark, scratch).collect())
    assert got == [("k1@0", 1), ("k1@0", 2), ("k1@30000", 1), ("k1@60000", 1)]


def test_suppression_emits_when_any_key_reaches_window_end(spark):
    df = events(spark, [("k1", "a", 0), ("k1", "b", 1000), ("k2", "x", 60001)])
    assert [(r.key, r["count"]) for r in final_counts(df, 5000, 0).collect()] == [("k1", 2)]
    exact_end = events(spark, [("k", "a", 0), ("k", "b", 1000), ("z", "noop", 5000)])
    assert [(r.key, r["count"]) for r in final_counts(exact_end, 5000, 0).collect()] == [("k", 2)]
    open_only = events(spark, [("k", "a", 0), ("k", "b", 1000)])
    assert final_counts(open_only, 5000, 0).count() == 0


def test_late_record_dropped_without_grace_counted_with_grace(spark):
    df = events(spark, [("k", "a", 1000), ("z", "b", 6000), ("k", "c", 2000)])
    staged = assign_tumbling(with_stream_time(df), 5000)
    flags = {r.log_offset: (r.no_grace, r.grace) for r in staged.select(
        "log_offset",
        admitted("window_start_ms", 5000, 0).alias("no_grace"),
        admitted("window_start_ms", 5000, 5000).alias("grace"),
    ).collect()}
    assert flags[2] == (False, True)
    assert flags[0] == (True, True)


def test_early_and_final_results(spark, scratch):
    df = events(spark, [("k", "a", 0), ("k", "b", 1000), ("z", "c", 60000)])
    _write_table(spark, df, scratch, "sensor_readings")
    rows = early_final_ping_counts(spark, scratch).collect()
    early = sorted((r.key, r["count"]) for r in rows if r.phase == "early")
    final = [(r.key, r["count"]) for r in rows if r.phase == "final"]
    assert early == [("k", 1), ("k", 2), ("z", 1)]
    assert final == [("k", 2)]


def test_stream_time_is_per_partition_and_exclusive(spark):
    a = events(spark, [("k", "a", 5000), ("k", "b", 1000)], partition=0)
    b = events(spark, [("j", "c", 9000), ("j", "d", 2000)], partition=1, start=10)
    got = {r.log_offset: r.stream_time for r in with_stream_time(a.unionByName(b), block_size=1).collect()}
    assert got[0] is None and got[10] is None
    assert got[1].timestamp() == 5.0 and got[11].timestamp() == 9.0


def test_more_records_take_more_tasks_for_stream_time(spark, monkeypatch):
    monkeypatch.setattr(streamtime, "TASK_RECORDS", 20)
    df = events(spark, [("k", "a", 1000 * i) for i in range(1000)])
    clocked = with_stream_time(df.unionByName(df), block_size=10, drop_replays=True).withColumn("task", F.spark_partition_id()).collect()
    assert {r.log_offset: r.stream_time and r.stream_time.timestamp() for r in clocked} == {i: float(i - 1) if i else None for i in range(1000)}
    assert len(clocked) == 1000
    assert max(Counter(r.task for r in clocked).values()) <= 100


def _dedup_values(spark, rows, window_ms=600_000):
    df = events(spark, rows)
    return [r.value for r in accepted_records(df, window_ms).where(F.col("value").isNotNull()).orderBy("log_offset").collect()]


def test_anchored_dedup_cases(spark):
    assert _dedup_values(spark, [("k1", "a", 0), ("k1", "b", 1000), ("k1", "c", 660000)]) == ["a", "c"]
    assert _dedup_values(spark, [("k", "a", 0), ("k", "b", 600000), ("k", "c", 600001)]) == ["a", "c"]
    assert _dedup_values(spark, [("k", "a", 0), ("k", "b", 360000), ("k", "c", 720000)]) == ["a", "c"]
    assert _dedup_values(spark, [("k", "a", 700000), ("k", "b", 0)]) == ["a"]
    assert _dedup_values(spark, [(None, "a", 0), ("k", None, 0), ("k", "b", 1000)]) == []


def test_anchor_expiry_boundary(spark):
    acc = accepted_records(events(spark, [("k", "a", 0)]))
    now_kept = spark.createDataFrame([(0.6,)], "s double").select(F.timestamp_seconds(F.lit(600)).alias("now"))
    now_gone = spark.createDataFrame([(0.6,)], "s double").select(F.timestamp_millis(F.lit(600001)).alias("now"))
    assert surviving_anchors(acc, now_kept).count() == 1
    assert surviving_anchors(acc, now_gone).count() == 0


def test_interval_join_bounds_inclusive(spark):
    left = events(spark, [("k", "L", 0)]).select(F.col("log_offset").alias("lo"), "key", F.col("value").alias("lv"), "ts")
    right = events(spark, [("k", "R1", 1000), ("k", "R2", 10000), ("k", "R3", 10001), ("k", "R4", -10000), ("j", "R5", 0)], start=10)
    right = right.select(F.col("log_offset").alias("ro"), "key", F.col("value").alias("rv"), "ts")
    got = sorted(r.rv for r in interval_join(left, right).collect())
    assert got == ["R1", "R2", "R4"]


def test_asof_lookup_follows_table_changes(spark):
    stream = events(spark, [("k", "S0", 0), ("k", "S1", 2), ("k", "S2", 4), ("k", "S3", 6)])
    table = events(spark, [("k", "T1", 1), ("k", "T2", 3), ("k", None, 5)], start=100)
    got = sorted((r.value, r.table_value) for r in asof_lookup(stream, table, block_ms=1).collect())
    assert got == [("S0", None), ("S1", "T1"), ("S2", "T2"), ("S3", None)]


def test_asof_lookup_table_first_on_equal_time(spark):
    stream = events(spark, [("k", "S", 5)])
    table = events(spark, [("k", "T", 5)], start=100)
    assert [r.table_value for r in asof_lookup(stream, table).collect()] == ["T"]


def test_table_join_changelog_with_tombstone(spark):
    left = [("k", "A", 0), ("k", "C", 2), ("k", "D", 4)]
    right = [("k", "B", 1), ("k", None, 3)]
    rows = events(spark, left, topic="members").unionByName(events(spark, right, topic="tiers", start=10))
    got = [r.joined for r in table_join_changelog(rows, "members", "tiers").orderBy("ts").collect()]
    assert got == ["A|B", "C|B", None]


def test_folds_replace_empty_accumulator(spark):
    df = events(spark, [("k", "", 0), ("k", "a", 1), ("k", "", 2), ("j", "", 3), ("j", "", 4)])
    final = {r.key: (r.reduced, r.aggregated, r.n) for r in fold_concat(df, {"reduced": ",", "aggregated": "|"}, block_size=2).collect()}
    assert final == {"k": ("a,", "a|", 3), "j": ("", "", 2)}
    changes = [r.reduced for r in fold_concat_changes(df.where("key = 'k'"), {"reduced": ","}).orderBy("log_offset").collect()]
    assert changes == ["", "a", "a,"]


def test_folds_keep_separators_inside_values(spark):
    df = events(spark, [("k", "", 0), (",x", ",x", 1)]).withColumn("key", F.lit("k"))
    got = fold_concat(df, {"reduced": ","}).first().reduced
    assert got == ",x"


def test_running_count_across_blocks(spark):
    df = events(spark, [("k", "v", i) for i in range(7)] + [("j", "v", 9)])
    got = [r["count"] for r in running_count(df, block_size=2).where("key = 'k'").orderBy("log_offset").collect()]
    assert got == list(range(1, 8))


def test_sessions_merge_at_exact_gap(spark):
    df = events(spark, [("k", "v", 0), ("k", "v", 5000), ("k", "v", 10001)])
    got = sorted((r.session_start.timestamp(), r.session_end.timestamp(), r["count"]) for r in session_summaries(sessionize(df)).collect())
    assert got == [(0.0, 5.0, 2), (10.001, 10.001, 1)]


def test_parity_routing_and_fanout(spark):
    df = events(spark, [("k1", "1", 0), ("k2", "2", 1), ("k3", "3", 2), ("a", "007", 3), ("b", "x", 4), ("c", None, 5), ("d", "2147483647", 6)])
    fan = [(r.value, r.branch) for r in fanout_fanin(df).orderBy("log_offset").collect()]
    assert fan == [("3", "odd"), ("4", "even"), ("9", "odd"), ("21", "odd"), ("x", "odd"), (None, "odd"), ("2147483645", "odd")]
    routes = [r.route for r in df.select(parity_route().alias("route")).collect()]
    assert routes == ["odd", "even", "odd", "odd", "odd", "odd", "odd"]


def test_retry_routing_first_rule_wins(spark):
    df = events(spark, [("k", v, 0) for v in ["ok", "retry1:foo", "retry2:bar", "fail:baz", None, "FAIL:x", " fail:x"]])
    got = [r.d for r in df.orderBy("log_offset").select(retry_destination("value").alias("d")).collect()]
    assert got == ["output", "retry-1", "retry-2", "dlq", "dlq", "output", "output"]


def test_rekey_splits_and_dead_letters(spark):
    df = events(spark, [(None, "u1:a", 0), (None, "u1:b:c", 1), ("s", ":b", 2), ("s", "a::c", 3), ("s", "a", 4), ("s", "a:", 5), ("s", None, 6), ("s", "", 7)])
    good, bad = rekey_by_user(df)
    assert sorted((r.key, r.value) for r in good.collect()) == [("", "b"), ("a", ""), ("u1", "a"), ("u1", "b")]
    assert bad.count() == 4


def test_snapshot_deletes_but_latest_view_keeps(spark):
    df = events(spark, [("k", "a", 0), ("k", None, 1)])
    assert table_snapshot(df).count() == 0
    view = latest_value_view(df.where(F.col("value").isNotNull())).first()
    assert (view.latest_value, view.update_count) == ("a", 1)


def test_window_changes_count_per_window(spark):
    df = assign_tumbling(with_stream_time(events(spark, [("k", "a", 0), ("k", "b", 4999), ("k", "c", 5000)])), 5000)
    assert [r["count"] for r in window_changes(df).orderBy("log_offset").collect()] == [1, 2, 1]
    closed = final_window_counts(df, df, 5000)
    assert [(r.window_start_ms, r["count"]) for r in closed.collect()] == [(0, 2)]


def _scan_reference(rows, descending):
    out = {}
    groups = {}
    for g, o, x in rows:
        groups.setdefault(g, []).append((o, x))
    for g, items in groups.items():
        items.sort(reverse=descending)
        run_sum, run_max = 0, None
        for o, x in items:
            before = (run_sum, run_max)
            run_sum += x
            run_max = x if run_max is None else max(run_max, x)
            out[(g, o)] = (before[0], run_sum, before[1], run_max)
    return out


@settings(max_examples=15, deadline=None)
@given(
    data=st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=1, max_size=60),
    block=st.integers(1, 9),
    descending=st.booleans(),
)
def test_blocked_scan_equals_sequential_scan(spark, data, block, descending):
    rows = [(g, i, x) for i, (g, x) in enumerate(data)]
    random.Random(len(rows)).shuffle(rows)
    df = spark.createDataFrame(rows, "g int, o long, x long")
    specs = [
        ScanSpec("sum_ex", "sum", F.col("x"), inclusive=False),
        ScanSpec("sum_in", "sum", F.col("x"), inclusive=True),
        ScanSpec("max_ex", "max", F.col("x"), inclusive=False),
        ScanSpec("max_in", "max", F.col("x"), inclusive=True),
    ]
    blk = F.floor(F.col("o") / F.lit(block))
    got = {(r.g, r.o): (r.sum_ex, r.sum_in, r.max_ex, r.max_in) for r in prefix_scan(df, ["g"], ["o"], specs, block=blk, descending=descending).collect()}
    assert got == _scan_reference(rows, descending)


@settings(max_examples=10, deadline=None)
@given(
    values=st.lists(st.sampled_from(["", "a", ",", "b,", "", "x|y"]), min_size=1, max_size=25),
    block=st.integers(1, 6),
)
def test_blocked_fold_changes_equal_sequential_fold(spark, values, block):
    rows = [("t", 0, i, "k", v, datetime.fromtimestamp(i, timezone.utc)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [r.reduced for r in fold_concat_changes(df, {"reduced": ","}, block_size=block).orderBy("log_offset").collect()]
    expected, acc = [], None
    for v in values:
        acc = v if acc is None or acc == "" else acc + "," + v
        expected.append(acc)
    assert got == expected


def _sequential_dedup(rows, window_ms):
    anchors, out = {}, []
    for i, (k, v, ms) in enumerate(rows):
        if k is None:
            continue
        a = anchors.get(k)
        if a is None or ms - a > window_ms:
            anchors[k] = ms
            out.append((k, i, v, ms))
    return out


@settings(max_examples=20, deadline=None)
@given(
    data=st.lists(
        st.tuples(st.sampled_from(["h", "h", "h", "a", "b", None]), st.integers(0, 60)),
        min_size=1,
        max_size=80,
    ),
    block=st.integers(1, 12),
    window=st.integers(1, 15),
)
def test_blocked_dedup_equals_sequential_rule(spark, data, block, window):
    """Out-of-order times, a hot key, tiny blocks: the block passes give the sequential result."""
    rows = [(k, f"v{i}", t * 1000) for i, (k, t) in enumerate(data)]
    df = events(spark, rows)
    got = sorted(
        (r.key, r.log_offset, r.value, int(r.ts.timestamp() * 1000))
        for r in accepted_records(df, window * 1000, block_size=block).collect()
    )
    assert got == sorted(_sequential_dedup(rows, window * 1000))


@settings(max_examples=15, deadline=None)
@given(
    data=st.lists(st.tuples(st.sampled_from(["u0", "u0", "u1", "u2"]), st.integers(0, 40)), min_size=1, max_size=60),
    block_ms=st.sampled_from([1000, 3000, 7000]),
)
def test_blocked_sessions_equal_sequential_sessions(spark, data, block_ms):
    """Sessions with a 5 s gap, taken in (time, arrival) order, over tiny time blocks."""
    rows = [(k, "v", t * 1000) for k, t in data]
    df = events(spark, rows)
    got = {
        r.log_offset: (int(r.session_start.timestamp() * 1000), r.session_count)
        for r in sessionize(df, block_ms=block_ms).collect()
    }
    expected = {}
    for key in {k for k, _ in data}:
        items = sorted((ms, i) for i, (k, _v, ms) in enumerate(rows) if k == key)
        start, prev, n = None, None, 0
        for ms, i in items:
            if prev is None or ms - prev > 5000:
                start, n = ms, 0
            n += 1
            prev = ms
            expected[i] = (start, n)
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(
    stream=st.lists(st.tuples(st.sampled_from(["k", "j"]), st.integers(0, 20)), min_size=1, max_size=25),
    table=st.lists(
        st.tuples(st.sampled_from(["k", "j"]), st.sampled_from(["T1", "T2", None]), st.integers(0, 20)), max_size=25
    ),
    block_ms=st.sampled_from([1000, 4000]),
)
def test_asof_lookup_equals_sequential_model(spark, stream, table, block_ms):
    """Table rows apply before stream rows of equal time; a null value deletes."""
    s_rows = [(k, f"S{i}", t * 1000) for i, (k, t) in enumerate(stream)]
    t_rows = [(k, v, t * 1000) for k, v, t in table]
    s_df = events(spark, s_rows)
    t_df = events(spark, t_rows, start=1000) if t_rows else spark.createDataFrame([], SCHEMA)
    got = {r.value: r.table_value for r in asof_lookup(s_df, t_df, block_ms=block_ms).collect()}
    seq = sorted(
        [(ms, 0, 1000 + i, k, v) for i, (k, v, ms) in enumerate(t_rows)]
        + [(ms, 1, i, k, v) for i, (k, v, ms) in enumerate(s_rows)]
    )
    state, expected = {}, {}
    for _ms, side, _o, k, v in seq:
        if side == 0:
            state[k] = v
        else:
            expected[v] = state.get(k)
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(
    changes=st.lists(
        st.tuples(st.sampled_from(["members", "tiers"]), st.sampled_from(["A", "B", None]), st.integers(0, 10)),
        min_size=1,
        max_size=30,
    )
)
def test_table_join_changelog_equals_sequential_model(spark, changes):
    data = [("k", v, t * 1000) for _topic, v, t in changes]
    rows = None
    for i, ((topic, _v, _t), row) in enumerate(zip(changes, data)):
        one = events(spark, [row], topic=topic, start=i)
        rows = one if rows is None else rows.unionByName(one)
    got = {r.log_offset: r.joined for r in table_join_changelog(rows, "members", "tiers", block_ms=3000).collect()}
    order = sorted(range(len(changes)), key=lambda i: (changes[i][2], i, changes[i][0]))
    left = right = None
    expected = {}
    for i in order:
        topic, v, _t = changes[i]
        both_before = left is not None and right is not None
        if topic == "members":
            left = v
        else:
            right = v
        if left is not None and right is not None:
            expected[i] = f"{left}|{right}"
        elif both_before:
            expected[i] = None
    assert got == expected
