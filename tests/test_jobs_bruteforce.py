"""Jobs without oracle SQL checked against plain-Python models of their rules.

The models read the exported tables with pandas, drop consumer replays and
apply the rules record by record, the way a single-threaded consumer would.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from eventide.plans import clicks, devices, logs, payments, preferences, profiles, towers
from eventide.plans.ingest import TOPIC_EXPORTS

FOLDERS = ["small_dir", "odd_dir"]


def _records(base: str, table: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{base}/{table}.parquet")
    keep = [c for c in df.columns if c != "headers"]
    return df.drop_duplicates(subset=["topic", "partition_id", "log_offset"])[keep].reset_index(drop=True)


def _none(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


_JAVA_SPACE_EXTRA = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f")


def _java_whitespace(c: str) -> bool:
    if c in _JAVA_SPACE_EXTRA:
        return True
    return unicodedata.category(c) in ("Zs", "Zl", "Zp") and c not in "   "


def _java_split_words(s: str) -> list[str]:
    parts = re.split(r"[ \t\n\x0b\x0c\r]+", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _java_int(s):
    if s is None or not re.fullmatch(r"[+-]?\d+", s):
        return None
    n = int(s)
    return n if -(2**31) <= n < 2**31 else None


def _wrap(n: int) -> int:
    return (n + 2**31) % 2**32 - 2**31


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_log_words_model(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = []
    for r in _records(base, "log_lines").itertuples():
        v = _none(r.value)
        if v is None or all(_java_whitespace(c) for c in v):
            continue
        for i, w in enumerate(_java_split_words(v.upper())):
            expected.append((int(r.log_offset), i, _none(r.key), w))
    got = [tuple(x) for x in logs.clean_log_words(spark, base).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_log_word_frequencies_model(spark, request, folder):
    base = request.getfixturevalue(folder)
    occ, lines = Counter(), defaultdict(set)
    for off, _pos, _key, word in (tuple(x) for x in logs.clean_log_words(spark, base).collect()):
        occ[word] += 1
        lines[word].add(off)
    got = {r.word: (r.occurrences, r.lines) for r in logs.log_word_frequencies(spark, base).collect()}
    assert got == {w: (occ[w], len(lines[w])) for w in occ}


_IP = re.compile(r"(?<![0-9.])(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}(?![0-9])(?!\.[0-9])")


@pytest.mark.parametrize("folder", FOLDERS)
def test_mask_log_lines_model(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = []
    for r in _records(base, "log_lines").itertuples():
        v = _none(r.value)
        if v is None:
            continue
        up = v.upper()
        if up.startswith("IGNORE"):
            continue
        masked, n = _IP.subn("[IP]", up)
        expected.append((int(r.log_offset), _none(r.key), masked, n))
    got = [tuple(x) for x in logs.mask_log_lines(spark, base).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_device_parity_and_fanout_model(spark, request, folder):
    base = request.getfixturevalue(folder)
    routes, fan = [], []
    for r in _records(base, "device_status").itertuples():
        v = _none(r.value)
        n = _java_int(v)
        even = n is not None and n % 2 == 0
        routes.append((int(r.log_offset), _none(r.key), v, "even" if even else "odd"))
        out = str(_wrap(2 * n)) if even else (str(_wrap(3 * n)) if n is not None else v)
        fan.append((int(r.log_offset), _none(r.key), out, "even" if even else "odd"))
    got_routes = [tuple(x) for x in devices.route_device_parity(spark, base).collect()]
    got_fan = [tuple(x) for x in devices.fanout_fanin_status_codes(spark, base).collect()]
    assert sorted(got_routes, key=str) == sorted(routes, key=str)
    assert sorted(got_fan, key=str) == sorted(fan, key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_preferences_json_round_trip(spark, request, folder):
    base = request.getfixturevalue(folder)
    views = {r.key: r for r in preferences.materialize_preference_views(spark, base).collect()}
    exported = preferences.export_preferences_json(spark, base).collect()
    assert len(exported) == len(views)
    for row in exported:
        payload = json.loads(row.payload)
        v = views[row.key]
        assert payload == {"key": v.key, "latestValue": v.latest_value, "updateCount": v.update_count}


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_trace_user_function(spark, request, folder):
    base = request.getfixturevalue(folder)
    df = _records(base, "payment_msgs")
    df = df[df.key.notna()].sort_values("log_offset")
    expected = []
    state: dict = {}
    for r in df.itertuples():
        ms = int(pd.Timestamp(r.ts).value // 1_000_000)
        seen, prev, first = state.get(r.key, (0, None, None))
        seen += 1
        first = ms if first is None else first
        expected.append((r.key, int(r.log_offset), seen, None if prev is None else ms - prev, ms - first))
        state[r.key] = (seen, ms, first)
    got = [tuple(x) for x in payments.stateful_transform_user_function(spark, base).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def _users_per_hour(base: str) -> dict:
    users = defaultdict(set)
    for r in _records(base, "click_stream").itertuples():
        v = _none(r.value)
        if v is None:
            continue
        parts = v.rstrip(":").split(":") if v.rstrip(":") else [""]
        if len(parts) >= 2:
            users[pd.Timestamp(r.ts).floor("h")].add(parts[0])
    return users


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_users_hourly_bound(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = {h: len(u) for h, u in _users_per_hour(base).items()}
    got = {pd.Timestamp(r.hour): r.users_estimate for r in clicks.approx_distinct_users_hourly(spark, base).collect()}
    assert set(got) == set(exact)
    for h, d in exact.items():
        if d <= 100:
            assert got[h] == d
        else:
            assert abs(got[h] - d) <= 0.05 * d


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_heavy_towers_bounds(spark, request, folder):
    base = request.getfixturevalue(folder)
    df = _records(base, "sensor_readings")
    counts = Counter(df.key.dropna())
    n = sum(counts.values())
    got = {r.key: r.pings_estimate for r in towers.approx_heavy_towers(spark, base).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert counts[k] >= 0.009 * n
        assert abs(est - counts[k]) <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_reading_quantiles_rank_bound(spark, request, folder):
    base = request.getfixturevalue(folder)
    df = _records(base, "sensor_readings")
    readings = defaultdict(list)
    for r in df.itertuples():
        v = _none(r.value)
        if _none(r.key) is not None and v is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
            readings[r.key].append(float(v))
    got = {r.key: r for r in towers.approx_reading_quantiles(spark, base).collect()}
    assert set(got) == set(readings)
    for k, xs in readings.items():
        xs.sort()
        n = len(xs)
        assert got[k].readings == n
        for q, value in ((0.5, got[k].p50), (0.95, got[k].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_lateness_profile_model(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = {}
    for table in TOPIC_EXPORTS:
        df = _records(base, table).sort_values("log_offset")
        for (topic, part), g in df.groupby(["topic", "partition_id"]):
            clock, behind = None, []
            for ts in g.ts:
                ms = int(pd.Timestamp(ts).value // 1_000_000)
                if clock is not None and clock - ms > 0:
                    behind.append(clock - ms)
                clock = ms if clock is None else max(clock, ms)
            expected[(table, topic, int(part))] = (len(g), len(behind), max(behind) if behind else None)
    got = {
        (r.source_table, r.topic, r.partition_id): (r.records, r.behind_stream_time, r.max_behind_ms)
        for r in profiles.lateness_profile(spark, base).collect()
    }
    assert got == expected


def test_published_views_answer_lookups_like_the_live_view(spark, small_dir, scratch):
    tables = preferences.publish_preference_views(spark, small_dir, scratch)
    preferences.publish_preference_views(spark, small_dir, scratch)
    from_store = preferences.lookup_counts_from(spark, f"{small_dir}/view_requests.parquet", tables["counts"])
    live = preferences.lookup_preference_counts(spark, small_dir)
    assert sorted(map(tuple, from_store.collect()), key=str) == sorted(map(tuple, live.collect()), key=str)
