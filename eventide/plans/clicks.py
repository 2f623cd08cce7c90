"""Jobs over page clicks (the ``click_stream`` topic export).

Records are keyed by session id; the value is ``userId:page``. The rekey job
moves each click under its user id; session jobs then group a user's clicks
into runs separated by at most five seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.payloads import bind_once
from eventide.functions.text import split_drop_trailing
from eventide.operators.folds import Fold, fold_by_key
from eventide.operators.scan import time_block
from eventide.operators.sessions import session_summaries, sessionize
from eventide.operators.sketches import distinct_estimate
from eventide.operators.stateful import run_keyed_steps
from eventide.operators.windows import assign_hopping, ms_to_ts, utc_date, utc_hour
from eventide.sources.topics import read_records
from eventide.streaming.steps import session_step

TABLE = "click_stream"


def clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_records(spark, base_dir, TABLE, columns=["key", "value", "ts"])


def split_user_page(df: DataFrame) -> DataFrame:
    """Add ``_pieces``, ``_well_formed``, ``user`` and ``page`` from ``userId:page`` values.

    The value is split at every ``:`` with trailing empty pieces dropped; at
    least two pieces make it well formed (later pieces are ignored).
    """
    pieces = F.when(F.col("value").isNotNull(), split_drop_trailing("value", ":"))

    def parts(p):
        ok = F.coalesce(F.size(p) >= 2, F.lit(False))
        return F.struct(ok.alias("ok"), F.when(ok, p[0]).alias("user"), F.when(ok, p[1]).alias("page"))

    staged = df.withColumn("_split", bind_once(pieces, parts))
    return staged.select(
        *df.columns,
        F.col("_split.ok").alias("_well_formed"),
        F.col("_split.user").alias("user"),
        F.col("_split.page").alias("page"),
    )


def rekey_by_user(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(well-formed clicks re-keyed by user, malformed records with original columns)."""
    staged = split_user_page(df)
    good = staged.where("_well_formed").select(
        "log_offset", F.col("key").alias("old_key"), F.col("user").alias("key"), F.col("page").alias("value"),
        "ts", "topic", "partition_id",
    )
    bad = staged.where(~F.col("_well_formed")).select(*df.columns)
    return good, bad


def rekey_clicks_by_user(spark: SparkSession, base_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """Re-key page clicks from session id to the user id held in the value."""
    good, _ = rekey_by_user(clicks(spark, base_dir))
    return good.select("log_offset", "old_key", "key", "value", *also)


def user_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    good, _ = rekey_by_user(clicks(spark, base_dir))
    return good


def user_click_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, distinct sessions, first and last click time per user."""
    return user_clicks(spark, base_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("old_key").alias("sessions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def user_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 5000) -> DataFrame:
    return sessionize(user_clicks(spark, base_dir), "key", "ts", "log_offset", gap_ms)


def session_click_counts(spark: SparkSession, base_dir: str, gap_ms: int = 5000) -> DataFrame:
    """Final per-user click sessions with start, end and click count."""
    return session_summaries(user_sessions(spark, base_dir, gap_ms)).select(
        "key", "session_start", "session_end", "count"
    )


def session_updates(stepped: DataFrame) -> DataFrame:
    """Rows of the session step under their output key, ``<user>@<session start in ms>``."""
    return stepped.select(
        "partition_id",
        "log_offset",
        "key",
        F.timestamp_millis("session_start_ms").alias("session_start"),
        F.timestamp_millis("session_end_ms").alias("session_end"),
        F.concat_ws("@", "key", F.col("session_start_ms").cast("string")).alias("out_key"),
        "count",
    )


def session_click_changes(spark: SparkSession, base_dir: str, gap_ms: int = 5000) -> DataFrame:
    """After each click, in arrival order, the session that now holds it; late clicks extend and merge sessions.

    Clicks that end up in different sessions never meet, so each final session is
    replayed on its own: a user with very many clicks is spread over as many tasks
    as they have sessions.
    """
    final = user_sessions(spark, base_dir, gap_ms)
    clicks = final.select(
        F.concat_ws("@", "key", F.unix_millis("session_start").cast("string")).alias("key"),
        "partition_id",
        "log_offset",
        F.unix_millis("ts").alias("ts_ms"),
    )
    stepped = run_keyed_steps(clicks, session_step(gap_ms), "key", ["log_offset", "partition_id"])
    return session_updates(stepped.withColumn("key", F.regexp_replace("key", "@-?[0-9]+$", "")))


def shopper_engagement(spark: SparkSession, base_dir: str, gap_ms: int = 5000) -> DataFrame:
    """Per user: sessions, mean and longest session duration, clicks per session."""
    summaries = session_summaries(user_sessions(spark, base_dir, gap_ms))
    duration = F.unix_millis("session_end") - F.unix_millis("session_start")
    return summaries.groupBy("key").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(duration).cast("double").alias("mean_duration_ms"),
        F.max(duration).alias("max_duration_ms"),
        (F.sum("count") / F.count(F.lit(1))).cast("double").alias("clicks_per_session"),
    )


def _steps_between(earlier: F.Column, later: F.Column) -> F.Column:
    """Which parts of "product, then cart, then checkout" two stretches of a visit hold together."""

    def either(part: str, *across: tuple[str, str]) -> F.Column:
        found = earlier[part] | later[part]
        for first, second in across:
            found = found | (earlier[first] & later[second])
        return found.alias(part)

    return F.struct(
        F.least(earlier["start"], later["start"]).alias("start"),
        either("p"),
        either("c"),
        either("k"),
        either("pc", ("p", "c")),
        either("ck", ("c", "k")),
        either("pck", ("p", "ck"), ("pc", "k")),
    )


def _one_page(click: F.Column) -> F.Column:
    here = [F.startswith(click["page"], F.lit(prefix)).alias(part) for part, prefix in (("p", "/p/"), ("c", "/cart"), ("k", "/checkout"))]
    return F.struct(click["ts"].alias("start"), *here, *[F.lit(False).alias(part) for part in ("pc", "ck", "pck")])


def checkout_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, visits that viewed a product, then reached the cart, then the checkout; a visit is one session key."""
    good = user_clicks(spark, base_dir).where(F.col("old_key").isNotNull())
    pages = good.select(F.col("old_key").alias("visit"), "ts", "log_offset", "partition_id", F.struct("ts", F.col("value").alias("page")).alias("click"))
    found = fold_by_key(pages, {"seen": Fold(_steps_between, _one_page)}, time_block("ts", 3_600_000), "visit", "click", ["ts", "log_offset", "partition_id"])
    counts = {"viewed_product": "p", "reached_cart": "pc", "reached_checkout": "pck"}
    return found.groupBy(utc_date("seen.start").alias("day")).agg(
        F.count("*").alias("visits"), *[F.count_if(F.col(f"seen.{part}")).alias(name) for name, part in counts.items()]
    )


def visit_surge_windows(spark: SparkSession, base_dir: str, size_ms: int = 60_000, step_ms: int = 30_000) -> DataFrame:
    """Site-wide visits per hopping window, compared with the window one size earlier.

    The per-window counts are tiny (one row per window), so the self-join on
    the window start is cheap.
    """
    visits = assign_hopping(clicks(spark, base_dir), size_ms, step_ms).groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("visits")
    )
    earlier = visits.select(
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_start_ms"), F.col("visits").alias("prev_visits")
    )
    joined = visits.join(earlier, "window_start_ms", "left").withColumn(
        "prev_visits", F.coalesce("prev_visits", F.lit(0)).cast("bigint")
    )
    return joined.select(
        ms_to_ts(F.col("window_start_ms")).alias("window_start"),
        "visits",
        "prev_visits",
        F.when(F.col("prev_visits") > 0, F.col("visits") / F.col("prev_visits")).cast("double").alias("ratio"),
    )


def approx_distinct_users_hourly(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct clicking users per hour from mergeable sketches."""
    staged = split_user_page(clicks(spark, base_dir)).where("_well_formed")
    hour = utc_hour("ts")
    return staged.groupBy(hour.alias("hour")).agg(distinct_estimate(F.col("user"), lg_config_k).alias("users_estimate"))


# Oracle SQL (DuckDB) for the exactly stated click jobs.
_USERS_CTE = """
WITH r AS (SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM click_stream),
p AS (SELECT *, string_split(rtrim(value, ':'), ':') AS parts FROM r WHERE value IS NOT NULL),
u AS (SELECT log_offset, partition_id, key AS old_key, parts[1] AS key, parts[2] AS value, ts FROM p WHERE len(parts) >= 2)
"""

REKEY_CLICKS_BY_USER_SQL = _USERS_CTE + "SELECT log_offset, old_key, key, value FROM u"

USER_CLICK_TOTALS_SQL = _USERS_CTE + """
SELECT key, count(*) AS clicks, count(DISTINCT old_key) AS sessions, min(ts) AS first_ts, max(ts) AS last_ts
FROM u GROUP BY key
"""

_SESSIONS_CTE = _USERS_CTE + """,
l AS (SELECT *, lag(ts) OVER (PARTITION BY key ORDER BY ts, log_offset) AS prev FROM u),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(ts) // 1000 - epoch_us(prev) // 1000 > 5000 THEN 1 ELSE 0 END AS st FROM l),
s AS (SELECT *, sum(st) OVER (PARTITION BY key ORDER BY ts, log_offset ROWS UNBOUNDED PRECEDING) AS sid FROM f)
"""

SESSION_CLICK_COUNTS_SQL = _SESSIONS_CTE + """
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS count FROM s GROUP BY key, sid
"""

SHOPPER_ENGAGEMENT_SQL = _SESSIONS_CTE + """,
g AS (SELECT key, sid, count(*) AS n, epoch_us(max(ts)) // 1000 - epoch_us(min(ts)) // 1000 AS d FROM s GROUP BY key, sid)
SELECT key, count(*) AS sessions, avg(d)::DOUBLE AS mean_duration_ms, max(d) AS max_duration_ms,
       (sum(n) / count(*))::DOUBLE AS clicks_per_session
FROM g GROUP BY key
"""

VISIT_SURGE_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition_id, log_offset, ts FROM click_stream),
w AS (SELECT (epoch_us(ts) // 1000 // 30000) * 30000 - k * 30000 AS ws, epoch_us(ts) // 1000 AS ms
      FROM r, (VALUES (0), (1)) AS t(k)),
c AS (SELECT ws, count(*) AS visits FROM w WHERE ws >= 0 AND ms < ws + 60000 GROUP BY ws)
SELECT make_timestamp(c.ws * 1000) AS window_start, c.visits, coalesce(p.visits, 0) AS prev_visits,
       CASE WHEN coalesce(p.visits, 0) > 0 THEN c.visits / p.visits END::DOUBLE AS ratio
FROM c LEFT JOIN c AS p ON p.ws = c.ws - 60000
"""

CHECKOUT_FUNNEL_SQL = _USERS_CTE + """,
v AS (SELECT old_key, value, ts, (ts, log_offset, partition_id) AS place FROM u WHERE old_key IS NOT NULL),
viewed AS (SELECT old_key, min(place) AS place FROM v WHERE starts_with(value, '/p/') GROUP BY 1),
cart AS (SELECT v.old_key, min(v.place) AS place FROM v JOIN viewed USING (old_key) WHERE starts_with(value, '/cart') AND v.place > viewed.place GROUP BY 1),
paid AS (SELECT DISTINCT v.old_key FROM v JOIN cart USING (old_key) WHERE starts_with(value, '/checkout') AND v.place > cart.place),
visits AS (SELECT old_key, CAST(min(ts) AS DATE) AS day FROM v GROUP BY 1)
SELECT day, count(*) AS visits, count(viewed.old_key) AS viewed_product, count(cart.old_key) AS reached_cart, count(paid.old_key) AS reached_checkout
FROM visits LEFT JOIN viewed USING (old_key) LEFT JOIN cart USING (old_key) LEFT JOIN paid USING (old_key) GROUP BY day
"""
