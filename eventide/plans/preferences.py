"""Jobs over user preference updates and the count lookups served from them.

``pref_updates`` carries ``theme=…;lang=…;notify=…`` per user. The views job
keeps the latest value and the update count per user; the lookup job answers
``/count/<user>`` requests from the counts view, for a whole request log at
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.payloads import to_json_keep_nulls
from eventide.functions.text import percent_decode, split_drop_trailing
from eventide.operators.aggregates import latest_value_view, running_count
from eventide.sinks.storage import read_latest, write_version
from eventide.sources.topics import read_records, read_view_requests, table_path

TABLE = "pref_updates"
REQUESTS_TABLE = "view_requests"


def preference_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted updates: records with a user key and a value."""
    return read_records(spark, base_dir, TABLE, columns=["key", "value", "ts"]).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )


def preference_views(updates: DataFrame) -> DataFrame:
    """Per user: latest_value, update_count, last_offset."""
    return latest_value_view(updates)


def materialize_preference_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user latest preference value and update count (the two queryable views)."""
    return preference_views(preference_updates(spark, base_dir))


def publish_preference_views(spark: SparkSession, base_dir: str, folder: str) -> dict[str, str]:
    """Store the values view, the counts view and the count changelog as named tables.

    Each is written as a new committed version below ``folder`` (``values``,
    ``counts``, ``count_changelog``), so readers always see a complete table
    and a rerun over the same input replaces rather than adds. Returns the
    table folders.
    """
    updates = preference_updates(spark, base_dir)
    views = preference_views(updates)
    tables = {
        "values": views.select("key", "latest_value", "last_offset"),
        "counts": views.select("key", "update_count"),
        "count_changelog": running_count(updates).select(
            "log_offset", "key", F.col("count").cast("string").alias("value")
        ),
    }
    for name, df in tables.items():
        write_version(df, f"{folder}/{name}")
    return {name: f"{folder}/{name}" for name in tables}


def theme_of(value: str | F.Column) -> F.Column:
    """Value of the last ``theme`` setting in ``name=value;…`` text; null if none.

    Settings are split at ';' and each at its first '='; names match exactly.
    A setting without '=' has no value.
    """
    v = F.col(value) if isinstance(value, str) else value
    settings = F.split(v, ";", -1)
    themes = F.filter(settings, lambda s: F.substring_index(s, "=", 1) == F.lit("theme"))
    last = F.element_at(themes, -1)
    has_value = F.instr(last, "=") > 0
    return F.when((F.size(themes) > 0) & has_value, F.substr(last, F.instr(last, "=") + F.lit(1)))


def preference_theme_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users currently use each theme (null theme included)."""
    views = materialize_preference_views(spark, base_dir)
    return views.groupBy(theme_of("latest_value").alias("theme")).agg(F.count(F.lit(1)).alias("users"))


def export_preferences_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON message per user: key, latestValue and updateCount, nulls kept."""
    views = materialize_preference_views(spark, base_dir)
    payload = to_json_keep_nulls(
        [F.col("key"), F.col("latest_value").alias("latestValue"), F.col("update_count").alias("updateCount")]
    )
    return views.select("key", payload.alias("payload"))


def answer_count_requests(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Answer each request: 404 off ``/count``, 400 without a key, else 200 with the count.

    The path is percent-decoded as UTF-8 and split at '/', trailing empty
    pieces dropped; the key is the third piece. Unknown keys count 0. The
    lookup is a left join of the request log with the whole counts view.
    """
    on_count = F.col("path").startswith("/count")
    pieces = split_drop_trailing(percent_decode("path"), "/")
    staged = requests.select(
        "request_id",
        "client",
        F.when(~on_count, F.lit(404)).when(F.size(pieces) < 3, F.lit(400)).otherwise(F.lit(200)).alias("status"),
        pieces[2].alias("_key"),
    ).withColumn("key", F.when(F.col("status") == 200, F.col("_key")))
    view = counts.select(F.col("key").alias("_vk"), F.col("update_count").alias("_count"))
    joined = staged.join(view, F.col("key") == F.col("_vk"), "left")
    return joined.select(
        "request_id",
        "client",
        "key",
        F.col("status").cast("int").alias("status"),
        F.when(F.col("status") == 200, F.coalesce("_count", F.lit(0))).cast("bigint").alias("count"),
    )


def lookup_preference_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every count request from the counts view (0 for unknown, 400 without a key)."""
    requests = read_view_requests(spark, table_path(base_dir, REQUESTS_TABLE))
    answers = answer_count_requests(requests, materialize_preference_views(spark, base_dir))
    return answers.select("request_id", "key", "status", "count")


def lookup_counts_from(spark: SparkSession, requests_path: str, counts_view_dir: str) -> DataFrame:
    """Answer a request log from a stored counts view (see :func:`publish_preference_views`)."""
    requests = read_view_requests(spark, requests_path)
    answers = answer_count_requests(requests, read_latest(spark, counts_view_dir))
    return answers.select("request_id", "key", "status", "count")


def view_lookup_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calling client: requests, not found, bad requests, hits and zero answers."""
    requests = read_view_requests(spark, table_path(base_dir, REQUESTS_TABLE))
    a = answer_count_requests(requests, materialize_preference_views(spark, base_dir))
    return a.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") == 404, 1)).alias("not_found"),
        F.count(F.when(F.col("status") == 400, 1)).alias("bad_requests"),
        F.count(F.when((F.col("status") == 200) & (F.col("count") > 0), 1)).alias("hits"),
        F.count(F.when((F.col("status") == 200) & (F.col("count") == 0), 1)).alias("zeros"),
    )


_PREFS = """(SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM pref_updates
            WHERE key IS NOT NULL AND value IS NOT NULL)"""
_VIEWS = f"""(SELECT key, arg_max(value, log_offset) AS latest_value, count(*) AS update_count,
                    max(log_offset) AS last_offset FROM {_PREFS} GROUP BY key)"""

MATERIALIZE_PREFERENCE_VIEWS_SQL = f"SELECT * FROM {_VIEWS}"

PREFERENCE_THEME_COUNTS_SQL = f"""
WITH v AS {_VIEWS},
s AS (SELECT key, list_filter(string_split(latest_value, ';'), lambda x: split_part(x, '=', 1) = 'theme') AS th FROM v)
SELECT CASE WHEN len(th) > 0 AND strpos(th[-1], '=') > 0 THEN substr(th[-1], strpos(th[-1], '=') + 1) END AS theme,
       count(*) AS users
FROM s GROUP BY 1
"""

_ANSWERS_CTE = f"""
WITH v AS {_VIEWS},
r AS (SELECT request_id, client, path,
             string_split(rtrim(url_decode(replace(path, '+', '%2B')), '/'), '/') AS parts FROM view_requests),
s AS (SELECT request_id, client,
             CASE WHEN NOT starts_with(path, '/count') THEN 404 WHEN len(parts) < 3 THEN 400 ELSE 200 END AS status,
             parts[3] AS k FROM r)
"""

LOOKUP_PREFERENCE_COUNTS_SQL = _ANSWERS_CTE + """
SELECT request_id, CASE WHEN status = 200 THEN k END AS key, CAST(status AS INTEGER) AS status,
       CASE WHEN status = 200 THEN coalesce(v.update_count, 0) END AS count
FROM s LEFT JOIN v ON s.status = 200 AND v.key = s.k
"""

VIEW_LOOKUP_SUMMARY_SQL = _ANSWERS_CTE + """,
a AS (SELECT s.client, s.status, coalesce(v.update_count, 0) AS c FROM s LEFT JOIN v ON s.status = 200 AND v.key = s.k)
SELECT client, count(*) AS requests, count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status = 400) AS bad_requests, count(*) FILTER (WHERE status = 200 AND c > 0) AS hits,
       count(*) FILTER (WHERE status = 200 AND c = 0) AS zeros
FROM a GROUP BY client
"""
