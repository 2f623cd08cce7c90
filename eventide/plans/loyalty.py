"""Jobs over the loyalty changelogs (the ``loyalty_changes`` export).

Two changelog topics share the member id key space: ``members`` (display
name) and ``tiers`` (tier name). A null value deletes the key on its side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import table_join_changelog
from eventide.operators.scan import ScanSpec, prefix_scan, time_block
from eventide.sources.topics import read_records

TABLE = "loyalty_changes"


def loyalty_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_records(spark, base_dir, TABLE, topics=("members", "tiers"), columns=["key", "value", "ts"]).where(
        F.col("key").isNotNull()
    )


def member_benefits_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current inner join of the member table with the tier table."""
    df = loyalty_changes(spark, base_dir)
    last = df.groupBy("key").agg(
        F.max_by(F.col("value"), F.when(F.col("topic") == "members", F.col("log_offset"))).alias("member_last"),
        F.max(F.when(F.col("topic") == "members", F.col("log_offset"))).alias("_m_off"),
        F.max_by(F.col("value"), F.when(F.col("topic") == "tiers", F.col("log_offset"))).alias("tier_last"),
        F.max(F.when(F.col("topic") == "tiers", F.col("log_offset"))).alias("_t_off"),
    )
    present = last.where(F.col("member_last").isNotNull() & F.col("tier_last").isNotNull())
    return present.select(
        "key",
        F.col("member_last").alias("member"),
        F.col("tier_last").alias("tier"),
        F.concat(F.col("member_last"), F.lit("|"), F.col("tier_last")).alias("value"),
    )


def tier_member_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many current members hold each tier (exact tier text)."""
    return member_benefits_snapshot(spark, base_dir).groupBy("tier").agg(F.count(F.lit(1)).alias("members"))


def benefits_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_join_changelog(loyalty_changes(spark, base_dir), "members", "tiers")


def member_benefits_changelog(spark: SparkSession, base_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """Changelog of the member-with-tier join: updates while both exist, tombstones on delete."""
    return benefits_changelog(spark, base_dir).select("log_offset", "key", F.col("joined").alias("value"), *also)


def member_tier_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time intervals during which each name-tier pairing was in force.

    The end of an interval is the time of the key's next changelog row, found
    by a backward running minimum (blocked by event time).
    """
    rows = benefits_changelog(spark, base_dir).select("key", "ts", "log_offset", "topic", F.col("joined").alias("value"))
    nxt = prefix_scan(
        rows,
        ["key"],
        ["ts", "log_offset", "topic"],
        [ScanSpec("_next", "min", F.struct(F.col("ts").alias("t"), F.col("log_offset").alias("o"), F.col("topic").alias("p")), inclusive=False)],
        block=time_block("ts", 3_600_000),
        descending=True,
    )
    return nxt.where(F.col("value").isNotNull()).select(
        "key", "value", F.col("ts").alias("valid_from"), F.col("_next.t").alias("valid_to")
    )


_LOY = """(SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM loyalty_changes
          WHERE key IS NOT NULL AND topic IN ('members', 'tiers'))"""

MEMBER_BENEFITS_SNAPSHOT_SQL = f"""
WITH m AS (SELECT key, arg_max({{'v': value}}, log_offset).v AS v FROM {_LOY} WHERE topic = 'members' GROUP BY key),
t AS (SELECT key, arg_max({{'v': value}}, log_offset).v AS v FROM {_LOY} WHERE topic = 'tiers' GROUP BY key)
SELECT key, m.v AS member, t.v AS tier, m.v || '|' || t.v AS value
FROM m JOIN t USING (key) WHERE m.v IS NOT NULL AND t.v IS NOT NULL
"""

TIER_MEMBER_COUNTS_SQL = f"""
WITH m AS (SELECT key, arg_max({{'v': value}}, log_offset).v AS v FROM {_LOY} WHERE topic = 'members' GROUP BY key),
t AS (SELECT key, arg_max({{'v': value}}, log_offset).v AS v FROM {_LOY} WHERE topic = 'tiers' GROUP BY key)
SELECT t.v AS tier, count(*) AS members FROM m JOIN t USING (key) WHERE m.v IS NOT NULL AND t.v IS NOT NULL GROUP BY t.v
"""

_CHANGELOG_CTE = f"""
WITH s AS (SELECT *,
  last_value(CASE WHEN topic = 'members' THEN {{'v': value}} END IGNORE NULLS) OVER w AS l_now,
  last_value(CASE WHEN topic = 'tiers' THEN {{'v': value}} END IGNORE NULLS) OVER w AS r_now,
  last_value(CASE WHEN topic = 'members' THEN {{'v': value}} END IGNORE NULLS) OVER wb AS l_before,
  last_value(CASE WHEN topic = 'tiers' THEN {{'v': value}} END IGNORE NULLS) OVER wb AS r_before
  FROM {_LOY}
  WINDOW w AS (PARTITION BY key ORDER BY ts, log_offset, topic ROWS UNBOUNDED PRECEDING),
         wb AS (PARTITION BY key ORDER BY ts, log_offset, topic ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
e AS (SELECT key, ts, log_offset, topic,
             CASE WHEN l_now.v IS NOT NULL AND r_now.v IS NOT NULL THEN l_now.v || '|' || r_now.v END AS value,
             (l_now.v IS NOT NULL AND r_now.v IS NOT NULL) AS both_now,
             (l_before.v IS NOT NULL AND r_before.v IS NOT NULL) AS both_before
      FROM s)
"""

MEMBER_BENEFITS_CHANGELOG_SQL = _CHANGELOG_CTE + """
SELECT log_offset, key, value FROM e WHERE both_now OR both_before
"""

MEMBER_TIER_INTERVALS_SQL = _CHANGELOG_CTE + """,
c AS (SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY ts, log_offset, topic) AS nxt FROM e WHERE both_now OR both_before)
SELECT key, value, ts AS valid_from, nxt AS valid_to FROM c WHERE value IS NOT NULL
"""
