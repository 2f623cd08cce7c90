"""Jobs over application log lines (the ``log_lines`` export), keyed by host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import ASCII_SPACE_CLASS, count_ipv4, is_blank, mask_ipv4, split_words, upper_full
from eventide.operators.windows import utc_hour
from eventide.sources.topics import RECORD_ID, read_records

TABLE = "log_lines"
# Levels recognised as the first word of a line; anything else is OTHER.
LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")


def log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_records(spark, base_dir, TABLE, columns=["key", "value", "ts"])


def words_of(df: DataFrame, ids: Sequence[str] = ("log_offset",)) -> DataFrame:
    """Drop blank lines, upper-case the rest and emit one row per word.

    Words are split at runs of ASCII white space; trailing empty pieces are
    dropped and a leading empty piece is kept. ``token_pos`` is 0-based. The
    columns ``ids`` tell which record a word is from.
    """
    kept = df.where(~is_blank("value"))
    return kept.select(
        *ids, "key", F.posexplode(split_words(upper_full("value"))).alias("token_pos", "word")
    ).select(ids[0], F.col("token_pos").cast("int").alias("token_pos"), "key", "word", *ids[1:])


def clean_log_words(spark: SparkSession, base_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """The log-cleaning job: one upper-cased word per row, blank lines dropped."""
    return words_of(log_records(spark, base_dir), ["log_offset", *also])


def log_word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each word and the number of distinct lines holding it."""
    w = words_of(log_records(spark, base_dir), RECORD_ID)
    return w.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct(F.struct(*RECORD_ID)).alias("lines")
    )


def masked_lines(df: DataFrame, drop_prefix: str = "IGNORE") -> DataFrame:
    """Upper-case, drop lines starting with ``drop_prefix``, mask IPv4 addresses."""
    up = df.where(F.col("value").isNotNull()).withColumn("_up", upper_full("value"))
    kept = up.where(~F.col("_up").startswith(drop_prefix))
    return kept.select(
        "log_offset", "key", mask_ipv4("_up").alias("value"), count_ipv4("_up").alias("masked")
    )


def mask_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines cleaned for storage: upper-cased, health checks dropped, IPv4 masked."""
    return masked_lines(log_records(spark, base_dir))


def log_level_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host, hour and level: the number of log lines."""
    df = log_records(spark, base_dir).where(F.col("value").isNotNull())
    first = F.regexp_extract(upper_full("value"), f"\\A{ASCII_SPACE_CLASS}*([^ \\t\\n\\x0B\\f\\r]*)", 1)
    level = F.when(first.isin(*LEVELS), first).otherwise(F.lit("OTHER"))
    return df.groupBy("key", utc_hour("ts").alias("hour"), level.alias("level")).agg(
        F.count(F.lit(1)).alias("lines")
    )


_LOGS = "(SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM log_lines)"

LOG_LEVEL_COUNTS_HOURLY_SQL = f"""
WITH l AS (SELECT key, ts, regexp_extract(upper(value), '^[ \\t\\n\\x0B\\f\\r]*([^ \\t\\n\\x0B\\f\\r]*)', 1) AS w
           FROM {_LOGS} WHERE value IS NOT NULL)
SELECT key, date_trunc('hour', ts) AS hour,
       CASE WHEN w IN ('DEBUG', 'INFO', 'WARN', 'ERROR') THEN w ELSE 'OTHER' END AS level, count(*) AS lines
FROM l GROUP BY ALL
"""
