"""Jobs over ride fares (the ``ride_fares`` export), keyed by driver id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_decimal_text
from eventide.operators.aggregates import fold_concat, fold_concat_changes, running_count
from eventide.sources.topics import read_records

TABLE = "ride_fares"
# A fare: optional '-', ASCII digits, optionally '.' and one or two digits.
FARE_PATTERN = "\\A-?[0-9]+(?:\\.[0-9]{1,2})?\\z"
FOLDS = {"reduced": ",", "aggregated": "|"}


def fares(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_records(spark, base_dir, TABLE, columns=["key", "value", "ts"]).where(F.col("key").isNotNull())


def counted_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fare records with a driver and a value (blank or junk values still count)."""
    return fares(spark, base_dir).where(F.col("value").isNotNull())


def ride_count_changelog(spark: SparkSession, base_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """Running count of fares per driver, one row per fare record."""
    return running_count(counted_fares(spark, base_dir)).select("log_offset", "key", "count", *also)


def ride_reduce_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver: fare texts folded in arrival order with ',' (reduce) and '|' (aggregate)."""
    return fold_concat(counted_fares(spark, base_dir), FOLDS).select("key", "reduced", "aggregated", "n")


def ride_concat_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both folded strings after every fare record."""
    return fold_concat_changes(counted_fares(spark, base_dir), FOLDS).select("log_offset", "key", "reduced", "aggregated")


def driver_fare_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver: rides with a parsable fare, their exact total and maximum, and bad fares."""
    df = fares(spark, base_dir).withColumn("fare", parse_decimal_text("value", FARE_PATTERN, 38, 2))
    return df.groupBy("key").agg(
        F.count("fare").alias("rides"),
        F.sum("fare").cast("decimal(38,2)").alias("total_fare"),
        F.max("fare").cast("decimal(38,2)").alias("max_fare"),
        F.count(F.when(F.col("fare").isNull(), 1)).alias("bad_fares"),
    )


_FARES = "(SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM ride_fares WHERE key IS NOT NULL)"

RIDE_COUNT_CHANGELOG_SQL = f"""
SELECT log_offset, key, count(*) OVER (PARTITION BY key ORDER BY log_offset ROWS UNBOUNDED PRECEDING) AS count
FROM {_FARES} WHERE value IS NOT NULL
"""

_FOLD_CTE = f"""
WITH v AS (SELECT *, min(CASE WHEN value <> '' THEN log_offset END) OVER (PARTITION BY key) AS first_ne
           FROM {_FARES} WHERE value IS NOT NULL)
"""

RIDE_REDUCE_AGGREGATE_SQL = _FOLD_CTE + """
SELECT key,
       coalesce(string_agg(value, ',' ORDER BY log_offset) FILTER (WHERE log_offset >= first_ne), '') AS reduced,
       coalesce(string_agg(value, '|' ORDER BY log_offset) FILTER (WHERE log_offset >= first_ne), '') AS aggregated,
       count(*) AS n
FROM v GROUP BY key
"""

RIDE_CONCAT_CHANGELOG_SQL = _FOLD_CTE + """
SELECT log_offset, key,
       coalesce(string_agg(CASE WHEN log_offset >= first_ne THEN value END, ',') OVER w, '') AS reduced,
       coalesce(string_agg(CASE WHEN log_offset >= first_ne THEN value END, '|') OVER w, '') AS aggregated
FROM v WINDOW w AS (PARTITION BY key ORDER BY log_offset ROWS UNBOUNDED PRECEDING)
"""

DRIVER_FARE_METRICS_SQL = f"""
WITH f AS (SELECT key, CASE WHEN regexp_full_match(value, '-?[0-9]+(\\.[0-9]{{1,2}})?')
                       THEN CAST(value AS DECIMAL(38, 2)) END AS fare FROM {_FARES})
SELECT key, count(fare) AS rides, CAST(sum(fare) AS DECIMAL(38, 2)) AS total_fare, max(fare) AS max_fare,
       count(*) FILTER (WHERE fare IS NULL) AS bad_fares
FROM f GROUP BY key
"""
