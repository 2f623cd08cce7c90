"""Jobs over ad impressions and clicks (the ``ad_events`` export).

Impressions and clicks share the impression id as key. A click is credited
to an impression of the same key stamped within ten seconds either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import interval_join
from eventide.operators.windows import utc_hour
from eventide.sources.topics import RECORD_ID, read_records

TABLE = "ad_events"
BAND_MS = 10_000


def _topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    return read_records(spark, base_dir, TABLE, topics=(topic,), columns=["key", "value", "ts"]).where(
        F.col("key").isNotNull()
    )


def impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _topic(spark, base_dir, "impressions").where(F.col("value").isNotNull())


def join_impressions_clicks(spark: SparkSession, base_dir: str, band_ms: int = BAND_MS) -> DataFrame:
    """Every impression paired with every same-key click stamped within the band."""
    left = impressions(spark, base_dir).select(F.col("log_offset").alias("left_offset"), "key", F.col("value").alias("l_value"), "ts")
    right = _topic(spark, base_dir, "clicks").where(F.col("value").isNotNull()).select(
        F.col("log_offset").alias("right_offset"), "key", F.col("value").alias("r_value"), "ts"
    )
    pairs = interval_join(left, right, "key", "ts", band_ms, band_ms)
    return pairs.select(
        "left_offset",
        "right_offset",
        "key",
        F.concat(F.col("l_value"), F.lit("|"), F.col("r_value")).alias("value"),
        F.greatest("l_ts", "r_ts").alias("ts"),
    )


def campaign_click_through(spark: SparkSession, base_dir: str, band_ms: int = BAND_MS) -> DataFrame:
    """Per campaign: impressions, impressions clicked within the band, pairs and rate."""
    imp = impressions(spark, base_dir).select(
        F.struct(*RECORD_ID).alias("imp_id"), "key", "ts", F.substring_index("value", "|", 1).alias("campaign")
    )
    clicks = _topic(spark, base_dir, "clicks").where(F.col("value").isNotNull()).select("key", "ts")
    pairs = interval_join(imp, clicks, "key", "ts", band_ms, band_ms)
    per_imp = pairs.groupBy("campaign", "imp_id").agg(F.count(F.lit(1)).alias("n"))
    clicked = per_imp.groupBy("campaign").agg(F.count(F.lit(1)).alias("clicked"), F.sum("n").alias("pairs"))
    totals = imp.groupBy("campaign").agg(F.count(F.lit(1)).alias("impressions"))
    out = totals.join(clicked, "campaign", "left")
    return out.select(
        "campaign",
        "impressions",
        F.coalesce("clicked", F.lit(0)).cast("bigint").alias("clicked"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        (F.coalesce("clicked", F.lit(0)) / F.col("impressions")).cast("double").alias("ctr"),
    )


def unattributed_clicks(spark: SparkSession, base_dir: str, band_ms: int = BAND_MS) -> DataFrame:
    """Clicks that no same-key impression explains within the band, per hour and reason."""
    clicks = _topic(spark, base_dir, "clicks").select(F.struct(*RECORD_ID).alias("click_id"), "key", "ts")
    imp = impressions(spark, base_dir).select("key", "ts")
    attributed = interval_join(clicks, imp, "key", "ts", band_ms, band_ms).select("click_id").distinct()
    keys_with_imp = imp.select(F.col("key").alias("_ik")).distinct()
    lost = clicks.join(attributed, "click_id", "left_anti")
    labelled = lost.join(keys_with_imp, F.col("key") == F.col("_ik"), "left").select(
        utc_hour("ts").alias("hour"),
        F.when(F.col("_ik").isNull(), F.lit("no_impression")).otherwise(F.lit("outside_band")).alias("reason"),
    )
    return labelled.groupBy("hour", "reason").agg(F.count(F.lit(1)).alias("clicks"))


_ADS = "(SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM ad_events WHERE key IS NOT NULL)"

JOIN_IMPRESSIONS_CLICKS_SQL = f"""
SELECT l.log_offset AS left_offset, r.log_offset AS right_offset, l.key, l.value || '|' || r.value AS value,
       greatest(l.ts, r.ts) AS ts
FROM {_ADS} l JOIN {_ADS} r ON l.key = r.key
WHERE l.topic = 'impressions' AND r.topic = 'clicks' AND l.value IS NOT NULL AND r.value IS NOT NULL
  AND abs(epoch_us(r.ts) // 1000 - epoch_us(l.ts) // 1000) <= 10000
"""

CAMPAIGN_CLICK_THROUGH_SQL = f"""
WITH i AS (SELECT partition_id, log_offset, key, ts, split_part(value, '|', 1) AS campaign FROM {_ADS}
           WHERE topic = 'impressions' AND value IS NOT NULL),
c AS (SELECT key, ts FROM {_ADS} WHERE topic = 'clicks' AND value IS NOT NULL),
p AS (SELECT i.partition_id, i.log_offset, count(c.key) AS n FROM i LEFT JOIN c ON c.key = i.key
        AND abs(epoch_us(c.ts) // 1000 - epoch_us(i.ts) // 1000) <= 10000 GROUP BY ALL)
SELECT campaign, count(*) AS impressions, count(*) FILTER (WHERE n > 0) AS clicked, CAST(sum(n) AS BIGINT) AS pairs,
       (count(*) FILTER (WHERE n > 0))::DOUBLE / count(*) AS ctr
FROM i JOIN p USING (partition_id, log_offset) GROUP BY campaign
"""

UNATTRIBUTED_CLICKS_SQL = f"""
WITH c AS (SELECT log_offset, key, ts FROM {_ADS} WHERE topic = 'clicks'),
i AS (SELECT key, ts FROM {_ADS} WHERE topic = 'impressions' AND value IS NOT NULL),
a AS (SELECT c.*, EXISTS (SELECT 1 FROM i WHERE i.key = c.key
                          AND abs(epoch_us(c.ts) // 1000 - epoch_us(i.ts) // 1000) <= 10000) AS hit,
             EXISTS (SELECT 1 FROM i WHERE i.key = c.key) AS any_imp
      FROM c)
SELECT date_trunc('hour', ts) AS hour, CASE WHEN any_imp THEN 'outside_band' ELSE 'no_impression' END AS reason,
       count(*) AS clicks
FROM a WHERE NOT hit GROUP BY ALL
"""
