"""Ingest all raw topic exports into one clean record table.

Every export is read with the declared envelope schema (never inferred). A
row is valid when its position columns and time are present and every header
has a name. Valid rows that share a record id are one record when they are
identical copies; if copies disagree in any other column, all of them are
quarantined together with the invalid rows. The record table is written
partitioned by topic, replacing any earlier output, so a rerun over the same
input adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sinks.storage import fresh_folder
from eventide.sources.topics import HEADER_TYPE, TABLES_WITH_HEADERS, read_topic_export, table_path

TOPIC_EXPORTS = (
    "sensor_readings",
    "click_stream",
    "device_status",
    "payment_msgs",
    "product_changes",
    "order_topics",
    "ad_events",
    "loyalty_changes",
    "ride_fares",
    "pref_updates",
    "log_lines",
)
RECORD_KEY = ("source_table", "topic", "partition_id", "log_offset")
RECORD_COLUMNS = ("source_table", "topic", "partition_id", "log_offset", "key", "value", "ts")


def all_exports(spark: SparkSession, base_dir: str, tables=TOPIC_EXPORTS) -> DataFrame:
    frames = []
    for t in tables:
        df = read_topic_export(spark, table_path(base_dir, t), with_headers=t in TABLES_WITH_HEADERS)
        if "headers" not in df.columns:
            df = df.withColumn("headers", F.lit(None).cast(HEADER_TYPE))
        frames.append(df.withColumn("source_table", F.lit(t)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def validate_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records, quarantined rows with a ``reason`` column).

    One exchange on the record id brings all copies of a record together.
    Within each id, copies conflict when the smallest and largest payload
    differ; removing identical copies and splitting off conflicts then need
    no further shuffle. Record ids are near-unique, so the exchange is not
    skewed by busy keys.
    """
    headers_ok = F.coalesce(F.forall("headers", lambda h: h["key"].isNotNull()), F.lit(True))
    valid = (
        F.col("log_offset").isNotNull()
        & F.col("topic").isNotNull()
        & F.col("partition_id").isNotNull()
        & F.col("ts").isNotNull()
        & headers_ok
    )
    staged = raw.withColumn("_valid", valid)
    good = staged.where("_valid").drop("_valid").repartition(*RECORD_KEY)
    payload = F.struct("key", "value", "ts", "headers")
    same_id = Window.partitionBy(*RECORD_KEY)
    marked = good.withColumn("_conflict", ~F.min(payload).over(same_id).eqNullSafe(F.max(payload).over(same_id)))
    records = marked.where(~F.col("_conflict")).select(*RECORD_COLUMNS).distinct()
    conflict_rows = marked.where("_conflict").drop("_conflict").withColumn("reason", F.lit("conflicting copies"))
    invalid_rows = staged.where(~F.col("_valid")).drop("_valid").withColumn("reason", F.lit("invalid envelope"))
    quarantine = invalid_rows.unionByName(conflict_rows)
    return records, quarantine


def write_ingest(records: DataFrame, quarantine: DataFrame, folder: str) -> None:
    """Replace the record table and the quarantine table in one write.

    Both go to one output partitioned by ``output`` (``records`` or
    ``quarantine``) and by ``topic``, so the validation runs once and the two
    tables are committed together. The ``rebalance`` hint lets adaptive
    execution size the output partitions by topic (splitting large topics,
    merging small ones), so each topic is written as a few large files
    rather than one small file per task.
    """
    tagged = records.withColumn("headers", F.lit(None).cast(HEADER_TYPE)).withColumn("reason", F.lit(None).cast("string"))
    both = tagged.withColumn("output", F.lit("records")).unionByName(quarantine.withColumn("output", F.lit("quarantine")))
    both.hint("rebalance", "output", "topic").write.mode("overwrite").partitionBy("output", "topic").parquet(folder)


def read_ingested(spark: SparkSession, folder: str, output: str = "records") -> DataFrame:
    return spark.read.option("basePath", folder).parquet(f"{folder}/output={output}")


def ingest_topic_exports(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Validate all topic exports, quarantine bad rows and store one clean record table.

    Each run writes a folder of its own, so results of earlier runs stay readable;
    a ``folder`` that the caller names is overwritten.
    """
    folder = folder or fresh_folder(spark, "ingest_topic_exports")
    records, quarantine = validate_records(all_exports(spark, base_dir))
    write_ingest(records, quarantine, folder)
    return read_ingested(spark, folder).select(*RECORD_COLUMNS)


INGEST_TOPIC_EXPORTS_SQL = "WITH u AS (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, topic, partition_id, log_offset, key, value, ts, "
    + ("to_json(headers)" if t in TABLES_WITH_HEADERS else "NULL")
    + f" AS h, {'len(list_filter(headers, lambda x: x.key IS NULL))' if t in TABLES_WITH_HEADERS else '0'} AS bad_h FROM {t}"
    for t in TOPIC_EXPORTS
) + """),
v AS (SELECT * FROM u WHERE log_offset IS NOT NULL AND topic IS NOT NULL AND partition_id IS NOT NULL
                         AND ts IS NOT NULL AND coalesce(bad_h, 0) = 0),
g AS (SELECT source_table, topic, partition_id, log_offset, count(DISTINCT {'k': key, 'v': value, 't': ts, 'h': h}) AS n,
             any_value({'k': key, 'v': value, 't': ts}) AS r
      FROM v GROUP BY ALL)
SELECT source_table, topic, partition_id, log_offset, r.k AS key, r.v AS value, r.t AS ts FROM g WHERE n = 1
"""
