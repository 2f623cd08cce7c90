"""Reading message-log topic exports as DataFrames.

A topic export holds one row per delivered record in a fixed envelope. The
readers here always apply the declared schema (never inference), so a table
whose timestamps were written without a zone still reads as UTC ``timestamp``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

ENVELOPE_FIELDS = [
    T.StructField("log_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
]
ENVELOPE_SCHEMA = T.StructType(ENVELOPE_FIELDS)
ENVELOPE_WITH_HEADERS_SCHEMA = T.StructType(ENVELOPE_FIELDS + [T.StructField("headers", HEADER_TYPE)])

# Columns that identify one delivered record; consumer replays repeat them.
RECORD_ID = ("topic", "partition_id", "log_offset")

# Topic exports that carry record headers.
TABLES_WITH_HEADERS = frozenset({"payment_msgs", "order_topics"})

VIEW_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("client", T.StringType()),
    ]
)


#: The topics that jobs read, by the names that they know them under.
TOPICS = (
    "tower-pings", "page-clicks", "device-status", "payments", "retry-1", "retry-2", "products", "orders", "purchases",
    "shipments", "impressions", "clicks", "members", "tiers", "ride-fares", "user-preferences", "app-logs",
)


def topic_names(spark: SparkSession) -> dict[str, str]:
    """The name of each topic in the exports: the session setting ``eventide.topic.<topic>``, else its own."""
    return {topic: spark.conf.get(f"eventide.topic.{topic}", topic) for topic in TOPICS}


def known_topics(df: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Records of ``topics`` (default: all), with renamed topics under the names that jobs know.

    A topic that is read under another name hides one that happens to bear its own.
    """
    names = topic_names(df.sparkSession)
    if topics is not None:
        df = df.where(F.col("topic").isin([names.get(t, t) for t in topics]))
    renamed = {name: topic for topic, name in names.items() if name != topic}
    if not renamed:
        return df
    hidden = [topic for topic in renamed.values() if topic not in names.values()]
    known = F.create_map(*[F.lit(x) for pair in renamed.items() for x in pair])
    return df.where(~F.col("topic").isin(hidden)).withColumn("topic", F.coalesce(known[F.col("topic")], "topic"))


def table_path(base_dir: str, table: str) -> str:
    """Location of one exported table below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def envelope_schema(with_headers: bool) -> T.StructType:
    return ENVELOPE_WITH_HEADERS_SCHEMA if with_headers else ENVELOPE_SCHEMA


def read_topic_export(spark: SparkSession, path: str, with_headers: bool = False) -> DataFrame:
    """Batch read of one topic export with the declared envelope schema."""
    return known_topics(spark.read.schema(envelope_schema(with_headers)).parquet(path))


def read_topic_stream(
    spark: SparkSession,
    path: str,
    with_headers: bool = False,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Streaming read of a folder of topic export files (one file per batch of records).

    On a cluster with a Kafka connector the same downstream code takes
    ``spark.readStream.format("kafka")`` projected to this envelope.
    """
    reader = spark.readStream.schema(envelope_schema(with_headers))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    return known_topics(reader.parquet(path))


def distinct_records(df: DataFrame) -> DataFrame:
    """Drop consumer replays: rows equal in (topic, partition_id, log_offset) are copies.

    Copies repeat the whole row, so a plain ``distinct`` over the (already
    pruned) columns removes them. It plans as a hash aggregate with no
    aggregate buffers, combined map-side; the shuffle is hashed on the whole
    row, which is uniform, so a hot key does not skew it.
    """
    return df.distinct()


def read_records(
    spark: SparkSession,
    base_dir: str,
    table: str,
    topics: Sequence[str] | None = None,
    columns: Iterable[str] | None = None,
    with_headers: bool | None = None,
) -> DataFrame:
    """Distinct records of a topic export, optionally limited to some topics.

    The topic filter and column list are applied before the replay shuffle so
    that they reach the parquet scan.
    """
    if with_headers is None:
        with_headers = table in TABLES_WITH_HEADERS and columns is not None and "headers" in columns
    df = known_topics(spark.read.schema(envelope_schema(with_headers)).parquet(table_path(base_dir, table)), topics)
    if columns is not None:
        wanted = list(dict.fromkeys(list(RECORD_ID) + list(columns)))
        df = df.select(*wanted)
    return distinct_records(df)


def read_view_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VIEW_REQUEST_SCHEMA).parquet(path)
