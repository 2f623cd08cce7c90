"""Streams joined with the value that a changelog table had at each record's time.

Both inputs are streams and may be late, in any order: a record can arrive
before the table change that it should meet. So the job stores all records and
all changes. When a change arrives late, the stored records that it is now in force
for are joined again, and the new result replaces the old one. The final result
is that of the batch join, whatever was read first and wherever micro-batches
were cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.joins import asof_lookup
from eventide.sinks.batches import BatchTables, newest, run_batches
from eventide.sources.topics import RECORD_ID
from eventide.streaming.exports import exported_stream, run_to_end

COLUMNS = [*RECORD_ID, "key", "value", "ts"]


def _once(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(list(RECORD_ID))


def _add_joined(tables: BatchTables, events: DataFrame, changes: DataFrame, output: str) -> None:
    """Join new ``events``, and the stored ones that new ``changes`` are in force for, and add the results to ``output``."""
    events, changes = _once(events), _once(changes).withColumn("batch", F.lit(tables.batch))
    history, stored = tables.read("table_changes"), tables.read("stream_records")
    tables.add("table_changes", changes, merge=_once)
    tables.add("stream_records", events, merge=_once)

    # A late change matters to stored records from its own time on; Parquet skips files that end earlier.
    earliest = changes.agg(F.min("ts").alias("ts")).first().ts
    due = events.withColumn("new", F.lit(True))
    if stored is not None and earliest is not None:
        since = changes.groupBy(F.col("key").alias("changed")).agg(F.min("ts").alias("since"))
        reached = stored.where(F.col("ts") >= F.lit(earliest)).join(since, (F.col("key") == F.col("changed")) & (F.col("ts") >= F.col("since")), "left_semi")
        due = due.unionByName(_once(reached).withColumn("new", F.lit(False)))
    if history is not None:
        changes = _once(changes.unionByName(history.join(due.select("key").distinct(), "key", "left_semi")))
    met = asof_lookup(due, changes, order=["log_offset", "partition_id"], out="table_value", also=["batch"])
    results = met.where(F.col("new") | (F.col("batch") == tables.batch)).drop("new")
    tables.add(output, results.withColumn("batch", F.lit(tables.batch)), merge=lambda rows: newest(rows, RECORD_ID))


def joined_records(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """The current result for every record read so far: its columns and ``table_value``, null if none was in force."""
    return newest(BatchTables(spark, folder).read(output), RECORD_ID).drop("batch")


def shipments_products_stream(
    src: DataFrame, folder: str, checkpoint_dir: str, events: str = "shipments", changes: str = "products", output: str = "shipments-products", **kw
) -> StreamingQuery:
    """Tag shipment events with their product's name in force. ``src`` holds both topics; see ``joined_shipments``."""

    def job(tables: BatchTables, records: DataFrame) -> None:
        keyed = records.where(F.col("key").isNotNull()).select(*COLUMNS)
        _add_joined(tables, keyed.where((F.col("topic") == events) & F.col("value").isNotNull()), keyed.where(F.col("topic") == changes), output)

    return run_batches(src, job, folder, checkpoint_dir, **kw)


def joined_shipments(spark: SparkSession, folder: str, output: str = "shipments-products") -> DataFrame:
    """Shipments whose product has a name, as ``key`` and ``value|name``."""
    found = joined_records(spark, folder, output).where(F.col("table_value").isNotNull())
    return found.select("topic", "partition_id", "log_offset", "key", F.concat_ws("|", "value", "table_value").alias("value"), "ts")


def orders_by_product_stream(
    src: DataFrame, folder: str, checkpoint_dir: str, events: str = "orders", changes: str = "products", output: str = "orders-by-product", **kw
) -> StreamingQuery:
    """Key orders by product id and attach the product's name in force. ``src`` holds both topics; see ``enriched_orders``."""

    def job(tables: BatchTables, records: DataFrame) -> None:
        records = records.select(*COLUMNS)
        orders = records.where((F.col("topic") == events) & F.col("value").isNotNull()).withColumn("key", F.col("value"))
        _add_joined(tables, orders, records.where((F.col("topic") == changes) & F.col("key").isNotNull()), output)

    return run_batches(src, job, folder, checkpoint_dir, **kw)


def enriched_orders(spark: SparkSession, folder: str, output: str = "orders-by-product") -> DataFrame:
    """Orders under their product id, as ``id:name``, or ``id:null`` where the product has no name."""
    value = F.concat_ws(":", "key", F.coalesce("table_value", F.lit("null")))
    return joined_records(spark, folder, output).select("topic", "partition_id", "log_offset", "key", value.alias("value"), "ts")


def _orders_and_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return exported_stream(spark, base_dir, "order_topics").select(*COLUMNS).unionByName(exported_stream(spark, base_dir, "product_changes").select(*COLUMNS))


def stream_join_shipments_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming shipment tagging run over the order and product exports."""
    folder = run_to_end(spark, "stream_join_shipments_products", _orders_and_products(spark, base_dir), shipments_products_stream)
    return joined_shipments(spark, folder).select("partition_id", "log_offset", "key", "value")


def stream_enrich_orders_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming order enrichment run over the order and product exports."""
    folder = run_to_end(spark, "stream_enrich_orders_by_product", _orders_and_products(spark, base_dir), orders_by_product_stream)
    return enriched_orders(spark, folder).select("partition_id", "log_offset", "key", "value")
