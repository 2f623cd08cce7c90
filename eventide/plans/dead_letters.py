"""One table of all records that the payment, purchase and click jobs reject, for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.routing import retry_destination
from eventide.plans import catalog, clicks, payments
from eventide.sinks.batches import BatchTables
from eventide.sinks.storage import job_folder
from eventide.sources.topics import RECORD_ID

COLUMNS = ["source_table", *RECORD_ID, "key", "value", "ts", "reason"]
IDS = ["source_table", *RECORD_ID]


def rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected record as it was sent, with its table and the reason."""
    failed = payments.payment_records(spark, base_dir).where(retry_destination("value") == "dlq")
    undecodable = catalog.decode_purchase_payloads(catalog.purchases(spark, base_dir))[1]
    malformed = clicks.rekey_by_user(clicks.clicks(spark, base_dir))[1]
    found = [(payments.TABLE, "failed_payment", failed), (catalog.ORDERS_TABLE, "undecodable_purchase", undecodable), (clicks.TABLE, "malformed_click", malformed)]
    first, *others = [rows.withColumns({"source_table": F.lit(table), "reason": F.lit(reason)}).select(*COLUMNS) for table, reason, rows in found]
    for rows in others:
        first = first.unionByName(rows)
    return first


def add_dead_letters(spark: SparkSession, rejected: DataFrame, folder: str) -> DataFrame:
    """Add the rejected records that the table in ``folder`` lacks, in one commit; return the whole table."""
    tables = BatchTables(spark, folder, before=BatchTables(spark, folder).size)
    stored = tables.read("dead_letters")
    tables.add("dead_letters", rejected if stored is None else rejected.join(stored.select(*IDS), IDS, "left_anti"))
    tables.commit()
    return BatchTables(spark, folder).read("dead_letters")


def collect_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dead-letter table of these exports; running it again adds only what is new."""
    return add_dead_letters(spark, rejected_records(spark, base_dir), job_folder(spark, "dead_letters", base_dir))
