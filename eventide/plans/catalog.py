"""Jobs over orders, purchases, shipments and the product catalog.

``product_changes`` is a changelog: per product id the last record wins and a
null value deletes the product. The catalog holds a bounded number of
products, so its current snapshot may be copied to every task; the as-of
jobs instead merge the changelog with the order stream to see the name in
force when each order arrived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.payloads import json_object_fields
from eventide.functions.text import upper_full
from eventide.operators.joins import asof_lookup, replicated_lookup
from eventide.operators.scan import ScanSpec, prefix_scan, time_block
from eventide.sinks.storage import fresh_folder, job_folder, read_latest, write_version
from eventide.sources.tables import latest_per_key, table_snapshot
from eventide.sources.topics import read_records

ORDERS_TABLE = "order_topics"
PRODUCTS_TABLE = "product_changes"
PURCHASE_FIELDS = {"purchaseId": "string", "productId": "string", "qty": "int"}
OUTBOX_DESTINATIONS = ("processed-orders", "orders-outbox")


def product_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_records(spark, base_dir, PRODUCTS_TABLE, columns=["key", "value", "ts"]).where(F.col("key").isNotNull())


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current catalog: key, name, last_offset, updated_at."""
    snap = table_snapshot(product_changes(spark, base_dir), payload=("value", "ts", "log_offset"))
    return snap.select("key", F.col("value").alias("name"), F.col("log_offset").alias("last_offset"), F.col("ts").alias("updated_at"))


def product_catalog_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product changelog read as a table: latest name per id, deletions removed."""
    return catalog(spark, base_dir)


def compacted_changelog(changes: DataFrame) -> DataFrame:
    """Last record per product id, tombstones included."""
    return latest_per_key(changes, payload=("value", "ts", "log_offset", "partition_id"))


def compact_product_changelog(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Compact the product changelog and replace the stored compacted log atomically.

    The compacted log is written as a new committed version of a versioned
    table; readers only ever see complete versions.
    """
    folder = folder or job_folder(spark, "compacted_product_log", base_dir)
    write_version(compacted_changelog(product_changes(spark, base_dir)), folder)
    return read_latest(spark, folder)


_STORED_CATALOG = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def merge_increment(stored: DataFrame | None, increment: DataFrame) -> DataFrame:
    """Merge one changelog increment into the stored product table.

    Per key the record with the largest offset decides; tombstones are kept
    in the stored table (``name`` null) so that re-applying an older
    increment can never revive a deleted product. Merging is therefore
    idempotent and order-independent.
    """
    latest = latest_per_key(increment, payload=("value", "ts", "log_offset")).select(
        "key", F.col("value").alias("name"), F.col("log_offset").alias("last_offset"), F.col("ts").alias("updated_at")
    )
    both = latest if stored is None else stored.unionByName(latest)
    return both.groupBy("key").agg(
        F.max_by(F.struct("name", "last_offset", "updated_at"), "last_offset").alias("_w")
    ).select("key", "_w.name", "_w.last_offset", "_w.updated_at")


def upsert_product_snapshot(
    spark: SparkSession, base_dir: str, increments: int = 3, folder: str | None = None
) -> DataFrame:
    """Maintain a stored product table by merging changelog increments into it.

    The changelog is cut into ``increments`` ranges of log offsets; each is
    merged into the stored table, which is written as a new version. The table
    starts empty, unless the caller names the ``folder`` of a stored one.
    """
    folder = folder or fresh_folder(spark, "product_table")
    changes = product_changes(spark, base_dir)
    cuts = changes.approxQuantile("log_offset", [i / increments for i in range(1, increments)], 0.0) if increments > 1 else []
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = changes
        if lo is not None:
            part = part.where(F.col("log_offset") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("log_offset") <= F.lit(hi))
        stored = read_latest(spark, folder, _STORED_CATALOG)
        write_version(merge_increment(stored, part), folder)
    return read_latest(spark, folder, _STORED_CATALOG).where(F.col("name").isNotNull())


def product_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which name each product had, from when to when. Changes to the name already in force start no new interval."""
    changes = product_changes(spark, base_dir)
    # Of several changes at one time only the last counts.
    last = F.max_by(F.struct("value"), F.struct("log_offset", "partition_id"))
    changes = changes.groupBy("key", "ts").agg(last["value"].alias("value"))
    block = time_block("ts", 3_600_000)
    before = ScanSpec("before", "max", F.struct("ts", "value"), inclusive=False)
    turns = prefix_scan(changes, ["key"], ["ts"], [before], block=block).where(~F.col("value").eqNullSafe(F.col("before.value")))
    turns = prefix_scan(turns, ["key"], ["ts"], [ScanSpec("valid_to", "min", F.col("ts"), inclusive=False)], block=block, descending=True)
    named = turns.where(F.col("value").isNotNull())
    return named.select(F.col("key").alias("product_id"), F.col("value").alias("name"), F.col("ts").alias("valid_from"), "valid_to")


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of topic ``orders`` with a value (the ordered product id)."""
    return read_records(spark, base_dir, ORDERS_TABLE, topics=("orders",), columns=["key", "value", "ts"]).where(
        F.col("value").isNotNull()
    )


def product_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per product id with its current catalog name, unknown ids included."""
    counts = orders(spark, base_dir).groupBy(F.col("value").alias("product_id")).agg(F.count(F.lit(1)).alias("orders"))
    joined = replicated_lookup(counts, catalog(spark, base_dir).select("key", "name"), F.col("product_id"), "key")
    return joined.select("product_id", "name", "orders", F.col("key").isNotNull().alias("in_catalog"))


def enrich_orders_global_catalog(spark: SparkSession, base_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """Attach the current product name to every order, keeping the order key."""
    o = orders(spark, base_dir).select("log_offset", F.col("key").alias("order_key"), F.col("value").alias("product_id"), *also)
    joined = replicated_lookup(o, catalog(spark, base_dir).select("key", "name"), F.col("product_id"), "key")
    return joined.select(
        "log_offset",
        F.col("order_key").alias("key"),
        F.concat(F.coalesce("name", F.lit("unknown")), F.lit(":"), F.col("product_id")).alias("value"),
        *also,
    )


def orders_with_name_in_force(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders re-keyed by product id, each with the product name in force on arrival."""
    o = orders(spark, base_dir).select(
        "log_offset", "ts", F.col("key").alias("order_key"), F.col("value").alias("key")
    )
    return asof_lookup(o, product_changes(spark, base_dir), out="name")


def enrich_orders_by_product(spark: SparkSession, base_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """Orders keyed by product id, each joined to the name in force when it arrived."""
    e = orders_with_name_in_force(spark, base_dir)
    return e.select(
        "log_offset",
        "key",
        F.concat(F.col("key"), F.lit(":"), F.coalesce("name", F.lit("null"))).alias("value"),
        *also,
    )


def enrich_orders_keep_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """As-of enrichment returned under the original order key."""
    e = orders_with_name_in_force(spark, base_dir)
    return e.select("log_offset", F.col("order_key").alias("key"), F.col("key").alias("product_id"), F.col("name").alias("value"))


def join_shipments_products(spark: SparkSession, base_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """Tag shipment events with the product name in force, dropping those without one."""
    s = read_records(spark, base_dir, ORDERS_TABLE, topics=("shipments",), columns=["key", "value", "ts"]).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    e = asof_lookup(s.select("log_offset", "key", "value", "ts"), product_changes(spark, base_dir), out="name")
    return e.where(F.col("name").isNotNull()).select(
        "log_offset", "key", F.concat(F.col("value"), F.lit("|"), F.col("name")).alias("value"), *also
    )


def order_latest_shipment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest shipment status per order id, with the product's current name."""
    s = read_records(spark, base_dir, ORDERS_TABLE, topics=("shipments",), columns=["key", "value", "ts"]).where(
        F.col("value").contains(" ")
    )
    parsed = s.select(
        F.substring_index("value", " ", 1).alias("status"),
        F.expr("substr(value, instr(value, ' ') + 1)").alias("order_id"),
        F.col("key").alias("product_id"),
        "ts",
        "log_offset",
    )
    latest = parsed.groupBy("order_id").agg(
        F.max_by(F.struct("status", "product_id", "ts"), F.struct("ts", "log_offset")).alias("_l")
    ).select("order_id", "_l.status", "_l.product_id", F.col("_l.ts").alias("status_ts"))
    joined = replicated_lookup(latest, catalog(spark, base_dir).select("key", "name"), F.col("product_id"), "key")
    return joined.select("order_id", "status", "product_id", F.col("name").alias("product_name"), "status_ts")


def purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_records(spark, base_dir, ORDERS_TABLE, topics=("purchases",), columns=["key", "value", "ts"])


def decode_purchase_payloads(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded purchases, rejected records with their raw value for the dead-letter table)."""
    staged = df.select(*df.columns, json_object_fields("value", PURCHASE_FIELDS).alias("_p"))
    good = staged.where("_p.ok").select(
        *df.columns,
        F.col("_p.purchaseId").alias("purchase_id"),
        F.col("_p.productId").alias("product_id"),
        F.col("_p.qty").alias("qty"),
    )
    bad = staged.where(~F.col("_p.ok")).select(*df.columns)
    return good, bad


def decode_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON purchase payloads decoded into typed columns (rejects go to a dead-letter table)."""
    good, _ = decode_purchase_payloads(purchases(spark, base_dir))
    return good.select("log_offset", "key", "purchase_id", "product_id", "qty")


def purchase_quantity_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, purchases with a quantity and total quantity per product id."""
    d = decode_purchases(spark, base_dir)
    return d.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("qty").alias("with_qty"),
        F.sum(F.col("qty").cast("bigint")).alias("total_qty"),
    )


def enrich_json_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each decoded purchase as ``name:qty`` from the current catalog, or ``unknown:qty``."""
    d = decode_purchases(spark, base_dir).where(F.col("qty").isNotNull())
    joined = replicated_lookup(d, catalog(spark, base_dir).select(F.col("key").alias("_pk"), "name"), F.col("product_id"), "_pk")
    return joined.select(
        "log_offset",
        "key",
        F.concat(F.coalesce("name", F.lit("unknown")), F.lit(":"), F.col("qty").cast("string")).alias("value"),
    )


def outbox_rows(df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Each order twice, once per destination, with the upper-cased value."""
    dest = F.explode(F.array(*[F.lit(d) for d in OUTBOX_DESTINATIONS]))
    return df.select("log_offset", dest.alias("destination"), "key", upper_full("value").alias("value"), *also)


def outbox_orders(spark: SparkSession, base_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """Orders upper-cased and delivered to the processed and outbox destinations."""
    o = read_records(spark, base_dir, ORDERS_TABLE, topics=("orders",), columns=["key", "value", "ts"])
    return outbox_rows(o, also)


def write_outbox(rows: DataFrame, output_dir: str) -> None:
    """One atomic write holding both destinations, partitioned by destination.

    Readers must load ``output_dir`` itself (not one destination folder) so
    that they see committed output only.
    """
    rows.hint("rebalance", "destination").write.mode("overwrite").partitionBy("destination").parquet(output_dir)


# Oracle SQL (DuckDB) for the exactly stated order and catalog jobs.
_PRODUCTS = "(SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM product_changes WHERE key IS NOT NULL)"
_CATALOG_CTE = f"""
WITH cat AS (SELECT key, arg_max({{'v': value}}, log_offset).v AS name, max(log_offset) AS last_offset,
                    arg_max(ts, log_offset) AS updated_at
             FROM {_PRODUCTS} GROUP BY key HAVING arg_max({{'v': value}}, log_offset).v IS NOT NULL)
"""
_ORDERS = """(SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM order_topics
             WHERE topic = 'orders' AND value IS NOT NULL)"""

PRODUCT_CATALOG_SNAPSHOT_SQL = _CATALOG_CTE + "SELECT key, name, last_offset, updated_at FROM cat"
UPSERT_PRODUCT_SNAPSHOT_SQL = PRODUCT_CATALOG_SNAPSHOT_SQL

COMPACT_PRODUCT_CHANGELOG_SQL = f"""
SELECT key, arg_max({{'v': value}}, log_offset).v AS value, arg_max(ts, log_offset) AS ts, max(log_offset) AS log_offset,
       arg_max(partition_id, log_offset) AS partition_id
FROM {_PRODUCTS} GROUP BY key
"""

PRODUCT_ORDER_COUNTS_SQL = _CATALOG_CTE + f"""
SELECT o.value AS product_id, cat.name, count(*) AS orders, bool_or(cat.key IS NOT NULL) AS in_catalog
FROM {_ORDERS} o LEFT JOIN cat ON cat.key = o.value GROUP BY o.value, cat.name
"""

ENRICH_ORDERS_GLOBAL_CATALOG_SQL = _CATALOG_CTE + f"""
SELECT o.log_offset, o.key, coalesce(cat.name, 'unknown') || ':' || o.value AS value
FROM {_ORDERS} o LEFT JOIN cat ON cat.key = o.value
"""

_ASOF_CTE = f"""
WITH u AS (SELECT key, ts, 0 AS side, log_offset, value, NULL AS order_key FROM {_PRODUCTS}
           UNION ALL
           SELECT value AS key, ts, 1 AS side, log_offset, NULL AS value, key AS order_key FROM {_ORDERS}),
f AS (SELECT *, last_value(CASE WHEN side = 0 THEN {{'v': value}} END IGNORE NULLS)
                  OVER (PARTITION BY key ORDER BY ts, side, log_offset ROWS UNBOUNDED PRECEDING) AS cur
      FROM u)
"""

ENRICH_ORDERS_BY_PRODUCT_SQL = _ASOF_CTE + """
SELECT log_offset, key, key || ':' || coalesce(cur.v, 'null') AS value FROM f WHERE side = 1
"""

ENRICH_ORDERS_KEEP_KEY_SQL = _ASOF_CTE + """
SELECT log_offset, order_key AS key, key AS product_id, cur.v AS value FROM f WHERE side = 1
"""

JOIN_SHIPMENTS_PRODUCTS_SQL = f"""
WITH u AS (SELECT key, ts, 0 AS side, log_offset, value FROM {_PRODUCTS}
           UNION ALL
           SELECT key, ts, 1 AS side, log_offset, value FROM
             (SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM order_topics
              WHERE topic = 'shipments' AND key IS NOT NULL AND value IS NOT NULL)),
f AS (SELECT *, last_value(CASE WHEN side = 0 THEN {{'v': value}} END IGNORE NULLS)
                  OVER (PARTITION BY key ORDER BY ts, side, log_offset ROWS UNBOUNDED PRECEDING) AS cur
      FROM u)
SELECT log_offset, key, value || '|' || cur.v AS value FROM f WHERE side = 1 AND cur.v IS NOT NULL
"""

ORDER_LATEST_SHIPMENT_SQL = _CATALOG_CTE + """,
s AS (SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM order_topics
      WHERE topic = 'shipments' AND value IS NOT NULL AND strpos(value, ' ') > 0),
p AS (SELECT split_part(value, ' ', 1) AS status, substr(value, strpos(value, ' ') + 1) AS order_id,
             key AS product_id, ts, log_offset FROM s),
l AS (SELECT order_id, arg_max({'s': status, 'p': product_id, 't': ts}, (ts, log_offset)) AS w FROM p GROUP BY order_id)
SELECT order_id, w.s AS status, w.p AS product_id, cat.name AS product_name, w.t AS status_ts
FROM l LEFT JOIN cat ON cat.key = w.p
"""

OUTBOX_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM order_topics WHERE topic = 'orders')
SELECT log_offset, d AS destination, key, upper(replace(value, 'ß', 'SS')) AS value
FROM o, (VALUES ('processed-orders'), ('orders-outbox')) AS t(d)
"""

_DECODED_CTE = """
WITH p AS (SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM order_topics WHERE topic = 'purchases'),
j AS (SELECT *, CAST(value AS JSON) AS js FROM p WHERE value IS NOT NULL AND json_valid(value)),
d AS (SELECT log_offset, key, js ->> '$.purchaseId' AS purchase_id, js ->> '$.productId' AS product_id,
             TRY_CAST(js ->> '$.qty' AS BIGINT) AS q,
             coalesce(json_type(js, '$.purchaseId'), 'NULL') AS tp, coalesce(json_type(js, '$.productId'), 'NULL') AS tq,
             coalesce(json_type(js, '$.qty'), 'NULL') AS tn
      FROM j WHERE json_type(js) = 'OBJECT'),
dec AS (SELECT log_offset, key, purchase_id, product_id, CAST(q AS INTEGER) AS qty FROM d
        WHERE tp IN ('VARCHAR', 'NULL') AND tq IN ('VARCHAR', 'NULL')
          AND (tn = 'NULL' OR (tn IN ('BIGINT', 'UBIGINT') AND q BETWEEN -2147483648 AND 2147483647)))
"""

DECODE_PURCHASES_SQL = _DECODED_CTE + "SELECT * FROM dec"

PURCHASE_QUANTITY_BY_PRODUCT_SQL = _DECODED_CTE + """
SELECT product_id, count(*) AS purchases, count(qty) AS with_qty, CAST(sum(qty) AS BIGINT) AS total_qty
FROM dec GROUP BY product_id
"""

ENRICH_JSON_PURCHASES_SQL = _DECODED_CTE + f""",
cat AS (SELECT key, arg_max({{'v': value}}, log_offset).v AS name FROM {_PRODUCTS} GROUP BY key
        HAVING arg_max({{'v': value}}, log_offset).v IS NOT NULL)
SELECT dec.log_offset, dec.key, coalesce(cat.name, 'unknown') || ':' || CAST(dec.qty AS VARCHAR) AS value
FROM dec LEFT JOIN cat ON cat.key = dec.product_id WHERE dec.qty IS NOT NULL
"""

PRODUCT_NAME_HISTORY_SQL = f"""
WITH last AS (SELECT key, ts, arg_max({{'v': value}}, (log_offset, partition_id)).v AS value FROM {_PRODUCTS} GROUP BY key, ts),
turns AS (SELECT * FROM last QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY key ORDER BY ts)),
spans AS (SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY ts) AS valid_to FROM turns)
SELECT key AS product_id, value AS name, ts AS valid_from, valid_to FROM spans WHERE value IS NOT NULL
"""
