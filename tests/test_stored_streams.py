"""Streaming jobs with stored tables: the result equals the batch job's, however the input is read.

Tables are cut into files, one micro-batch each, that arrive in a shuffled order or
with some records late; every query stops and restarts half-way.
"""

from __future__ import annotations

import random
import time
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import ads as batch_ads
from eventide.plans import catalog, clicks, towers
from eventide.sinks.batches import FAN, BatchTables, _pieces
from eventide.sources.topics import read_topic_stream
from eventide.streaming import ads, pings, table_joins
from helpers import rows, spark_rows

COLUMNS = ["log_offset", "topic", "partition_id", "key", "value", "ts"]


def cut(frame: pd.DataFrame, parts: int, seed: int = 0, late: float = 0.0) -> list[pd.DataFrame]:
    """Parts in log order, each behind some replays of the one before; a share of the records moves to later parts."""
    rng = random.Random(seed)
    frame = frame[COLUMNS].sort_values("log_offset", kind="stable")
    at = [min(i * parts // len(frame) + (rng.randrange(parts) if rng.random() < late else 0), parts - 1) for i in range(len(frame))]
    found = [frame[[a == n for a in at]] for n in range(parts)]
    return [pd.concat([found[n - 1].tail(3), f]) if n else f for n, f in enumerate(found)]


def save(chunk: pd.DataFrame, folder: str, name: str) -> None:
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), f"{folder}/{name}.parquet", coerce_timestamps="us")


def run_in_two_phases(spark, scratch, chunks, start) -> str:
    """Run ``start(source, folder, checkpoint)`` over half of the files, then again over all; return the folder."""
    for phase, part in enumerate((chunks[: len(chunks) // 2], chunks[len(chunks) // 2 :])):
        for i, chunk in enumerate(part):
            save(chunk, f"{scratch}/in", f"{phase}-{i:03d}")
        start(read_topic_stream(spark, f"{scratch}/in", max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    return f"{scratch}/out"


def same(found, expected) -> None:
    columns, got = spark_rows(found)
    assert got == rows(expected.toPandas(), columns) and got


def test_pieces_cover_all_micro_batches_once():
    for batches in range(3 * FAN**2 + 5):
        covered = [n for last, size in _pieces(batches) for n in range(last - size + 1, last + 1)]
        assert covered == list(range(batches))
        assert len(_pieces(batches)) < 3 * FAN


def test_merged_tables_and_uncommitted_rows(spark, scratch):
    def total(frame):
        return frame.groupBy("k").agg(F.sum("n").alias("n"))

    for batch in range(FAN * 2 + 3):
        tables = BatchTables(spark, scratch, before=batch)
        tables.add("plain", spark.createDataFrame([(batch,)], "n int"))
        for n in (99, 1):  # the first attempt fails before its commit and is replaced
            tables.add("sums", spark.createDataFrame([("a", n), (str(batch), n)], "k string, n long"), merge=total)
            seen = BatchTables(spark, scratch).read("sums")
            assert (total(seen).where("k = 'a'").first().n if seen else 0) == batch
        tables.commit()
    assert sorted(r.n for r in BatchTables(spark, scratch).read("plain").collect()) == list(range(batch + 1))
    with pytest.raises(RuntimeError):
        BatchTables(spark, scratch, before=batch + 5)


@pytest.mark.parametrize("first", ["changes", "events", "mixed"])
@pytest.mark.parametrize(
    "start,read,batch_job",
    [
        (table_joins.shipments_products_stream, table_joins.joined_shipments, catalog.join_shipments_products),
        (table_joins.orders_by_product_stream, table_joins.enriched_orders, catalog.enrich_orders_by_product),
    ],
)
def test_table_joins_in_any_read_order(spark, small_dir, scratch, start, read, batch_job, first):
    orders, products = (pd.read_parquet(f"{small_dir}/{t}.parquet") for t in ("order_topics", "product_changes"))
    chunks = {"changes": [products, *cut(orders, 3)], "events": [*cut(orders, 3), *cut(products, 2)]}.get(first)
    chunks = chunks or [pd.concat(c) for c in zip(cut(orders, 4, 1, 0.2), cut(products, 4, 2, 0.3), strict=True)]
    folder = run_in_two_phases(spark, scratch, [c[COLUMNS] for c in chunks], start)
    same(read(spark, folder).select("log_offset", "key", "value"), batch_job(spark, small_dir))


def exported(small_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{small_dir}/{table}.parquet")


def test_hopping_counts(spark, small_dir, scratch):
    folder = run_in_two_phases(spark, scratch, cut(exported(small_dir, "sensor_readings"), 6), pings.hopping_ping_counts_stream)
    same(pings.ping_counts(spark, folder).drop("partition_id"), towers.count_pings_hopping(spark, small_dir))


@pytest.mark.parametrize("late", [0.0, 0.3])
def test_ad_joins_in_any_read_order(spark, small_dir, scratch, late):
    chunks = cut(exported(small_dir, "ad_events"), 4, 3, late)
    chunks = chunks if late == 0 else chunks[::-1]
    folder = run_in_two_phases(spark, scratch, chunks, ads.campaign_report_stream)
    same(ads.campaign_report(spark, folder), batch_ads.campaign_click_through(spark, small_dir))
    same(ads.attributed_clicks(spark, folder, "pairs"), batch_ads.join_impressions_clicks(spark, small_dir))


def _made_up(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["log_offset", "topic", "partition_id", "key", "value", "ts"])
    return frame.assign(ts=pd.to_datetime(frame.ts, unit="s", utc=True), partition_id=frame.partition_id.astype("int32"))
