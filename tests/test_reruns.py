"""Jobs that store tables answer from the current input, and resume only where a folder is named."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from eventide.plans import catalog, payments


def _copy(source: str, folder: str, table: str, keep: slice) -> None:
    pd.read_parquet(f"{source}/{table}.parquet").iloc[keep].to_parquet(f"{folder}/{table}.parquet")


def test_a_changed_input_gives_a_new_result(spark, small_dir, scratch):
    for table, job in (("payment_msgs", payments.retry_until_settled), ("product_changes", catalog.upsert_product_snapshot)):
        sizes = []
        for keep in (slice(0, 5), slice(0, None)):
            _copy(small_dir, scratch, table, keep)
            spark.catalog.refreshByPath(scratch)
            sizes.append(job(spark, scratch).count())
        assert 0 < sizes[0] <= 5 and sizes[1] != sizes[0]


def test_a_stopped_run_resumes_in_its_folder(spark, small_dir, scratch):
    first = payments.retry_until_settled(spark, small_dir, folder=f"{scratch}/rounds")
    again = payments.retry_until_settled(spark, small_dir, folder=f"{scratch}/rounds")
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()


def test_attempt_headers_of_any_length(spark):
    headers = "array<struct<key:string,value:binary>>"
    texts = ["3000000000", "9" * 40, "2", "", "x"]
    rows = [([("attempt", t.encode())], "retry1:a") for t in texts]
    df = spark.createDataFrame(rows, f"headers {headers}, value string").withColumn("ts", F.lit("2025-01-01").cast("timestamp"))
    found = payments.backoff_route(df, payments.attempt_number()).select("next_attempt", "destination").collect()
    assert [r.next_attempt for r in found] == [2**31 - 1, 2**31 - 1, 3, 1, 1]
    assert [r.destination == "dlq" for r in found] == [True, True, False, False, False]
