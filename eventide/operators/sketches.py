"""Bounded-memory summaries: heavy hitters, distinct counts, quantiles.

``heavy_hitters`` finds every key holding at least a given share of the rows
in one pass. Each task keeps a Misra-Gries summary of at most ``k`` counters
(``k = ceil(1 / error)``), so a task's memory and its shuffle output are
bounded whatever the number of keys. Summaries are merged by adding counts;
every estimate then undercounts by at most ``N / (k + 1) < error * N``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("is_total", T.BooleanType()),
    ]
)


def _reduce_counters(counts: dict, k: int) -> dict:
    """Misra-Gries decrement: subtract the (k+1)-th largest count from all counters."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {item: c - cut for item, c in counts.items() if c > cut}


def _summarize(k: int, column: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for pdf in frames:
            total += len(pdf)
            for item, c in pdf[column].value_counts(sort=False).items():
                counts[item] = counts.get(item, 0) + int(c)
            if len(counts) > 4 * k:
                counts = _reduce_counters(counts, k)
        counts = _reduce_counters(counts, k)
        rows = [(item, c, False) for item, c in counts.items()]
        rows.append((None, total, True))
        yield pd.DataFrame.from_records(rows, columns=["item", "n", "is_total"])

    return run


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Rows of (``column``, ``estimate``) for every value with at least ``share`` of rows.

    Guarantees: each listed value has at least ``(share - error) * N`` rows,
    every value with ``share * N`` rows or more is listed, and each estimate
    is within ``error * N`` below the true count. Null values are not counted.
    """
    k = math.ceil(1 / error)
    summaries = df.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summarize(k, column), _SUMMARY_SCHEMA
    )
    merged = summaries.groupBy("is_total", "item").agg(F.sum("n").alias("n"))
    # An aggregate without grouping is exactly one row, so broadcasting it is safe.
    total = merged.where("is_total").agg(F.sum("n").alias("_total"))
    candidates = merged.where(~F.col("is_total"))
    return (
        candidates.join(F.broadcast(total), how="inner", on=F.lit(True))
        .where(F.col("n") >= F.lit(share - error) * F.col("_total"))
        .select(F.col("item").alias(column), F.col("n").alias("estimate"))
    )


def distinct_estimate(c: Column, lg_config_k: int = 14) -> Column:
    """Distinct count from a mergeable HLL sketch (relative standard error about 0.8 %).

    For small sets the sketch keeps the exact items, so the estimate is exact.
    The sketch ignores empty strings, so every value gets a one-character
    prefix first; the mapping is one-to-one and the empty string counts.
    """
    tagged = F.concat(F.lit("#"), c.cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_config_k))
