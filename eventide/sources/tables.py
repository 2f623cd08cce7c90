"""Changelog topics read as tables (latest value per key, null deletes)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str = "key",
    order: Sequence[str] = ("log_offset",),
    payload: Sequence[str] = ("value", "ts", "log_offset", "partition_id"),
) -> DataFrame:
    """Last record per key in ``order``, tombstones kept (a compacted changelog).

    ``max_by`` over a struct is an ordinary aggregate, so Spark combines it
    map-side before the shuffle: a hot key contributes one row per task.
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    fields = list(dict.fromkeys(list(payload)))
    latest = F.max_by(F.struct(*[F.col(c) for c in fields]), order_struct)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(latest.alias("_last"))
        .select(key, *[F.col("_last")[c].alias(c) for c in fields])
    )


def table_snapshot(
    df: DataFrame,
    key: str = "key",
    value: str = "value",
    order: Sequence[str] = ("log_offset",),
    payload: Sequence[str] = ("value", "ts", "log_offset", "partition_id"),
) -> DataFrame:
    """Current table of a changelog: last record per key, then drop tombstones.

    The tombstone filter must come after picking the last record, otherwise an
    earlier name would revive a deleted key.
    """
    return latest_per_key(df, key, order, payload).where(F.col(value).isNotNull())
