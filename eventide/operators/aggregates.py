"""Keyed aggregates and their changelogs.

* ``running_count``: count per key after every record (a count changelog).
* ``fold_concat``: the reduce/aggregate string folds, final value per key.
* ``fold_concat_changes``: every intermediate folded string.
* ``latest_value_view``: latest value, update count and last position per key.

The string folds append values in arrival order, and an empty accumulator is
replaced rather than extended, so leading empty values vanish. The result is
therefore "values from the first non-empty one onward, joined by the
separator". With ``e`` leading empty values, the plain join of all values
starts with exactly ``e`` separators, so the fold equals the plain join with
its first ``e`` separators cut off; no sequential loop is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import ScanSpec, offset_block, prefix_scan


def running_count(
    df: DataFrame,
    key: str = "key",
    order: str = "log_offset",
    name: str = "count",
    block_size: int | None = 1 << 20,
) -> DataFrame:
    """Add the number of the key's records up to and including each one.

    Blocked by log position, so a hot key is counted by many tasks.
    """
    block = offset_block(order, block_size) if block_size else None
    return prefix_scan(df, [key], [order], [ScanSpec(name, "sum", F.lit(1), inclusive=True)], block=block)


def _cut_separators(full: Column, empties: Column, sep: str) -> Column:
    return F.when(empties <= 0, full).otherwise(F.substr(full, empties * F.lit(len(sep)) + F.lit(1)))


def _field_getter(name: str):
    return lambda p: p[name]


def fold_concat(
    df: DataFrame,
    separators: dict[str, str],
    key: str = "key",
    value: str = "value",
    order: str = "log_offset",
    block_size: int = 1 << 20,
) -> DataFrame:
    """Final folded strings per key, one output column per separator, plus ``n``.

    Two levels: each ``(key, block)`` joins its own values in order (a block
    spans at most ``block_size`` log positions), then each key joins its
    block strings in block order, so no task sorts a whole hot key.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    per_block = df.withColumn("_blk", offset_block(order, block_size)).groupBy(key, "_blk").agg(items.alias("_items"))
    non_empty = F.transform("_items", lambda x: x["v"] != F.lit(""))
    first_ne = F.array_position(non_empty, True)
    per_block = per_block.select(
        key,
        "_blk",
        F.size("_items").alias("_n"),
        # Empty values before the block's first non-empty one (all, if none).
        F.when(first_ne == 0, F.size("_items")).otherwise(first_ne - 1).cast("long").alias("_lead"),
        (first_ne > 0).alias("_has_ne"),
        *[F.array_join(F.transform("_items", lambda x: x["v"]), sep).alias(f"_s_{name}") for name, sep in separators.items()],
    )
    parts = F.array_sort(
        F.collect_list(
            F.struct(
                F.col("_blk").alias("b"),
                F.col("_lead").alias("lead"),
                F.col("_has_ne").alias("has_ne"),
                *[F.col(f"_s_{name}").alias(name) for name in separators],
            )
        )
    )
    per_key = per_block.groupBy(key).agg(F.sum("_n").alias("n"), parts.alias("_parts"))
    start = F.struct(F.lit(0).cast("long").alias("e"), F.lit(False).alias("done"))
    leading = F.aggregate(
        "_parts",
        start,
        lambda acc, p: F.when(acc["done"], acc).otherwise(
            F.struct((acc["e"] + p["lead"]).alias("e"), p["has_ne"].alias("done"))
        ),
    )["e"]
    cols = [F.col(key)]
    for name, sep in separators.items():
        full = F.array_join(F.transform("_parts", _field_getter(name)), sep)
        cols.append(_cut_separators(full, leading, sep).alias(name))
    cols.append(F.col("n"))
    return per_key.select(*cols)


def fold_concat_changes(
    df: DataFrame,
    separators: dict[str, str],
    key: str = "key",
    value: str = "value",
    order: str = "log_offset",
    block_size: int = 1 << 16,
) -> DataFrame:
    """Every intermediate folded string, one row per record.

    Row ``i`` of a key holds the plain join ``F_i`` of its first ``i`` values
    with ``min(i, e)`` leading separators cut, ``e`` being the key's number of
    leading empty values. ``F_i`` is assembled per block of log positions:
    the join of all earlier blocks (one row per block, carried by a window
    over the block table) plus the running join inside the row's own block,
    so no window partition holds more than one block. The output of a key
    with n records is O(n^2) text by definition.
    """
    blk = offset_block(order, block_size)
    staged = df.withColumn("_blk", blk)
    w_in = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = staged.withColumn("_run", F.collect_list(value).over(w_in)).withColumn("_i_in", F.size("_run"))

    # One row per (key, block): the block's values in order and its size.
    items = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    blocks = staged.groupBy(key, "_blk").agg(items.alias("_items"))
    blocks = blocks.select(key, "_blk", F.size("_items").alias("_n"), F.transform("_items", lambda x: x["v"]).alias("_vals"))
    w_before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.flatten(F.collect_list("_vals").over(w_before))
    carried = blocks.select(
        F.col(key).alias("_k"),
        F.col("_blk").alias("_b"),
        F.coalesce(F.sum("_n").over(w_before), F.lit(0)).alias("_rows_before"),
        *[F.array_join(earlier, sep).alias(f"_pre_{name}") for name, sep in separators.items()],
    )
    leading = staged.groupBy(key).agg(
        F.min(F.when(F.col(value) != F.lit(""), F.col(order))).alias("_first_ne"),
    )
    empties = staged.join(leading, key).groupBy(F.col(key).alias("_lk")).agg(
        F.count(F.when(F.col("_first_ne").isNull() | (F.col(order) < F.col("_first_ne")), 1)).alias("_lead")
    )
    joined = rows.join(carried, (F.col(key).eqNullSafe(F.col("_k"))) & (F.col("_blk") == F.col("_b")), "left").join(
        empties, F.col(key).eqNullSafe(F.col("_lk")), "left"
    )
    i = F.col("_rows_before") + F.col("_i_in")
    cut = F.least(i, F.col("_lead"))
    cols = [F.col(c) for c in df.columns]
    for name, sep in separators.items():
        before = F.col(f"_pre_{name}")
        inside = F.array_join("_run", sep)
        full = F.when(F.col("_rows_before") > 0, F.concat(before, F.lit(sep), inside)).otherwise(inside)
        cols.append(_cut_separators(full, cut, sep).alias(name))
    return joined.select(*cols)


def latest_value_view(
    df: DataFrame,
    key: str = "key",
    value: str = "value",
    order: str = "log_offset",
) -> DataFrame:
    """Per key: ``latest_value`` (last by ``order``), ``update_count``, ``last_offset``."""
    return df.groupBy(key).agg(
        F.max_by(F.col(value), F.col(order)).alias("latest_value"),
        F.count(F.lit(1)).alias("update_count"),
        F.max(order).alias("last_offset"),
    )
