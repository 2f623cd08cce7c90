"""Running (prefix) aggregates over ordered groups, split into blocks.

Many event operators need "everything that arrived before this record" per
group: the stream time of a log partition, a running count per key, the last
table value in force for an as-of lookup, the start of the current session.
A plain ``Window.partitionBy(group).orderBy(order)`` puts each whole group in
one task, which fails when one key or one log partition holds a large share
of the data.

``prefix_scan`` instead cuts each group into blocks along the order (for
example ``log_offset // 2**20`` or the event minute) and computes:

1. the running aggregate inside each block, with a window partitioned by
   ``(group, block)``, so no window partition exceeds one block;
2. one summary row per ``(group, block)`` (a partial aggregate, combined
   map-side), and over that much smaller table the running aggregate of the
   blocks before each block;
3. a join of the two on ``(group, block)``.

Only associative aggregates fit: sums (counts) and maxima or minima, where a
maximum over ``struct(order..., payload)`` gives "the last value so far".
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KINDS = ("sum", "max", "min")


@dataclass(frozen=True)
class ScanSpec:
    """One running aggregate: output column, kind, input expression, frame.

    ``inclusive`` includes the current row; otherwise only earlier rows count.
    A running sum over no rows is 0; a running max or min over no rows is null.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"scan kind must be one of {_KINDS}, got {self.kind!r}")


def _agg(kind: str, c: Column | str) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](c)


def _combine(kind: str, before: Column, inside: Column) -> Column:
    if kind == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))
    if kind == "max":
        return F.greatest(before, inside)
    return F.least(before, inside)


def _ordered(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last() if descending else col.asc_nulls_first())
    return out


def prefix_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    specs: Sequence[ScanSpec],
    block: Column | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add one column per spec holding the running aggregate within ``by``, whose columns are never null.

    ``order`` must be a total order within each group. ``block`` must be
    non-decreasing along ``order`` (non-increasing when ``descending``); with
    ``block=None`` a single window per group is used, which is right only
    when groups are known to be small. ``descending`` scans from the end, so
    "earlier rows" become the rows that follow.
    """
    by = list(by)
    specs = list(specs)
    if block is None:
        w = Window.partitionBy(*by).orderBy(*_ordered(order, descending))
        out = df
        for s in specs:
            frame = w.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
            value = _agg(s.kind, s.expr).over(frame)
            if s.kind == "sum":
                value = F.coalesce(value, F.lit(0))
            out = out.withColumn(s.name, value)
        return out

    blk = "__scan_block"
    inner = [f"__scan_in{i}" for i in range(len(specs))]
    part = [f"__scan_blk{i}" for i in range(len(specs))]
    before = [f"__scan_pre{i}" for i in range(len(specs))]
    staged = df.withColumn(blk, block)
    for i, s in enumerate(specs):
        staged = staged.withColumn(f"__scan_x{i}", s.expr)

    w_in = Window.partitionBy(*by, blk).orderBy(*_ordered(order, descending))
    rows = staged
    for i, s in enumerate(specs):
        frame = w_in.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        rows = rows.withColumn(inner[i], _agg(s.kind, f"__scan_x{i}").over(frame))

    # The block summaries are aggregated from the windowed rows, which are
    # already partitioned by (group, block): no second shuffle of the input,
    # and the input exchange is reused by both consumers.
    summary = rows.groupBy(*by, blk).agg(*[_agg(s.kind, f"__scan_x{i}").alias(part[i]) for i, s in enumerate(specs)])
    blk_order = F.col(blk).desc() if descending else F.col(blk).asc()
    w_blocks = Window.partitionBy(*by).orderBy(blk_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *by, blk, *[_agg(s.kind, part[i]).over(w_blocks).alias(before[i]) for i, s in enumerate(specs)]
    )
    carried = carried.select(*[F.col(c).alias(f"__scan_k{j}") for j, c in enumerate(by)], blk, *before)
    carried = carried.withColumnRenamed(blk, "__scan_kb")

    cond = F.col(blk) == F.col("__scan_kb")
    for j, c in enumerate(by):
        cond = cond & (F.col(c) == F.col(f"__scan_k{j}"))
    # Plain equality on the windows' own keys: the rows stay where they are and
    # only the small summaries move. Rows with a null key find no summary, and
    # the left join keeps them with what their own block says.
    joined = rows.join(carried, cond, "left")
    result_cols = [_combine(s.kind, F.col(before[i]), F.col(inner[i])).alias(s.name) for i, s in enumerate(specs)]
    keep = [c for c in df.columns if c not in {s.name for s in specs}]
    return joined.select(*[F.col(c) for c in keep], *result_cols)


def offset_block(order_col: str = "log_offset", size: int = 1 << 20) -> Column:
    """Blocks of ``size`` consecutive log positions."""
    return F.floor(F.col(order_col) / F.lit(size))


def time_block(ts_col: str = "ts", size_ms: int = 60_000) -> Column:
    """Blocks of ``size_ms`` of event time."""
    return F.floor(F.unix_millis(F.col(ts_col)) / F.lit(size_ms))
