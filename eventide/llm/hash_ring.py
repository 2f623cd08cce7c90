"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells. Each shard owns several cells (its
virtual nodes); a row hashes to a cell and goes to the next virtual node
clockwise. A shard takes no more rows than its share: rows that meet a full
shard continue clockwise to the next one with room. So shard sizes differ by
one row at most, and a change of the shards moves few rows besides those that
a full shard passes on.

Only the number of rows of each cell reaches the driver, which works out which
ranks of each cell go to which shard. Rows are ranked within their cell, and no
text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells of the ring, a power of two; bounds what the driver gathers.
CELLS = 1 << 14


def virtual_nodes(shards: int, per_shard: int, cells: int = CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of all virtual nodes in ring order; a shard's nodes don't depend on the other shards."""
    nodes = []
    for shard in range(shards):
        for copy in range(per_shard):
            digest = hashlib.blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest()
            nodes.append((int.from_bytes(digest, "big") % cells, shard))
    return sorted(nodes)


def place(counts: np.ndarray, nodes: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Segments (cell, first rank, rank after the last, shard, first slot) that place all counted rows.

    ``counts`` has the rows of each cell and ``room`` the rows that each shard
    may take, at least as many in all.
    """
    where = np.searchsorted([cell for cell, _ in nodes], np.arange(len(counts))) % len(nodes)
    waiting: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for cell in np.flatnonzero(counts):
        waiting[int(where[cell])].append((int(cell), 0, int(counts[cell])))
    taken, found = [0] * len(room), []
    while waiting:
        passed: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for node in sorted(waiting):
            shard = nodes[node][1]
            for cell, first, last in waiting[node]:
                split = min(last, first + room[shard] - taken[shard])
                if split > first:
                    found.append((cell, first, split, shard, taken[shard]))
                    taken[shard] += split - first
                if split < last:
                    passed[(node + 1) % len(nodes)].append((cell, split, last))
        waiting = passed
    return found


def assign_shards(
    df: DataFrame, key: list[Column], shards: int = 8, nodes_per_shard: int = 64, cells: int = CELLS
) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless number within its shard.

    ``key`` decides a row's place on the ring; null is a value like any other,
    and rows with equal keys are interchangeable. Columns named ``shard`` or
    ``slot`` are replaced. An empty table stays empty.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c not in ("shard", "slot")]
    placed = df.select(F.struct(*columns).alias("row"), F.xxhash64(*key).alias("place"))
    placed = placed.withColumn("cell", F.pmod(F.col("place"), F.lit(cells)).cast("int"))
    counts = np.zeros(cells, np.int64)
    for cell, rows in placed.groupBy("cell").count().collect():
        counts[cell] = rows
    total = int(counts.sum())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    names = ("cell", "first", "last", "shard", "first_slot")
    segments = place(counts, virtual_nodes(shards, nodes_per_shard, cells), room)
    fields = zip(names, zip(*segments, strict=True), strict=True) if segments else ((n, []) for n in names)
    plan = spark.createDataFrame(pa.table({n: pa.array(v, pa.int64()) for n, v in fields})).withColumnRenamed("cell", "of")
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("place", "row")) - 1
    ranked = placed.withColumn("rank", rank)
    # The plan has a row for each cell, and one more for each time that a cell is split.
    fits = (F.col("cell") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    return ranked.join(F.broadcast(plan), fits).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")
    )
