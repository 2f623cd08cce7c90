"""Small helpers that the operators share: columns, stored steps and size checks."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.storage import fresh_folder, work_root

#: Rows of a lookup table up to which it is sent to every executor; beyond it, the join shuffles.
BROADCAST_ROWS = 200_000

#: Copies of a lookup row, each joined with a share of its key's rows.
SPREAD = 64


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z; all other characters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so a lost executor costs no earlier step."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` saved in the session's checkpoint folder, with its lineage cut."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if its counted rows are few, else for a join that shuffles.

    Left to itself, Spark goes by the size of files, which may hold millions of rows that compress well.
    """
    return F.broadcast(df) if rows <= limit else df.hint("merge")


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A corpus table, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{re.sub('/+$', '', base_dir)}/{name}.parquet")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has at most one row for each ``key``; null keys match each other.

    A small ``groups`` goes to every executor. Otherwise its rows are copied
    ``SPREAD`` times and each key's rows are dealt over the copies by ``spread_by``,
    so that a key with very many rows is joined by many tasks.
    """
    count = groups.count()
    copies = 1 if count <= BROADCAST_ROWS else SPREAD
    groups = groups.withColumnRenamed(key, "_group").withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    rows = rows.withColumn("_row_copy", F.pmod(F.xxhash64(spread_by), F.lit(copies)).cast("int"))
    met = F.col(key).eqNullSafe(F.col("_group")) & (F.col("_row_copy") == F.col("_copy"))
    return rows.join(broadcast_if_small(groups, count), met, "left").drop("_group", "_copy", "_row_copy")
