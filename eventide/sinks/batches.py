"""Tables that a streaming job adds to, with one commit for all that a micro-batch writes.

A job keeps its outputs and its state as tables in one folder. Every micro-batch
adds rows to some of them and then commits its number; readers load what is
committed, so they see all tables as one micro-batch left them. A micro-batch
that runs again after a failure replaces its own rows.

    <folder>/<table>/piece=<last micro-batch>_<number of micro-batches>/*.parquet
    <folder>/_commits/<micro-batch>

To keep a table in few pieces without rewriting it each time, pieces are merged
the way digits carry over in counting: with ``FAN`` 8, every eighth micro-batch
writes one piece for the last eight, every 64th one for the last 64. A row is so
rewritten a few times only, and the pieces to read follow from the number of the
last micro-batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.sinks.storage import file_system
from eventide.sources.topics import RECORD_ID

#: Pieces of a table that are merged into one.
FAN = 8

Merge = Callable[[DataFrame], DataFrame]


def _pieces(batches: int) -> list[tuple[int, int]]:
    """(last micro-batch, number of micro-batches) of the pieces that hold the first ``batches`` ones."""
    size, done, found = 1, 0, []
    while size * FAN <= batches:
        size *= FAN
    while done < batches:
        if done + size <= batches:
            done += size
            found.append((done - 1, size))
        else:
            size //= FAN
    return found


def _piece(last: int, batches: int = 1) -> str:
    return f"piece={last}_{batches}"


class BatchTables:
    """The tables in ``folder``, as of its last commit or, with ``before``, of the last one before that micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, before: int | None = None) -> None:
        self.spark, self.folder, self.batch = spark, folder.rstrip("/"), before
        if before is None:
            committed = [int(n) for n in self._names("_commits") if n.isdigit()]
            self.size = max(committed, default=-1) + 1
        else:
            self.size = before
            if before and str(before - 1) not in self._names("_commits"):
                raise RuntimeError(f"{folder} lacks micro-batch {before - 1}: it belongs to another checkpoint")

    def _names(self, table: str) -> set[str]:
        fs, path = file_system(self.spark, f"{self.folder}/{table}")
        return {s.getPath().getName() for s in fs.listStatus(path)} if fs.exists(path) else set()

    def _write_text(self, name: str, text: str) -> None:
        fs, path = file_system(self.spark, f"{self.folder}/{name}")
        stream = fs.create(path, True)
        stream.write(bytearray(text, "utf-8"))
        stream.close()

    def _load(self, table: str, *pieces: str) -> DataFrame:
        fs, path = file_system(self.spark, f"{self.folder}/{table}/_schema")
        stream = fs.open(path)
        schema = T.StructType.fromJson(json.loads(bytes(stream.readAllBytes()).decode("utf-8")))
        stream.close()
        if not pieces:
            return self.spark.createDataFrame([], schema)
        # Pieces are partitions of the table, so that each may have partitions of its own.
        reader = self.spark.read.schema(schema).option("basePath", f"{self.folder}/{table}")
        return reader.parquet(*[f"{self.folder}/{table}/{p}" for p in pieces]).select(schema.names)

    def read(self, table: str) -> DataFrame | None:
        """All committed rows of a table, or None if there never were any."""
        found = self._names(table)
        if not self.size or "_schema" not in found:
            return None
        if "_merged" in found:
            return self._load(table, *[_piece(n, size) for n, size in _pieces(self.size)])
        return self._load(table, *[name for n in range(self.size) if (name := _piece(n)) in found])

    def read_last(self, table: str) -> DataFrame | None:
        """The rows that the last committed micro-batch added to a table, for state that each one replaces."""
        return self._load(table, _piece(self.size - 1)) if self.size else None

    def pending(self, table: str) -> DataFrame:
        """The rows that the current micro-batch has just added to a table, read back from storage."""
        return self._load(table, _piece(self.batch))

    def add(self, table: str, rows: DataFrame, merge: Merge | None = None, partition_by: Sequence[str] = ()) -> None:
        """Write the current micro-batch's rows of a table; ``merge`` reduces several pieces to one.

        A table is merged always or never. One that is merged needs a call, if only
        with no rows, in every micro-batch.
        """
        if "_schema" not in self._names(table):
            self._write_text(f"{table}/_schema", rows.schema.json())
            if merge:
                self._write_text(f"{table}/_merged", "")
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.folder}/{table}/{_piece(self.batch)}")
        size = 1
        while merge and (self.batch + 1) % (size * FAN) == 0:
            size *= FAN
        if merge and size > 1:
            earlier = [_piece(n, s) for n, s in _pieces(self.batch) if n > self.batch - size]
            merged = merge(self._load(table, *earlier, _piece(self.batch)))
            merged.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.folder}/{table}/{_piece(self.batch, size)}")

    def commit(self) -> None:
        """Show readers what the current micro-batch has added to all tables."""
        self._write_text(f"_commits/{self.batch}", "")


def run_batches(
    src: DataFrame, job: Callable[[BatchTables, DataFrame], None], folder: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Run ``job(tables, records)`` on every micro-batch of ``src`` and commit what it adds to the tables in ``folder``."""
    spark = src.sparkSession

    def run(records: DataFrame, batch: int) -> None:
        tables = BatchTables(spark, folder, before=batch)
        records = records.persist()
        job(tables, records)
        tables.commit()
        records.unpersist()

    writer = src.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def unseen_records(tables: BatchTables, records: DataFrame) -> DataFrame:
    """Records behind the last position read in their log partition; the rest are consumer replays.

    Needs a source that delivers each log partition in order.
    """

    def furthest(positions: DataFrame) -> DataFrame:
        return positions.groupBy("topic", "partition_id").agg(F.max("last_offset").alias("last_offset"))

    reached = furthest(records.select("topic", "partition_id", F.col("log_offset").alias("last_offset")))
    before = tables.read("log_positions")
    tables.add("log_positions", reached, merge=furthest)
    records = records.dropDuplicates(list(RECORD_ID))
    if before is None:
        return records
    # One row for each log partition.
    met = records.join(F.broadcast(furthest(before)), ["topic", "partition_id"], "left")
    return met.where(F.col("last_offset").isNull() | (F.col("log_offset") > F.col("last_offset"))).select(records.columns)


def newest(rows: DataFrame, ids: Sequence[str], order: str = "batch") -> DataFrame:
    """The row with the highest ``order`` for each combination of ``ids``, which may be null."""
    others = [c for c in rows.columns if c not in ids]
    latest = rows.groupBy(*ids).agg(F.max_by(F.struct(*others), order).alias("latest"))
    return latest.select(*ids, *[F.col("latest")[c].alias(c) for c in others]).select(rows.columns)
