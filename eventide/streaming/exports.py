"""Run a streaming job over exported tables, from start to end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.sinks.storage import fresh_folder
from eventide.sources.topics import TABLES_WITH_HEADERS, read_topic_stream, table_path


def exported_stream(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One exported table, a single file or a folder of files, as a stream of records."""
    # A streaming read takes a plain path for a folder; a pattern also matches a single file.
    path = table_path(base_dir, table)
    return read_topic_stream(spark, f"{path[:-1]}[{path[-1]}]", with_headers=table in TABLES_WITH_HEADERS)


def run_to_end(spark: SparkSession, name: str, src: DataFrame, start: Callable[..., StreamingQuery]) -> str:
    """Run one job until all available input is processed; return its output folder."""
    folder = fresh_folder(spark, name)
    start(src, f"{folder}/output", f"{folder}/checkpoint").awaitTermination()
    return f"{folder}/output"
