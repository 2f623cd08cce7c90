"""Shared work folder and atomic table replacement.

Intermediate tables (retry rounds, stored views, compacted logs) are written
under the folder the cluster names in ``spark.checkpoint.dir``, which is
shared by every executor. Only when that setting is missing on a local
session does this module create a private folder for the session.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state, read from the session's checkpoint setting."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="eventide-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """A stable folder for one job over one input, below the shared work root."""
    digest = hashlib.sha256("\x1f".join(identity).encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/eventide/{job}/{digest}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job."""
    return f"{work_root(spark)}/eventide/{job}/run-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path for it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def completed(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully written (its success marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def list_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed versions of a versioned table, in increasing order."""
    fs, p = file_system(spark, table_dir)
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            versions.append(int(name[2:]))
    return sorted(versions)


def write_version(
    df: DataFrame, table_dir: str, partition_by: list[str] | None = None, version: int | None = None
) -> str:
    """Write ``df`` as version ``version`` (default: the next one) of ``table_dir``.

    A version becomes visible only once its success marker exists, so readers
    of :func:`read_latest` never see a half-written table; a failed write
    leaves an unmarked folder that readers skip.
    """
    spark = df.sparkSession
    if version is None:
        existing = list_versions(spark, table_dir)
        version = (existing[-1] + 1) if existing else 0
    nxt = version
    target = f"{table_dir}/v={nxt:010d}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    versions = list_versions(spark, table_dir)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{table_dir}/v={versions[-1]:010d}")
