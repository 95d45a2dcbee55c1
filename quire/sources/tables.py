"""Publish a table as a whole: readers see the previous build or the new one, never a mix.

Each build is written to its own folder ``<table>/build-<stamp>``; only when that
write has finished is a new pointer file ``<table>/_CURRENT-<stamp>`` created, whose
name points to it. Readers follow the newest pointer, so a run stopped midway leaves the earlier
build current. Nothing is overwritten or removed: earlier builds stay for readers
that still hold them, and retiring them is a retention decision for the table's
owner. Paths go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER_PREFIX = "_CURRENT-"


def _stamp() -> str:
    """A name component that sorts in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


def mark(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``. Its name says all there is to say, so it cannot be half written."""
    fs, p = hadoop_fs(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the entries of ``folder`` starting with ``prefix`` (empty when it does not exist)."""
    fs, p = hadoop_fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if str(s.getPath().getName()).startswith(prefix))


def publish(df: DataFrame, table_path: str, fmt: str = "parquet", **write_options) -> str:
    """Write ``df`` as a new build of the table at ``table_path`` and make it current.

    Returns the folder of the new build.
    """
    return publish_parts({"": df}, table_path, fmt, **write_options)


def publish_parts(parts: dict[str, DataFrame], table_path: str, fmt: str = "parquet", **write_options) -> str:
    """Write several DataFrames as the named parts of one build, which becomes current as a whole."""
    root = table_path.rstrip("/")
    stamp = _stamp()
    folder = f"{root}/build-{stamp}"
    for name, df in parts.items():
        df.write.mode("errorifexists").format(fmt).options(**write_options).save(f"{folder}/{name}".rstrip("/"))
        spark = df.sparkSession
    mark(spark, f"{root}/{POINTER_PREFIX}{stamp}")
    return folder


def current_build(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the newest build that has a pointer, or None when nothing was published yet."""
    root = table_path.rstrip("/")
    for pointer in reversed(list_names(spark, root, POINTER_PREFIX)):
        folder = f"{root}/build-{pointer.removeprefix(POINTER_PREFIX)}"
        if exists(spark, folder):
            return folder
    return None


def read_current(spark: SparkSession, table_path: str, fmt: str = "parquet", part: str = "") -> DataFrame:
    """Read the current build of a published table, or one part of it."""
    folder = current_build(spark, table_path)
    if folder is None:
        raise FileNotFoundError(f"no published build under {table_path}")
    return spark.read.format(fmt).load(f"{folder}/{part}".rstrip("/"))
