"""Writing tables: replaced tables, append-only logs, partitioned history and
versioned tables that are read and rewritten by the same job.

Paths may be any Hadoop file system URI; listing goes through the session's
Hadoop configuration, so the same code works on a shared cluster store.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_empty_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    status = fs.getFileStatus(p)
    return bool(status.isFile()) and status.getLen() == 0


def publish(spark: SparkSession, written: str, path: str) -> bool:
    """Move the finished folder ``written`` to ``path`` unless something is there already."""
    fs, target = _fs(spark, path)
    source = _fs(spark, written)[1]
    fs.mkdirs(target.getParent())
    return not fs.exists(target) and bool(fs.rename(source, target))


def fingerprint(tables: list[DataFrame]) -> str:
    """A short digest of the files behind ``tables``; it changes when any of them does."""
    digest = hashlib.sha1()
    for uri in sorted({f for t in tables for f in t.inputFiles()}):
        spark = tables[0].sparkSession
        fs, path = _fs(spark, spark.sparkContext._jvm.java.net.URI(uri))
        status = fs.getFileStatus(path)
        digest.update(f"{uri} {status.getLen()} {status.getModificationTime()}\n".encode())
    return digest.hexdigest()[:12]


def complete(spark: SparkSession, path: str) -> bool:
    """A Parquet folder whose write finished (Spark leaves a _SUCCESS marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave the marker that :func:`complete` looks for."""
    fs, marker = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    fs.create(marker, True).close()


def remembered(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, made and stored first if it is missing.

    It is written elsewhere and moved to ``path`` as a whole, so jobs that need the same
    table at the same time never replace files that another one reads. The first stays.
    """
    if complete(spark, path):
        return spark.read.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    written = f"{parent}/_writing-{uuid.uuid4().hex}-{name}"
    make().write.parquet(written)
    publish(spark, written, path)
    return spark.read.parquet(path if complete(spark, path) else written)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing what was there; return the written rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    if not exists(spark, path):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def versions(spark: SparkSession, path: str) -> list[int]:
    """Completed version numbers of a versioned table, ascending."""
    if not exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and complete(spark, f"{path}/{name}"):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest completed version of a versioned table, or None."""
    vs = versions(spark, path)
    return spark.read.parquet(f"{path}/v={vs[-1]}") if vs else None


def write_version(df: DataFrame, path: str, version: int) -> DataFrame:
    """Write ``df`` as version ``version`` (replacing an unfinished attempt)."""
    target = f"{path}/v={version}"
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)
