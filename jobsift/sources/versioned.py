"""Versioned Parquet tables: every write is a new complete version of the table.

A table is a folder of version folders. A version is readable once Spark's commit has written
its ``_SUCCESS`` marker, and readers take the newest such version, so they see the old table or
the new one, never a mix; a run stopped partway leaves the old version readable, and running it
again writes a fresh version. Nothing is ever deleted or overwritten in place.

A table can also grow by appended parts, each a version that adds to those before it, until a compacted
part stands for all of them.

Writing complete versions rewrites the whole table per write. On a catalog with a table format that supports it
(Delta, Iceberg), ``DataFrame.mergeInto`` is the scalable way to upsert instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"

# Key of a part that stands for all parts before it.
COMPACTED = "compacted"


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, table: str) -> list[str]:
    """Names of the complete versions of a table, oldest first."""
    fs, path = _fs(spark, table)
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(child.suffix("/" + SUCCESS)):
                names.append(child.getName())
    return sorted(names)


def current_version(spark: SparkSession, table: str) -> str | None:
    found = versions(spark, table)
    return f"{table.rstrip('/')}/{found[-1]}" if found else None


def _next_name(spark: SparkSession, table: str, key: str) -> str:
    """Name of the version after the newest one. Versions are numbered by their order, not by a
    clock, so a run on a host whose clock is behind still writes the newest."""
    found = versions(spark, table)
    number = int(found[-1].partition("-")[0]) + 1 if found else 0
    return f"{number:020d}-{key}-{uuid.uuid4().hex[:12]}"


def has_version(spark: SparkSession, table: str, key: str) -> bool:
    """Is there a complete version written for ``key``?"""
    return any(f"-{key}-" in name for name in versions(spark, table))


def write_version(df: DataFrame, table: str, key: str = "run",
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``table``; returns the version's path.
    ``key`` names what it was written for, such as a micro-batch."""
    target = f"{table.rstrip('/')}/{_next_name(df.sparkSession, table, key)}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a table, or None if it has none yet."""
    path = current_version(spark, table)
    return spark.read.parquet(path) if path else None


def live_parts(spark: SparkSession, table: str) -> list[str]:
    """Paths of the parts that make up a table of appended parts, oldest first: the newest compacted one
    and all after it."""
    names = versions(spark, table)
    start = max((i for i, name in enumerate(names) if f"-{COMPACTED}-" in name), default=0)
    return [f"{table.rstrip('/')}/{name}" for name in names[start:]]


def part_sizes(spark: SparkSession, table: str) -> list[int]:
    """Bytes of each of these parts."""
    sizes = []
    for part in live_parts(spark, table):
        fs, path = _fs(spark, part)
        sizes.append(fs.getContentSummary(path).getLength())
    return sizes
