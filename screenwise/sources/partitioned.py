"""Date-partitioned Parquet tables whose writes are published in one atomic step.

A table holds its files under ``data/<partition>/version=<id>`` and numbered
manifests that say which version of each partition is current. Only what the
newest manifest names exists for readers. One writer at a time is assumed;
replaced versions stay until someone cleans them up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def fs_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_or_empty(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """The table at ``location``, or an empty frame of ``schema`` when absent."""
    if fs_exists(spark, location):
        return spark.read.schema(schema).option("basePath", location).parquet(location)
    return spark.createDataFrame([], schema)


def _manifests(spark: SparkSession, location: str):
    """The file system of a table's manifests, their folder, and their numbers in order."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/_manifests")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return fs, folder, sorted(int(name) for name in names if name.isdigit())


def table_exists(spark: SparkSession, location: str) -> bool:
    """Whether any write to the table at ``location`` has been published."""
    return bool(_manifests(spark, location)[2])


def _published(spark: SparkSession, location: str) -> dict[str, str]:
    """Partition folder to current version of the newest manifest."""
    fs, folder, numbers = _manifests(spark, location)
    if not numbers:
        return {}
    jvm = spark.sparkContext._jvm
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, str(numbers[-1])))
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def partition_values(spark: SparkSession, location: str) -> list[str]:
    """The values of the published partitions, as written in their folders' names."""
    return [folder.partition("=")[2] for folder in _published(spark, location)]


def read_partitions(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """The published partitions of the table at ``location``; empty before the first write."""
    data = f"{location.rstrip('/')}/data"
    folders = [f"{data}/{partition}/version={version}" for partition, version in _published(spark, location).items()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", data).parquet(*folders).select(*schema.fieldNames())


def rewrite_partitions(
    spark: SparkSession, rows: DataFrame, location: str, partition_col: str, create: bool = False, replaced: Iterable = ()
) -> bool:
    """Replace the partitions present in ``rows`` with ``rows``; others stay untouched.

    Partition values in ``replaced`` are replaced too, and end if ``rows`` has none of them.

    The rows go to new folders. A manifest that names every partition's current
    folder then replaces the one before by a single rename. A write that fails
    earlier is never seen, and readers that have begun keep their files.
    Returns whether there were rows; without any, nothing is published, but for
    an empty table if ``create`` is set.
    """
    version, data = uuid.uuid4().hex, f"{location.rstrip('/')}/data"
    before, number = _published(spark, location), (_manifests(spark, location)[2] or [0])[-1] + 1
    (
        rows.hint("rebalance", partition_col)  # a large partition is written by several tasks
        .withColumn("version", F.lit(version))
        .write.mode("append")
        .partitionBy(partition_col, "version")
        .parquet(data)
    )
    fs, folder, _ = _manifests(spark, location)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    written = [status.getPath().getParent().getName() for status in fs.globStatus(path(f"{data}/*/version={version}")) or []]
    rest = {folder: kept for folder, kept in before.items() if folder not in {f"{partition_col}={x}" for x in replaced}}
    if not written and len(rest) == len(before) and not create:
        return False
    draft = path(folder, f"_{version}")
    fs.mkdirs(folder)
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(rest | dict.fromkeys(written, version)).encode()))
    finally:
        stream.close()
    if not fs.rename(draft, path(folder, str(number))):
        raise RuntimeError(f"another writer changed {location} meanwhile; nothing was published")
    return bool(written)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source treats a plain path as a directory; a single file is
    therefore addressed through a glob that matches only that file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/[{name[0]}]{name[1:]}"
    return path
