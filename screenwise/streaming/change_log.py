"""Logs of rows put out by a stream, with their later corrections and withdrawals.

A log holds versions of rows by key, each with the micro-batch that wrote it. A
version whose values are all null withdraws the row. Micro-batches write only
what differs from the last version, so nothing is put out twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_epoch(rows: DataFrame, path: str, partition: str, epoch: int) -> None:
    """Write this micro-batch's rows, replacing any earlier attempt of the same batch.

    Partitioned by (``partition``, epoch) with dynamic overwrite, so only this
    batch's partitions are replaced; no rows writes no partition.
    """
    (
        rows.withColumn("epoch", F.lit(epoch).cast("long"))
        .hint("rebalance", partition)  # one file for a partition, not one from each task
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition, "epoch")
        .parquet(path)
    )


def standing(log: DataFrame, key: list[str], mark: str) -> DataFrame:
    """The newest version of each row that isn't withdrawn; ``mark`` is a value that rows always have."""
    values = [name for name in log.columns if name not in key]
    last = log.groupBy(*key).agg(F.max_by(F.struct(*values), "epoch").alias("last"))
    return last.select(*key, "last.*").where(F.col(mark).isNotNull())


def changes(current: DataFrame, before: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``current`` that differ from ``before``, and withdrawals of those that it lacks."""
    values = [name for name in current.columns if name not in key]
    sides = [frame.select(*key, F.struct(*values).alias(side)) for frame, side in ((current, "new"), (before, "old"))]
    both = sides[0].join(sides[1], key, "full")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(*key, "new.*")
