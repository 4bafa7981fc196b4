"""The dated signal table: reading it and writing merged dates safely.

The table is Parquet partitioned by ``trade_date``. A write rewrites only the
dates a batch touches and is published in one step, so a failure leaves the
table as it was. Rows also keep the id of the batch they came from, if any,
which the readers here leave out.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from screenwise.functions.rounding import nan_to_null
from screenwise.sources.partitioned import read_partitions, rewrite_partitions, table_exists
from screenwise.sources.schemas import METRIC_COLUMNS, SIGNALS

log = logging.getLogger(__name__)

SIGNAL_COLUMNS = SIGNALS.fieldNames()
STORED_SIGNALS = StructType([*SIGNALS.fields, StructField("batch_id", LongType())])


def conform_signals(df: DataFrame) -> DataFrame:
    """Signal columns in declared order, NaN metrics as NULL."""
    return df.select(*[_conformed(name) for name in SIGNAL_COLUMNS])


def _conformed(name: str) -> Column:
    column = nan_to_null(name) if name in METRIC_COLUMNS else F.col(name).cast(SIGNALS[name].dataType)
    return column.alias(name)


def read_signal_file(spark: SparkSession, path: str) -> DataFrame:
    """A signal table stored as one Parquet file or an unpartitioned folder."""
    return conform_signals(spark.read.schema(SIGNALS).parquet(path))


def read_signal_table(spark: SparkSession, location: str) -> DataFrame:
    """A signal table written by ``write_signal_dates`` (partitioned by trade_date)."""
    return conform_signals(read_stored_signals(spark, location))


def read_stored_signals(spark: SparkSession, location: str) -> DataFrame:
    """The signal table with the ``batch_id`` each row was taken from, null for rows of a scan."""
    return read_partitions(spark, location, STORED_SIGNALS)


def _stored(df: DataFrame) -> DataFrame:
    batch_id = F.col("batch_id") if "batch_id" in df.columns else F.lit(None)
    rows = df.select("*", batch_id.cast("long").alias("from_batch"))
    return rows.select(*[_conformed(name) for name in SIGNAL_COLUMNS], F.col("from_batch").alias("batch_id"))


def write_signal_dates(spark: SparkSession, merged_dates: DataFrame, location: str) -> bool:
    """Replace the trade_date partitions present in ``merged_dates``; others stay.

    ``merged_dates`` must hold the complete new contents of each date it
    touches. Returns False (and writes nothing) when it is empty.
    """
    written = rewrite_partitions(spark, _stored(merged_dates), location, "trade_date")
    if not written:
        log.info("signal batch is empty; table left unchanged")
    return written


def initialize_signal_table(spark: SparkSession, source: DataFrame, location: str) -> None:
    """Write a whole signal table to a new location, partitioned by trade_date."""
    if table_exists(spark, location):
        raise FileExistsError(f"there is a table at {location}")
    rewrite_partitions(spark, _stored(source), location, "trade_date", create=True)
