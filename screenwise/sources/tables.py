"""Reading the input tables of a dataset folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenwise.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of a named table in a dataset folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, read with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
