"""The stored bar history, kept up to date from the provider's wide downloads.

One download answers for many tickers: a row per bar time, with the tickers in
one list and every field in a list of its own. Those bars are merged into a
table partitioned by month, of which a refresh rewrites only the months that
its downloads reach. Every stored bar keeps the id of its download, so the
table doesn't depend on the order in which downloads are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from screenwise.sources.bars import BAR_KEY, dedupe_bars
from screenwise.sources.partitioned import read_partitions, rewrite_partitions, table_exists
from screenwise.sources.schemas import BAR_FIELDS, PRICE_BARS

STORED_BARS = StructType([*PRICE_BARS.fields, StructField("download_id", LongType()), StructField("month", StringType())])


def downloaded_bars(downloads: DataFrame) -> DataFrame:
    """Long bars with their ``download_id``: what stands at a ticker's place in each list.

    Lists that are null or too short give nulls. Null tickers and bars without
    any value are left out, and of a ticker that repeats the first place counts.
    """
    placed = downloads.select("*", F.posexplode("tickers").alias("place", "symbol"))
    first = placed.where(F.array_position("tickers", F.col("symbol")) == F.col("place") + 1)
    values = [F.get(name, F.col("place")).alias(name) for name in BAR_FIELDS]
    bars = first.select("symbol", "interval", "bar_ts", *values, "fetched_at", "download_id")
    return bars.where(_any_value())


def _any_value() -> Column:
    present = [F.nanvl(F.col(name), F.lit(None)) if name != "volume" else F.col(name) for name in BAR_FIELDS]
    return F.coalesce(*present).isNotNull()


def merge_bars(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """One row per bar: the latest download; of equally late ones a row without a download, then the highest id.

    Both frames have the columns of bars and ``download_id``.
    """
    age = F.struct("fetched_at", F.col("download_id").isNull().alias("own"), "download_id")
    values = [name for name in (*PRICE_BARS.fieldNames(), "download_id") if name not in BAR_KEY]
    last = F.max_by(F.struct(*values), age).alias("last")
    both = stored.select(*BAR_KEY, *values).unionByName(arrived.select(*BAR_KEY, *values))
    return both.groupBy(*BAR_KEY).agg(last).select(*BAR_KEY, "last.*")


def _month() -> Column:
    return F.date_format(F.to_utc_timestamp("bar_ts", F.current_timezone()), "yyyy-MM")


def create_bar_store(spark: SparkSession, bars: DataFrame, location: str) -> None:
    """Write provider bars, resolved to one row each, as a new bar table at ``location``."""
    if table_exists(spark, location):
        raise FileExistsError(f"there is a table at {location}")
    rows = dedupe_bars(bars).withColumn("download_id", F.lit(None).cast("long")).withColumn("month", _month())
    rewrite_partitions(spark, rows, location, "month", create=True)


def refresh_bar_store(spark: SparkSession, downloads: DataFrame, location: str) -> bool:
    """Merge downloads into the bar table; months that they don't reach are neither read nor rewritten.

    Returns whether there was anything to merge.
    """
    arrived = downloaded_bars(downloads).withColumn("month", _month())
    months = [row.month for row in arrived.select("month").distinct().collect()]  # bounded by the calendar
    stored = read_partitions(spark, location, STORED_BARS).where(F.col("month").isin(months))
    return rewrite_partitions(spark, merge_bars(stored, arrived).withColumn("month", _month()), location, "month")


def read_bar_store(spark: SparkSession, location: str) -> DataFrame:
    """The stored bars in the layout of provider bars."""
    return read_partitions(spark, location, STORED_BARS).select(*PRICE_BARS.fieldNames())
