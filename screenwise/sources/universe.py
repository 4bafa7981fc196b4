"""The screened universe: exchange listing to provider tickers."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenwise import config
from screenwise.functions.timecols import local_date
from screenwise.sources import schemas

log = logging.getLogger(__name__)


def exchange_suffix(instruments: DataFrame, suffix: str = config.EXCHANGE_SUFFIX) -> DataFrame:
    """Listing symbol and provider ticker (symbol + suffix, no cleaning), repeats kept."""
    return instruments.where(F.col("symbol").isNotNull()).select(
        "symbol", F.concat(F.col("symbol"), F.lit(suffix)).alias("ticker")
    )


def provider_ticker(symbol: str = "symbol", suffix: str = config.EXCHANGE_SUFFIX) -> Column:
    """The provider's ticker of a listed symbol: trimmed, upper-cased and suffixed; NULL for an unusable symbol."""
    cleaned = F.upper(F.regexp_replace(F.col(symbol), r"^\s+|\s+$", ""))
    return F.when(F.length(cleaned) > 0, F.concat(cleaned, F.lit(suffix)))


def scan_universe(instruments: DataFrame, suffix: str = config.EXCHANGE_SUFFIX) -> DataFrame:
    """Distinct provider tickers of the listing.

    Symbols are trimmed of surrounding white space and upper-cased; a row with
    no usable symbol is dropped on its own.
    """
    return instruments.select(provider_ticker(suffix=suffix).alias("ticker")).where("ticker is not null").distinct()


def extend_universe(universe: DataFrame, extras=config.EXTRA_TICKERS) -> DataFrame:
    """Universe plus each extra ticker that is not already in it.

    The extras are literals, so the optimizer knows how small they are and can
    broadcast the universe to the bars.
    """
    listed = F.array(*map(F.lit, dict.fromkeys(extras))).cast("array<string>")
    extra = universe.sparkSession.range(1).select(F.explode(listed).alias("ticker"))
    missing = extra.join(universe, "ticker", "left_anti")
    return universe.unionByName(missing)


def read_listing(spark: SparkSession, listing_path: str) -> DataFrame:
    """The listing as (symbol, ...), from Parquet or from a CSV with a header row.

    A CSV listing, as exchanges publish it, names the column ``Symbol``; only
    that column is read, as a string. Raises when there is no symbol column.
    """
    if listing_path.lower().endswith(".csv"):
        header = spark.read.option("header", True).option("inferSchema", False).csv(listing_path)
        names = {c.lower(): c for c in header.columns}
        if "symbol" not in names:
            raise ValueError(f"listing {listing_path} has no Symbol column")
        return header.select(F.col(f"`{names['symbol']}`").cast("string").alias("symbol"))
    found = spark.read.parquet(listing_path).schema
    if "symbol" not in found.fieldNames():
        raise ValueError(f"listing {listing_path} has no symbol column")
    return spark.read.schema(schemas.INSTRUMENTS).parquet(listing_path)


@dataclass
class Universe:
    tickers: DataFrame
    used_fallback: bool


def load_universe(
    spark: SparkSession,
    listing_path: str,
    extras=config.EXTRA_TICKERS,
    fallback=config.FALLBACK_TICKERS,
) -> Universe:
    """Universe from the listing file, or the fallback list when it cannot be read.

    The listing (Parquet, or CSV with a ``Symbol`` header) counts as unreadable
    when the path is missing, cannot be parsed, or has no symbol column. A
    readable listing with no usable rows does not trigger the fallback.
    """
    try:
        base = scan_universe(read_listing(spark, listing_path))
        used_fallback = False
    except Exception as exc:
        log.warning("universe listing unreadable (%s); using the fallback tickers", exc)
        base = spark.createDataFrame([(t,) for t in dict.fromkeys(fallback)], "ticker string")
        used_fallback = True
    return Universe(extend_universe(base, extras), used_fallback)


def universe_changes(snapshots: DataFrame, bars: DataFrame) -> DataFrame:
    """Tickers that entered or left the listing between one snapshot and the next.

    Every ticker of a snapshot counts for that snapshot and for the next one's
    comparison, so a single aggregation finds those in only one of the two.
    ``series_start`` and ``series_stop`` are the first and last dates of the
    ticker's daily bars, incomplete ones included. The window that orders
    snapshots sees one row per snapshot date.
    """
    in_order = Window.orderBy("snapshot_date")
    dates = snapshots.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.lag("snapshot_date").over(in_order).alias("before"),
        F.lead("snapshot_date").over(in_order).alias("after"),
    )
    listed = snapshots.select("snapshot_date", provider_ticker().alias("ticker")).where("ticker is not null").distinct()
    compared = F.array(
        F.struct(F.col("snapshot_date").alias("at"), F.col("before").alias("previous_date"), F.lit("entered").alias("change")),
        F.struct(F.col("after").alias("at"), F.col("snapshot_date").alias("previous_date"), F.lit("left").alias("change")),
    )
    changes = (
        listed.join(dates, "snapshot_date")
        .select("ticker", F.inline(compared))
        .where("at is not null and previous_date is not null")
        .groupBy("at", "ticker", "previous_date")
        .agg(F.min("change").alias("change"), F.count("*").alias("sides"))
        .where("sides = 1")
    )
    daily = bars.where(F.col("interval") == config.DAILY).groupBy(F.col("symbol").alias("ticker"))
    spans = daily.agg(
        local_date(F.min("bar_ts")).alias("series_start"), local_date(F.max("bar_ts")).alias("series_stop")
    )
    return changes.join(spans, "ticker", "left").select(
        F.col("at").alias("snapshot_date"), "ticker", "previous_date", "change", "series_start", "series_stop"
    )
