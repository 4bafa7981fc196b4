"""Usable series: clean universe bars that can produce metrics.

A series is one (ticker, timeframe). It is rejected when it has no clean bars,
a non-positive adjusted close, or fewer than ``MIN_BARS`` clean bars. The
usable series feed every indicator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise import config

SERIES_KEY = ("ticker", "timeframe")


def min_history_gate(clean: DataFrame, min_bars: int = config.MIN_BARS) -> DataFrame:
    """Clean bars of every (symbol, interval) series with at least ``min_bars`` bars."""
    w = Window.partitionBy("symbol", "interval")
    return (
        clean.select("symbol", "interval", "bar_ts", F.col("adj_close").alias("close"), "volume")
        .withColumn("bar_count", F.count(F.lit(1)).over(w))
        .where(F.col("bar_count") >= min_bars)
    )


def append_results(clean: DataFrame) -> DataFrame:
    """Clean bars in the long series layout: ticker, timeframe, bar_ts, close, volume.

    ``clean`` must already be restricted to the universe; close is the adjusted close.
    """
    return clean.select(
        F.col("symbol").alias("ticker"),
        F.col("interval").alias("timeframe"),
        "bar_ts",
        F.col("adj_close").alias("close"),
        "volume",
    )


def series_stats(series: DataFrame) -> DataFrame:
    """Per (ticker, timeframe): clean-bar count and the lowest close."""
    return series.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("bars"), F.min("close").alias("min_close")
    )


def quarantine_series(universe: DataFrame, series: DataFrame, min_bars: int = config.MIN_BARS) -> DataFrame:
    """Universe series that cannot produce metrics, with the first matching reason.

    Reasons, in order: ``no_bars``, ``bad_price`` (an adjusted close <= 0) and
    ``short_history``. Usable series give no row.
    """
    slots = universe.select(
        "ticker", F.explode(F.array(*[F.lit(t) for t in config.TIMEFRAMES])).alias("timeframe")
    )
    stats = series_stats(series)
    joined = slots.join(stats, list(SERIES_KEY), "left")
    bars = F.coalesce(F.col("bars"), F.lit(0)).cast("long")
    reason = (
        F.when(bars == 0, "no_bars")
        .when(F.col("min_close") <= 0, "bad_price")
        .when(bars < min_bars, "short_history")
    )
    return (
        joined.select("ticker", "timeframe", reason.alias("reason"), bars.alias("bars"))
        .where(F.col("reason").isNotNull())
    )


def usable_series(series: DataFrame, min_bars: int = config.MIN_BARS) -> DataFrame:
    """Bars of series with enough clean bars and only positive closes.

    The per-series count and minimum are window aggregates on the same
    (ticker, timeframe) partitioning the indicators use, so the gate adds no
    shuffle of its own.
    """
    w = Window.partitionBy(*SERIES_KEY)
    return (
        series.withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("_lo", F.min("close").over(w))
        .where((F.col("_n") >= min_bars) & (F.col("_lo") > 0))
        .drop("_n", "_lo")
    )
