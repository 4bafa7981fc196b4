"""Trade prints to OHLCV bars.

The feed repeats messages and re-sends trades later; ``dedupe_trades`` keeps
each trade once. Resampling is a grouped aggregation on (symbol, bucket) that
combines map-side, so one very active symbol is spread over its many buckets
and pre-reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise import config
from screenwise.functions.timecols import floor_15m, local_date, local_midnight, ts_literal
from screenwise.sources.bars import intraday_window, resolve_intraday_as_of, scan_intraday_bars

TRADE_COLUMNS = ("trade_id", "symbol", "ts", "price", "quantity", "ingest_ts")


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per trade_id: the earliest-arriving copy, nulls kept."""
    first = F.min_by(F.struct(*TRADE_COLUMNS), F.col("ingest_ts")).alias("t")
    return trades.groupBy("trade_id").agg(first).select(*[F.col(f"t.{c}").alias(c) for c in TRADE_COLUMNS])


def valid_trades(trades: DataFrame) -> DataFrame:
    """Trades with a positive price and a positive quantity."""
    return trades.where((F.col("price") > 0) & (F.col("quantity") > 0) & ~F.isnan("price"))


def _ohlcv() -> list[Column]:
    order = F.struct("ts", "trade_id")
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    ]


def resample_intraday_bars(trades: DataFrame) -> DataFrame:
    """15-minute OHLCV bars per symbol; open and close by (ts, trade_id)."""
    clean = valid_trades(dedupe_trades(trades)).withColumn("bar_ts", floor_15m("ts"))
    return clean.groupBy("symbol", "bar_ts").agg(*_ohlcv())


def resample_daily_bars(trades: DataFrame) -> DataFrame:
    """Daily OHLCV bars per symbol by exchange-local date; bar_ts is local midnight."""
    clean = valid_trades(dedupe_trades(trades)).withColumn("trade_date", local_date("ts"))
    bars = clean.groupBy("symbol", "trade_date").agg(*_ohlcv())
    return bars.select(
        "symbol", "trade_date", local_midnight("trade_date").alias("bar_ts"),
        "open", "high", "low", "close", "volume", "trade_count",
    )


def trade_bar_series(trades: DataFrame, universe: DataFrame, months: int = 1) -> DataFrame:
    """15-minute trade bars of universe tickers over the trailing month, as series.

    The month ends at the newest such bar. A bar's start is the 15-minute
    floor of its trades' times, so the window is applied to de-duplicated,
    valid trades before resampling: only the month's trades reach the
    resampling shuffle. The newest bar is a scalar subquery over the same
    de-duplicated trades, whose exchange Spark reuses.
    """
    mine = valid_trades(dedupe_trades(trades)).join(
        universe.select(F.col("ticker").alias("symbol")), "symbol", "left_semi"
    )
    bucketed = mine.withColumn("bar_ts", floor_15m("ts"))
    newest = bucketed.select(F.max("bar_ts")).scalar()
    recent = bucketed.where(intraday_window(F.col("bar_ts"), newest, months))
    return resample_counted(recent).select(
        F.col("symbol").alias("ticker"),
        F.lit(config.INTRADAY).alias("timeframe"),
        "bar_ts",
        "close",
        "volume",
    )


def resample_counted(trades: DataFrame) -> DataFrame:
    """OHLCV per (symbol, bar_ts) over already-bucketed, valid trades."""
    return trades.groupBy("symbol", "bar_ts").agg(*_ohlcv())


def reconcile_intraday_bars(raw_bars: DataFrame, trades: DataFrame) -> DataFrame:
    """The provider's 15-minute bars against those built from trades, per symbol and local date.

    Both sides cover the provider's newest month. Volumes and the largest
    relative difference of closes are taken over bars that both sides have.
    """
    newest = resolve_intraday_as_of(raw_bars, None)
    provider = scan_intraday_bars(raw_bars, newest).select(
        "symbol", "bar_ts", F.lit(True).alias("provided"), F.col("close").alias("p_close"), F.col("volume").alias("p_volume")
    )
    in_month = F.lit(False) if newest is None else intraday_window(F.col("bar_ts"), ts_literal(newest))
    built = resample_intraday_bars(trades).where(in_month).select(
        "symbol", "bar_ts", F.lit(True).alias("traded"), F.col("close").alias("t_close"), F.col("volume").alias("t_volume")
    )
    matched = F.col("provided") & F.col("traded")
    volume = lambda name: F.coalesce(F.sum(F.when(matched & F.col("p_volume").isNotNull(), F.col(name))), F.lit(0))
    usable = matched & (F.col("p_close") > 0) & (F.col("p_close") < float("inf"))
    gap = F.when(usable, F.abs(F.col("t_close") / F.nullif(F.col("p_close"), F.lit(0.0)) - 1))
    return provider.join(built, ["symbol", "bar_ts"], "full").groupBy("symbol", local_date("bar_ts").alias("trade_date")).agg(
        F.count("provided").alias("provider_bars"),
        F.count("traded").alias("trade_bars"),
        F.count_if(matched).alias("matched_bars"),
        volume("p_volume").alias("provider_volume"),
        volume("t_volume").alias("trade_volume"),
        F.max(gap).alias("max_close_gap"),
    )
