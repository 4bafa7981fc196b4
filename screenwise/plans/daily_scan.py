"""The daily scan: listing and provider bars to dated signal records.

Stages: universe -> resolved, windowed, complete bars of universe tickers ->
rejected series (written with reasons) -> per-bar indicators of usable series
-> last-bar snapshot -> one record per ticker with both timeframes -> merge
into the signal table (only the touched trade_date partition is rewritten) ->
run summary. The clean series and the records are each written once to the
run folder and read back, which cuts the lineage and keeps the bar resolution
and the indicator stage from running twice.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise import config
from screenwise.functions.timecols import date_literal
from screenwise.operators import indicators as ind
from screenwise.operators import series as ser
from screenwise.operators import signals as sig
from screenwise.sources import bars as src_bars
from screenwise.sources import schemas
from screenwise.sources import signal_store as store
from screenwise.sources.partitioned import table_exists
from screenwise.sources.universe import load_universe

log = logging.getLogger(__name__)


def universe_series(raw_bars: DataFrame, universe: DataFrame, daily_as_of=None, intraday_as_of=None) -> DataFrame:
    """Clean bars of universe tickers in the long series layout.

    The windows end at the newest bar of any ticker. Other tickers' bars are
    dropped before re-downloads are resolved, so they are never shuffled.
    """
    day = src_bars.resolve_daily_as_of(raw_bars, daily_as_of)
    instant = src_bars.resolve_intraday_as_of(raw_bars, intraday_as_of)
    return ser.append_results(src_bars.clean_bars(src_bars.restrict_to_universe(raw_bars, universe), day, instant))


def snapshot_of(series: DataFrame) -> DataFrame:
    """Rounded last-bar metrics of every usable series."""
    return ind.series_snapshot(ser.usable_series(series))


def trade_date_column(raw_bars: DataFrame, trade_date: dt.date | str | None) -> Column:
    """The record date: given, or the newest local date of any daily bar."""
    return src_bars.latest_daily_date(raw_bars) if trade_date is None else date_literal(trade_date)


def project_signal_record(combined: DataFrame, trade_date: Column) -> DataFrame:
    """Ticker, the six stored metrics and trade_date from combined metrics."""
    return combined.select(
        "ticker",
        F.col("d1_price").alias("price"),
        F.col("d1_stoch_k").alias("stoch_k"),
        F.col("m15_macd").alias("macd_black"),
        F.col("m15_macd_signal").alias("macd_red"),
        F.col("d1_nvi").alias("nvi_black"),
        F.col("d1_nvi_signal").alias("nvi_red"),
        trade_date.alias("trade_date"),
    )


def signal_records(series: DataFrame, trade_date: Column) -> DataFrame:
    """Dated records of every ticker whose two timeframes are usable."""
    return project_signal_record(ind.combine_timeframes(snapshot_of(series)), trade_date)


def run_summary(universe: DataFrame, rejects: DataFrame, records: DataFrame) -> DataFrame:
    """One row: symbols, usable series per timeframe, quarantined, records, written.

    The three inputs are tagged and unioned, then counted in one aggregation
    (exactly one row, also when all are empty).
    """
    no_tf = F.lit(None).cast("string")
    tagged = (
        universe.select(F.lit("u").alias("k"), no_tf.alias("tf"))
        .unionByName(rejects.select(F.lit("q").alias("k"), F.col("timeframe").alias("tf")))
        .unionByName(records.select(F.lit("r").alias("k"), no_tf.alias("tf")))
    )
    k, tf = F.col("k"), F.col("tf")
    counts = tagged.agg(
        F.count_if(k == "u").alias("symbols"),
        F.count_if((k == "q") & (tf == config.DAILY)).alias("rej_daily"),
        F.count_if((k == "q") & (tf == config.INTRADAY)).alias("rej_intra"),
        F.count_if(k == "q").alias("quarantined"),
        F.count_if(k == "r").alias("records"),
    )
    return counts.select(
        F.col("symbols").cast("long"),
        (F.col("symbols") - F.col("rej_daily")).cast("long").alias("daily_usable"),
        (F.col("symbols") - F.col("rej_intra")).cast("long").alias("intraday_usable"),
        F.col("quarantined").cast("long"),
        F.col("records").cast("long"),
        (F.col("records") > 0).alias("written"),
    )


@dataclass
class ScanResult:
    table: DataFrame
    rejects: DataFrame
    summary: DataFrame
    records: DataFrame
    used_fallback: bool


def _read_current(spark: SparkSession, location: str, source: str | None) -> DataFrame:
    if table_exists(spark, location):
        return store.read_signal_table(spark, location)
    if source is None:
        return spark.createDataFrame([], schemas.SIGNALS)
    return store.read_signal_file(spark, source)


def merge_records(
    spark: SparkSession,
    records: DataFrame,
    location: str,
    source: str | None = None,
    now=None,
) -> bool:
    """Upsert ``records`` into the table at ``location``.

    When ``location`` holds no table yet it is created from ``source`` (a
    signal table file) merged with the records. Otherwise only the trade dates
    the records touch are rewritten. An empty batch writes nothing.
    """
    if records.isEmpty():
        if not table_exists(spark, location):
            store.initialize_signal_table(spark, _read_current(spark, location, source), location)
        log.info("no signal records produced; table left unchanged")
        return False
    if not table_exists(spark, location):
        current = _read_current(spark, location, source)
        store.initialize_signal_table(spark, sig.upsert_signals(current, records, now), location)
        return True
    stored = sig.touched_dates(store.read_stored_signals(spark, location), records)
    # signal batches that were applied before this scan must not undo it when they arrive again
    applied = stored.groupBy("trade_date").agg(F.max("batch_id").alias("batch_id"))
    merged = sig.upsert_signals(store.conform_signals(stored), records, now).join(applied, "trade_date", "left")
    return store.write_signal_dates(spark, merged, location)


def daily_signal_scan(
    spark: SparkSession,
    listing_path: str,
    bars_path: str,
    location: str,
    run_folder: str,
    signals_source: str | None = None,
    trade_date: dt.date | str | None = None,
    now=None,
    only_missing: bool = False,
    daily_as_of: dt.date | str | None = None,
    intraday_as_of: dt.datetime | str | None = None,
) -> ScanResult:
    """Run the daily scan and merge its records into the signal table at ``location``.

    ``run_folder`` (a new, empty location) receives this run's clean series,
    records, rejected series and summary.
    With ``only_missing`` the scan is a restart: tickers that already have a
    row at ``trade_date`` are neither recomputed nor rewritten. ``daily_as_of``
    and ``intraday_as_of`` end the lookback windows (default: the newest bars),
    so a past date's run can be repeated.
    """
    uni = load_universe(spark, listing_path)
    universe = uni.tickers
    raw = spark.read.schema(schemas.PRICE_BARS).parquet(bars_path)
    td = trade_date_column(raw, trade_date)
    if only_missing:
        current = _read_current(spark, location, signals_source)
        done = current.where(F.col("trade_date") == td).select("ticker")
        universe = universe.join(done, "ticker", "left_anti")
    series_rows = universe_series(raw, universe, daily_as_of, intraday_as_of)
    series_rows.write.mode("errorifexists").parquet(f"{run_folder}/series")
    series = spark.read.parquet(f"{run_folder}/series")

    rejects = ser.quarantine_series(universe, series)
    rejects.write.mode("errorifexists").parquet(f"{run_folder}/rejects")
    rejects = spark.read.parquet(f"{run_folder}/rejects")

    records = signal_records(series, td)
    records.write.mode("errorifexists").parquet(f"{run_folder}/records")
    records = spark.read.parquet(f"{run_folder}/records")

    merge_records(spark, records, location, signals_source, now)

    summary = run_summary(universe, rejects, records)
    summary.write.mode("errorifexists").parquet(f"{run_folder}/summary")
    summary = spark.read.parquet(f"{run_folder}/summary")
    return ScanResult(store.read_signal_table(spark, location), rejects, summary, records, uni.used_fallback)
