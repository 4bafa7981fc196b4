"""Ready-made jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that maintain a
table (the signal table, rejects, indicator table) write under a fresh folder
of the session's shared scratch space and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise import config
from screenwise.operators import indicators as ind
from screenwise.operators import indices as idx
from screenwise.operators import screens as scr
from screenwise.operators import series as ser
from screenwise.operators import signals as sig
from screenwise.operators import trades as trd
from screenwise.plans import daily_scan as scan
from screenwise.session import new_location
from screenwise.sources import bars as src_bars
from screenwise.sources import signal_store as store
from screenwise.sources import universe as uni
from screenwise.sources.tables import read_table, table_path

# Fixed run time used for repeatable runs of the stateful jobs.
RUN_NOW = "2026-12-01T00:00:00+00:00"


# ---- universe ----------------------------------------------------------------

def _universe(spark: SparkSession, d: str) -> DataFrame:
    return uni.load_universe(spark, table_path(d, "instruments")).tickers


def scan_universe(spark: SparkSession, d: str) -> DataFrame:
    """Distinct provider tickers of the exchange listing (trimmed, upper-cased, suffixed)."""
    return uni.scan_universe(read_table(spark, d, "instruments"))


def exchange_suffix(spark: SparkSession, d: str) -> DataFrame:
    """Each listed symbol with its provider ticker, suffix appended as stored."""
    return uni.exchange_suffix(read_table(spark, d, "instruments"))


def extend_universe(spark: SparkSession, d: str) -> DataFrame:
    """The listing's tickers plus the always-screened funds."""
    return uni.extend_universe(uni.scan_universe(read_table(spark, d, "instruments")))


def fallback_universe(spark: SparkSession, d: str) -> DataFrame:
    """The universe, or the fixed fallback list when the listing cannot be read."""
    return _universe(spark, d)


# ---- bars --------------------------------------------------------------------

def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "price_bars")


def dedupe_bars(spark: SparkSession, d: str) -> DataFrame:
    """Provider bars resolved to the latest download of each bar."""
    return src_bars.dedupe_bars(_raw(spark, d))


def normalize_bar_columns(spark: SparkSession, d: str) -> DataFrame:
    """The provider's wide downloads as long bars, one row for each bar of a download."""
    from screenwise.sources.bar_store import downloaded_bars

    return downloaded_bars(read_table(spark, d, "bar_downloads"))


def refresh_bar_store(spark: SparkSession, d: str) -> DataFrame:
    """The stored bars brought up to date from wide downloads, written and read back."""
    from screenwise.sources import bar_store

    location = new_location(spark, "bar_store")
    bar_store.create_bar_store(spark, _raw(spark, d), location)
    bar_store.refresh_bar_store(spark, read_table(spark, d, "bar_downloads"), location)
    return bar_store.read_bar_store(spark, location)


def scan_daily_bars(spark: SparkSession, d: str) -> DataFrame:
    """Resolved daily bars of the trailing three years."""
    return src_bars.scan_daily_bars(_raw(spark, d))


def scan_intraday_bars(spark: SparkSession, d: str) -> DataFrame:
    """Resolved 15-minute bars of the trailing month."""
    return src_bars.scan_intraday_bars(_raw(spark, d))


def drop_incomplete_bars(spark: SparkSession, d: str) -> DataFrame:
    """Windowed bars of both timeframes with every field present."""
    return src_bars.clean_bars(_raw(spark, d))


def min_history_gate(spark: SparkSession, d: str) -> DataFrame:
    """Clean bars of series with at least 260 bars, with the series' count."""
    return ser.min_history_gate(src_bars.clean_bars(_raw(spark, d)))


def restrict_to_universe(spark: SparkSession, d: str) -> DataFrame:
    """Resolved bars of universe tickers only."""
    return src_bars.restrict_to_universe(src_bars.dedupe_bars(_raw(spark, d)), _universe(spark, d))


def adjust_prices(spark: SparkSession, d: str) -> DataFrame:
    """Clean bars with open, high and low scaled to the adjusted close."""
    return src_bars.adjust_prices(src_bars.clean_bars(_raw(spark, d)))


def append_results(spark: SparkSession, d: str) -> DataFrame:
    """Clean universe bars of both timeframes in the long series layout."""
    return scan.universe_series(_raw(spark, d), _universe(spark, d))


def quarantine_series(spark: SparkSession, d: str) -> DataFrame:
    """Universe series that cannot produce metrics, with a reason (written out)."""
    universe = _universe(spark, d)
    rejects = ser.quarantine_series(universe, scan.universe_series(_raw(spark, d), universe))
    out = new_location(spark, "rejects")
    rejects.write.parquet(out)
    return spark.read.parquet(out)


def round_metric(spark: SparkSession, d: str) -> DataFrame:
    """NumPy-style two-decimal rounding shown on a per-bar value."""
    from screenwise.functions.rounding import round_metric as rnd

    clean = src_bars.clean_bars(_raw(spark, d))
    x = (F.col("adj_close") - F.col("open")) / F.lit(8.0)
    return clean.select("symbol", "interval", "bar_ts", x.alias("x"), rnd(x).alias("rounded"))


# ---- indicators --------------------------------------------------------------

def _usable(spark: SparkSession, d: str) -> DataFrame:
    return ser.usable_series(scan.universe_series(_raw(spark, d), _universe(spark, d)))


def indicator_series(spark: SparkSession, d: str) -> DataFrame:
    """All indicators on every bar of usable series (written out, partitioned by timeframe)."""
    out = new_location(spark, "indicator_series")
    ind.indicator_series(_usable(spark, d)).write.partitionBy("timeframe").parquet(out)
    return spark.read.parquet(out).select(
        "ticker", "timeframe", "bar_ts", "close", "volume", *ind.INDICATORS
    )


def bar_return(spark: SparkSession, d: str) -> DataFrame:
    """One-bar return and volume-fell flag per bar."""
    return ind.bar_return(_usable(spark, d))


def ema(spark: SparkSession, d: str) -> DataFrame:
    """12-bar EMA of the adjusted close per bar."""
    return ind.ema(_usable(spark, d), config.MACD_FAST)


def macd(spark: SparkSession, d: str) -> DataFrame:
    """MACD line and signal (12, 26, 9) per bar."""
    return ind.macd(_usable(spark, d))


def rsi(spark: SparkSession, d: str) -> DataFrame:
    """RSI(2) and RSI(14) per bar."""
    return ind.rsi(_usable(spark, d))


def stoch_rsi(spark: SparkSession, d: str) -> DataFrame:
    """Stochastic RSI %K and %D per bar."""
    return ind.stoch_rsi(_usable(spark, d))


def nvi(spark: SparkSession, d: str) -> DataFrame:
    """Negative Volume Index per bar."""
    return ind.nvi(_usable(spark, d))


def nvi_signal(spark: SparkSession, d: str) -> DataFrame:
    """255-bar EMA of the NVI per bar."""
    return ind.nvi_signal(_usable(spark, d))


def last_bar(spark: SparkSession, d: str) -> DataFrame:
    """Unrounded values on each usable series' newest bar."""
    return ind.series_last_bar(_usable(spark, d))


def indicator_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """The nine rounded metrics at each usable series' newest bar."""
    return ind.series_snapshot(_usable(spark, d))


def prefix_metrics(spark: SparkSession, d: str) -> DataFrame:
    """Daily snapshot metrics per ticker under d1_ names."""
    return ind.prefix_metrics(indicator_snapshot(spark, d), config.DAILY)


def combine_timeframes(spark: SparkSession, d: str) -> DataFrame:
    """Daily and 15-minute snapshot metrics side by side for tickers with both."""
    return ind.combine_timeframes(indicator_snapshot(spark, d))


def project_signal_record(spark: SparkSession, d: str) -> DataFrame:
    """Dated signal records (the six stored metrics) for the newest daily date."""
    raw = _raw(spark, d)
    return scan.project_signal_record(combine_timeframes(spark, d), scan.trade_date_column(raw, None))


def compare_indicator_settings(spark: SparkSession, d: str) -> DataFrame:
    """The newest signal record and side of every ticker under other indicator settings."""
    from screenwise.operators import settings

    return settings.compare_indicator_settings(_usable(spark, d))


# ---- the daily scan ----------------------------------------------------------

def _scan(spark: SparkSession, d: str, only_missing: bool = False) -> scan.ScanResult:
    return scan.daily_signal_scan(
        spark,
        listing_path=table_path(d, "instruments"),
        bars_path=table_path(d, "price_bars"),
        location=new_location(spark, "signals"),
        run_folder=new_location(spark, "scan_run"),
        signals_source=table_path(d, "signal_history"),
        now=RUN_NOW,
        only_missing=only_missing,
    )


def daily_signal_scan(spark: SparkSession, d: str) -> DataFrame:
    """The end-to-end scan merged into a copy of the signal table, read back."""
    return _scan(spark, d).table


def resume_signal_scan(spark: SparkSession, d: str) -> DataFrame:
    """The scan restarted: only tickers still missing at the trade date are computed."""
    return _scan(spark, d, only_missing=True).table


def run_summary(spark: SparkSession, d: str) -> DataFrame:
    """One-row account of a daily scan."""
    return _scan(spark, d).summary


# ---- the signal table and screens ----------------------------------------------

def _signals(spark: SparkSession, d: str) -> DataFrame:
    return store.read_signal_file(spark, table_path(d, "signal_history"))


def _snapshot(spark: SparkSession, d: str) -> DataFrame:
    return scr.latest_snapshot(_signals(spark, d))


def scan_signals(spark: SparkSession, d: str) -> DataFrame:
    """The stored signal table, NaN metrics as NULL."""
    return _signals(spark, d)


def latest_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Signal rows of the newest stored date."""
    return _snapshot(spark, d)


def alias_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """The snapshot under the dashboard's display names."""
    return scr.alias_snapshot(_snapshot(spark, d))


def latest_trade_date(spark: SparkSession, d: str) -> DataFrame:
    """The newest stored trade date."""
    return scr.latest_trade_date(_signals(spark, d))


def bullish_filter(spark: SparkSession, d: str) -> DataFrame:
    """Snapshot rows meeting every BUY condition."""
    return scr.bullish_filter(_snapshot(spark, d))


def bearish_filter(spark: SparkSession, d: str) -> DataFrame:
    """Snapshot rows meeting every SELL condition."""
    return scr.bearish_filter(_snapshot(spark, d))


def label_signals(spark: SparkSession, d: str) -> DataFrame:
    """Every snapshot row with its side and verdict."""
    return scr.label_signals(_snapshot(spark, d))


def top_buy(spark: SparkSession, d: str) -> DataFrame:
    """The ten BUY rows with the lowest %K, ranked."""
    return scr.top_buy(_snapshot(spark, d))


def top_sell(spark: SparkSession, d: str) -> DataFrame:
    """The ten SELL rows with the highest %K, ranked."""
    return scr.top_sell(_snapshot(spark, d))


def rank_screen(spark: SparkSession, d: str) -> DataFrame:
    """Side, rank and ticker of every pick."""
    return scr.rank_screen(_snapshot(spark, d))


def project_screen(spark: SparkSession, d: str) -> DataFrame:
    """The five-column BUY pick table."""
    return scr.project_screen(_snapshot(spark, d), scr.BUY)


def screen_dashboard(spark: SparkSession, d: str) -> DataFrame:
    """Both sides' picks; the health flag, label, full snapshot and index panel are written beside them."""
    from screenwise.plans.dashboard import write_dashboard

    return write_dashboard(spark, _signals(spark, d), _closes(spark, d), read_table(spark, d, "index_catalog"), new_location(spark, "dashboard"))


def _busiest_symbol(trades: DataFrame):
    """Scalar subquery: the symbol with the most trade rows (ties by symbol)."""
    counts = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("symbol")).limit(1).select("symbol").scalar()


def lookup_ticker(spark: SparkSession, d: str) -> DataFrame:
    """The snapshot row of the most traded symbol."""
    snap = _snapshot(spark, d)
    return snap.where(F.col("ticker") == _busiest_symbol(read_table(spark, d, "trades")))


def market_health(spark: SparkSession, d: str) -> DataFrame:
    """The market-health flag from the proxy's daily NVI."""
    return scr.market_health(_snapshot(spark, d))


def search_tickers(spark: SparkSession, d: str) -> DataFrame:
    """Snapshot rows matching the (empty) regex query."""
    return scr.search_tickers(_snapshot(spark, d), "")


def search_tickers_literal(spark: SparkSession, d: str) -> DataFrame:
    """Snapshot rows containing the (empty) literal query."""
    return scr.search_tickers_literal(_snapshot(spark, d), "")


def screen_history(spark: SparkSession, d: str) -> DataFrame:
    """Side and verdict of every stored row."""
    return scr.screen_history(_signals(spark, d))


def health_history(spark: SparkSession, d: str) -> DataFrame:
    """The market-health flag on every stored date."""
    return scr.health_history(_signals(spark, d))


def signal_transitions(spark: SparkSession, d: str) -> DataFrame:
    """Dates on which a ticker's side changed."""
    return scr.signal_transitions(_signals(spark, d))


def pick_streaks(spark: SparkSession, d: str) -> DataFrame:
    """How long each current pick has held its side."""
    return scr.pick_streaks(_signals(spark, d))


def snapshot_label(spark: SparkSession, d: str) -> DataFrame:
    """Display label of the snapshot date."""
    return scr.snapshot_label(_signals(spark, d))


def format_quote(spark: SparkSession, d: str) -> DataFrame:
    """Card price text of each snapshot row."""
    return scr.format_quote(_snapshot(spark, d))


def _batches(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "signal_batches")


def upsert_signals(spark: SparkSession, d: str) -> DataFrame:
    """The signal table merged with the newest batch."""
    batch = sig.signal_batch(_batches(spark, d))
    return sig.upsert_signals(_signals(spark, d), batch, RUN_NOW)


def write_signals(spark: SparkSession, d: str) -> DataFrame:
    """The newest batch merged into a written copy of the table, read back."""
    location = new_location(spark, "signals")
    store.initialize_signal_table(spark, _signals(spark, d), location)
    scan.merge_records(spark, sig.signal_batch(_batches(spark, d)), location, now=RUN_NOW)
    return store.read_signal_table(spark, location)


def replay_signal_batches(spark: SparkSession, d: str) -> DataFrame:
    """The signal table after every batch, applied in batch order."""
    return sig.replay_signal_batches(_signals(spark, d), _batches(spark, d))


# ---- trades ------------------------------------------------------------------

def dedupe_trades(spark: SparkSession, d: str) -> DataFrame:
    """One row per trade: its earliest-arriving copy."""
    return trd.dedupe_trades(read_table(spark, d, "trades"))


def resample_intraday_bars(spark: SparkSession, d: str) -> DataFrame:
    """15-minute OHLCV bars built from trades."""
    return trd.resample_intraday_bars(read_table(spark, d, "trades"))


def resample_daily_bars(spark: SparkSession, d: str) -> DataFrame:
    """Daily OHLCV bars built from trades, by exchange-local date."""
    return trd.resample_daily_bars(read_table(spark, d, "trades"))


# ---- index quotes ------------------------------------------------------------

def _closes(spark: SparkSession, d: str) -> DataFrame:
    return idx.index_daily_closes(read_table(spark, d, "index_quotes"))


def index_daily_closes(spark: SparkSession, d: str) -> DataFrame:
    """Daily closing level per index symbol."""
    return _closes(spark, d)


def scan_recent_quotes(spark: SparkSession, d: str) -> DataFrame:
    """Each index's two newest daily closes."""
    return idx.scan_recent_quotes(_closes(spark, d))


def index_change(spark: SparkSession, d: str) -> DataFrame:
    """Latest level and change from the previous quoted day per index."""
    return idx.index_change(_closes(spark, d))


def index_daily_changes(spark: SparkSession, d: str) -> DataFrame:
    """Day-over-day change for every quoted day."""
    return idx.index_daily_changes(_closes(spark, d))


def label_indices(spark: SparkSession, d: str) -> DataFrame:
    """Index changes with display names and order."""
    return idx.label_indices(idx.index_change(_closes(spark, d)), read_table(spark, d, "index_catalog"))


def index_pulse(spark: SparkSession, d: str) -> DataFrame:
    """The world-index panel with display strings."""
    return idx.index_pulse(idx.index_change(_closes(spark, d)), read_table(spark, d, "index_catalog"))


# ---- backfill, trade-built metrics, quality ----------------------------------

def signal_backfill(spark: SparkSession, d: str) -> DataFrame:
    """Signal records for every trading date, as each date's run made them (written out)."""
    from screenwise.plans import backfill

    records = backfill.signal_backfill(_raw(spark, d), _universe(spark, d))
    location = new_location(spark, "backfill")
    backfill.write_backfill(records, location)
    return spark.read.parquet(location).select("ticker", *store.METRIC_COLUMNS, "trade_date")


def intraday_metrics_from_trades(spark: SparkSession, d: str) -> DataFrame:
    """15-minute snapshot metrics from bars built out of trades."""
    series = ser.usable_series(trd.trade_bar_series(read_table(spark, d, "trades"), _universe(spark, d)))
    return ind.series_snapshot(series).drop("timeframe")


def bar_quality_report(spark: SparkSession, d: str) -> DataFrame:
    """Per provider series, counts of repeats, revisions and other dirt."""
    from screenwise.sources.quality import bar_quality_report as report

    return report(_raw(spark, d))


# ---- streams -----------------------------------------------------------------

def stream_signal_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Signal batches streamed into a copy of the table, read back."""
    from screenwise.streaming.signal_upsert import start_signal_upsert

    location = new_location(spark, "signals_stream")
    store.initialize_signal_table(spark, _signals(spark, d), location)
    query = start_signal_upsert(
        spark, table_path(d, "signal_batches"), location, new_location(spark, "checkpoint")
    )
    query.awaitTermination()
    return store.read_signal_table(spark, location)


def stream_trade_bars(spark: SparkSession, d: str) -> DataFrame:
    """15-minute bars streamed from trades with a lateness allowance."""
    from screenwise.streaming import trade_bars

    location = new_location(spark, "trade_bars_stream")
    query = trade_bars.start_trade_bars(
        spark, table_path(d, "trades"), location, new_location(spark, "checkpoint")
    )
    query.awaitTermination()
    return trade_bars.read_bars(spark, location)


def stream_crossover_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Alerts streamed from trades when a universe ticker's MACD line crosses its signal line."""
    from screenwise.streaming import crossover_alerts

    location = new_location(spark, "crossover_alerts")
    crossover_alerts.start_crossover_alerts(
        spark, table_path(d, "trades"), _universe(spark, d), location, new_location(spark, "checkpoint")
    ).awaitTermination()
    return crossover_alerts.read_alerts(spark, location)


def stream_index_change(spark: SparkSession, d: str) -> DataFrame:
    """The index panel kept current from streamed quotes."""
    from screenwise.streaming import index_panel

    location = new_location(spark, "index_panel_stream")
    query = index_panel.start_index_panel(
        spark,
        table_path(d, "index_quotes"),
        read_table(spark, d, "index_catalog"),
        location,
        new_location(spark, "checkpoint"),
    )
    query.awaitTermination()
    return index_panel.read_panel(spark, location)


# ---- reviews of listings, signals and bars -------------------------------------

def universe_changes(spark: SparkSession, d: str) -> DataFrame:
    """Tickers that entered or left the listing from one snapshot to the next."""
    return uni.universe_changes(read_table(spark, d, "listing_snapshots"), _raw(spark, d))


def industry_breadth(spark: SparkSession, d: str) -> DataFrame:
    """Tickers, picks and healthy tickers per industry on every stored date."""
    return scr.industry_breadth(_signals(spark, d), read_table(spark, d, "instruments"))


def macd_crossovers(spark: SparkSession, d: str) -> DataFrame:
    """15-minute bars on which a ticker's MACD line crosses its signal line."""
    return ind.macd_crossovers(_usable(spark, d).where(F.col("timeframe") == config.INTRADAY))


def reconcile_intraday_bars(spark: SparkSession, d: str) -> DataFrame:
    """The provider's 15-minute bars checked against bars built from trades."""
    return trd.reconcile_intraday_bars(_raw(spark, d), read_table(spark, d, "trades"))


def screen_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Returns of all past picks; they and their summary per side and horizon are written out."""
    from screenwise.operators import backtest

    location = new_location(spark, "screen_backtest")
    backtest.screen_backtest(_signals(spark, d), src_bars.clean_bars(_raw(spark, d))).write.parquet(f"{location}/picks")
    returns = spark.read.parquet(f"{location}/picks")
    backtest.backtest_summary(returns).write.parquet(f"{location}/summary")
    return returns


def portfolio_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Equity curves of always holding the current picks of a side, beside the whole market."""
    from screenwise.operators import backtest

    return backtest.portfolio_backtest(_signals(spark, d), src_bars.clean_bars(_raw(spark, d)))


def audit_signals(spark: SparkSession, d: str) -> DataFrame:
    """Stored signal records that the bars of today no longer support, or that are missing."""
    return sig.audit_signals(_signals(spark, d), signal_backfill(spark, d))


def market_index(spark: SparkSession, d: str) -> DataFrame:
    """Equally weighted index of the companies listed at the time, with its own health flag."""
    from screenwise.operators import market_index as index

    return index.market_index(read_table(spark, d, "listing_snapshots"), src_bars.clean_bars(_raw(spark, d)))
