"""Provider bars: resolving re-downloads, lookback windows and cleaning.

Bars arrive as downloaded: repeated, sometimes revised by a later download,
with missing fields and stale rows from before the lookback. Every indicator
reads the output of ``clean_bars``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise import config
from screenwise.functions.timecols import (
    add_months_py,
    local_date,
    local_midnight_py,
    minus_months_utc,
    minus_months_utc_py,
    ts_literal,
    utc_instant,
)
from screenwise.sources.schemas import BAR_FIELDS, PRICE_BARS

BAR_KEY = ("symbol", "interval", "bar_ts")
_VALUE_COLUMNS = [f.name for f in PRICE_BARS.fields if f.name not in BAR_KEY]


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, interval, bar_ts): the latest download of the bar.

    Rows equal in the key and ``fetched_at`` are copies, so the pick is unique.
    The aggregation combines map-side before the shuffle, so exact repeats never
    cross the network twice. Each value is picked by itself: buffers of plain
    numbers allow a hash aggregate, a struct would have all bars sorted.
    """
    return bars.groupBy(*BAR_KEY).agg(*[F.max_by(c, "fetched_at").alias(c) for c in _VALUE_COLUMNS])


def latest_daily_date(bars: DataFrame) -> Column:
    """Scalar subquery: newest local trade date of any daily bar."""
    return (
        bars.where(F.col("interval") == config.DAILY)
        .select(F.max(local_date("bar_ts")).alias("as_of"))
        .scalar()
    )


def latest_intraday_ts(bars: DataFrame) -> Column:
    """Scalar subquery: newest bar start of any 15-minute bar."""
    return bars.where(F.col("interval") == config.INTRADAY).select(F.max("bar_ts")).scalar()


def resolve_daily_as_of(bars: DataFrame, as_of: dt.date | str | None) -> dt.date | None:
    """The daily as-of date: given, or the newest local date of any daily bar.

    Resolving it first (one aggregate over two pruned columns) lets the scan
    filter ``bar_ts`` with literal bounds, which Parquet uses to skip row groups.
    """
    if as_of is not None:
        return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    row = bars.where(F.col("interval") == config.DAILY).select(F.max(local_date("bar_ts"))).first()
    return row[0]


def resolve_intraday_as_of(bars: DataFrame, as_of: dt.datetime | str | None) -> dt.datetime | None:
    """The 15-minute as-of instant: given, or the newest 15-minute bar start."""
    if as_of is not None:
        return utc_instant(as_of)
    row = bars.where(F.col("interval") == config.INTRADAY).select(F.unix_micros(F.max("bar_ts"))).first()
    if row[0] is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=row[0])


def daily_ts_bounds(as_of: dt.date, months: int = config.DAILY_LOOKBACK_MONTHS) -> Column:
    """bar_ts bounds equivalent to the local-date window, as pushable literals."""
    first_day = add_months_py(as_of, -months) + dt.timedelta(days=1)
    end = local_midnight_py(as_of + dt.timedelta(days=1))
    return (F.col("bar_ts") >= ts_literal(local_midnight_py(first_day))) & (F.col("bar_ts") < ts_literal(end))


def daily_window(trade_date: Column, as_of: Column, months: int = config.DAILY_LOOKBACK_MONTHS) -> Column:
    """trade_date in (as_of - months, as_of], on the calendar (29 Feb maps to 28 Feb)."""
    return (trade_date > F.add_months(as_of, -months)) & (trade_date <= as_of)


def intraday_window(bar_ts: Column, as_of: Column, months: int = config.INTRADAY_LOOKBACK_MONTHS) -> Column:
    """bar_ts in (as_of - months, as_of], months counted on the UTC calendar."""
    return (bar_ts > minus_months_utc(as_of, months)) & (bar_ts <= as_of)


def scan_daily_bars(raw_bars: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Resolved daily bars of the trailing three years up to ``as_of``.

    ``as_of`` defaults to the newest local date of any daily bar. The window
    is applied before resolving re-downloads, as literal ``bar_ts`` bounds the
    Parquet scan can use. Incomplete bars are kept; ``drop_incomplete_bars``
    removes them.
    """
    day = resolve_daily_as_of(raw_bars, as_of)
    daily = raw_bars.where(F.col("interval") == config.DAILY)
    if day is None:
        daily = daily.where(F.lit(False))
    else:
        daily = daily.where(daily_ts_bounds(day))
    resolved = dedupe_bars(daily).withColumn("trade_date", local_date("bar_ts"))
    return resolved.select("symbol", "trade_date", "bar_ts", *BAR_FIELDS)


def scan_intraday_bars(raw_bars: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Resolved 15-minute bars of the trailing calendar month up to ``as_of``."""
    instant = resolve_intraday_as_of(raw_bars, as_of)
    intraday = raw_bars.where(F.col("interval") == config.INTRADAY)
    if instant is None:
        intraday = intraday.where(F.lit(False))
    else:
        lower = minus_months_utc_py(instant, config.INTRADAY_LOOKBACK_MONTHS)
        intraday = intraday.where((F.col("bar_ts") > ts_literal(lower)) & (F.col("bar_ts") <= ts_literal(instant)))
    return dedupe_bars(intraday).select("symbol", "bar_ts", *BAR_FIELDS)


def is_complete(prefix: str = "") -> Column:
    """No bar field is NULL or NaN (infinity counts as present)."""
    cond = F.lit(True)
    for name in BAR_FIELDS:
        c = F.col(prefix + name)
        ok = c.isNotNull()
        if name != "volume":
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return cond


def drop_incomplete_bars(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Clean bars of both timeframes: windowed bars with every field present."""
    cols = ["symbol", "interval", "bar_ts", *BAR_FIELDS]
    both = daily.withColumn("interval", F.lit(config.DAILY)).select(*cols).unionByName(
        intraday.withColumn("interval", F.lit(config.INTRADAY)).select(*cols)
    )
    return both.where(is_complete())


def clean_bars(
    raw_bars: DataFrame,
    daily_as_of: dt.date | str | None = None,
    intraday_as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Windowed, resolved and complete bars of both timeframes."""
    return drop_incomplete_bars(
        scan_daily_bars(raw_bars, daily_as_of), scan_intraday_bars(raw_bars, intraday_as_of)
    )


def restrict_to_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars whose symbol is exactly a universe ticker (semi-join: no duplication)."""
    return bars.join(universe.select(F.col("ticker").alias("symbol")), "symbol", "left_semi")


def adjust_prices(clean: DataFrame) -> DataFrame:
    """Split- and dividend-adjusted OHLC: open, high, low scaled by adj_close / close."""
    factor = F.try_divide(F.col("adj_close"), F.when(F.col("close") != 0, F.col("close")))
    return clean.select(
        "symbol",
        "interval",
        "bar_ts",
        (F.col("open") * factor).alias("open"),
        (F.col("high") * factor).alias("high"),
        (F.col("low") * factor).alias("low"),
        F.col("adj_close").alias("close"),
        "volume",
    )


def normalize_bar_columns(wide: DataFrame, fields=BAR_FIELDS, sep: str = "|") -> DataFrame:
    """Provider's wide download layout to long bars.

    ``wide`` holds one row per (interval, bar_ts) and one column per field and
    ticker, named ``field<sep>ticker``. A ticker with every field missing at a
    time stamp had no bar there and gives no row.
    """
    tickers: dict[str, None] = {}
    for name in wide.columns:
        if sep in name:
            field, ticker = name.split(sep, 1)
            if field in fields:
                tickers.setdefault(ticker, None)
    structs = [
        F.struct(
            F.lit(t).alias("symbol"),
            *[F.col(f"`{f}{sep}{t}`").cast(PRICE_BARS[f].dataType).alias(f) for f in fields],
        )
        for t in tickers
    ]
    long = wide.select("interval", "bar_ts", F.explode(F.array(*structs)).alias("b"))
    present = F.lit(False)
    for f in fields:
        present = present | F.col(f"b.{f}").isNotNull()
    return long.where(present).select(
        F.col("b.symbol").alias("symbol"), "interval", "bar_ts", *[F.col(f"b.{f}").alias(f) for f in fields]
    )
