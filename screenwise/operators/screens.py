"""Screens over the signal table: snapshot, BUY/SELL picks, health and search.

Screens compare the stored two-decimal values with strict inequalities; a NULL
(or NaN, read as NULL) in any compared value fails the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise import config
from screenwise.functions import text
from screenwise.functions.rounding import nan_to_null
from screenwise.sources.universe import provider_ticker

BUY, SELL = "BUY", "SELL"
VERDICT = {BUY: "REBOUND", SELL: "COLLAPSE"}

DISPLAY_NAMES = {
    "ticker": "Ticker",
    "price": "1D_Price",
    "stoch_k": "1D_Stoch_K_Black",
    "macd_black": "15m_MACD_Black",
    "macd_red": "15m_MACD_Red",
    "nvi_black": "1D_NVI_Black",
    "nvi_red": "1D_NVI_Red",
    "trade_date": "Date",
}


def latest_trade_date(signals: DataFrame) -> DataFrame:
    """One row: the newest trade_date (NULL for an empty table)."""
    return signals.agg(F.max("trade_date").alias("latest"))


def latest_snapshot(signals: DataFrame) -> DataFrame:
    """Rows of the table-wide newest trade_date.

    The newest date is an uncorrelated scalar subquery, which becomes a
    partition filter on a table partitioned by trade_date.
    """
    newest = signals.select(F.max("trade_date")).scalar()
    return signals.where(F.col("trade_date") == newest)


def alias_snapshot(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows under the dashboard's display column names."""
    return snapshot.select(*[F.col(c).alias(a) for c, a in DISPLAY_NAMES.items()])


def _v(name: str) -> Column:
    # Spark orders NaN above every number; a NaN must fail every comparison.
    return nan_to_null(name)


def bullish(k_max: float = config.BUY_K_MAX) -> Column:
    """BUY condition: low daily %K, 15-minute MACD above signal, daily NVI above signal; NULL or NaN fails."""
    cond = (_v("stoch_k") < k_max) & (_v("macd_black") > _v("macd_red")) & (_v("nvi_black") > _v("nvi_red"))
    return F.coalesce(cond, F.lit(False))


def bearish(k_min: float = config.SELL_K_MIN) -> Column:
    """SELL condition: high daily %K, 15-minute MACD below signal, daily NVI below signal; NULL or NaN fails."""
    cond = (_v("stoch_k") > k_min) & (_v("macd_black") < _v("macd_red")) & (_v("nvi_black") < _v("nvi_red"))
    return F.coalesce(cond, F.lit(False))


def bullish_filter(snapshot: DataFrame, k_max: float = config.BUY_K_MAX) -> DataFrame:
    """Rows meeting every BUY condition."""
    return snapshot.where(bullish(k_max))


def bearish_filter(snapshot: DataFrame, k_min: float = config.SELL_K_MIN) -> DataFrame:
    """Rows meeting every SELL condition."""
    return snapshot.where(bearish(k_min))


def side_column(k_max: float = config.BUY_K_MAX, k_min: float = config.SELL_K_MIN) -> Column:
    """'BUY', 'SELL' or NULL for each row."""
    return F.when(bullish(k_max), F.lit(BUY)).when(bearish(k_min), F.lit(SELL))


def verdict_column(side: Column) -> Column:
    """'REBOUND' for BUY, 'COLLAPSE' for SELL, else NULL."""
    return F.when(side == BUY, F.lit(VERDICT[BUY])).when(side == SELL, F.lit(VERDICT[SELL]))


def label_signals(rows: DataFrame) -> DataFrame:
    """Every row with ``side`` (BUY, SELL or NULL) and ``verdict``."""
    side = side_column()
    return rows.withColumn("side", side).withColumn("verdict", verdict_column(F.col("side")))


def _top(rows: DataFrame, n: int, descending: bool) -> DataFrame:
    """First ``n`` rows by %K (ties by ticker) with a 1-based rank.

    ``limit`` after ``orderBy`` plans as a top-k (TakeOrderedAndProject), so
    only n rows per partition travel; the rank window then runs over at most n
    rows in one task.
    """
    k = F.col("stoch_k").desc() if descending else F.col("stoch_k").asc()
    top = rows.orderBy(k, F.col("ticker").asc()).limit(n)
    w = Window.orderBy(k, F.col("ticker").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_buy(snapshot: DataFrame, n: int = config.TOP_N, k_max: float = config.BUY_K_MAX) -> DataFrame:
    """The ``n`` BUY rows with the lowest %K (ties by ticker), ranked."""
    return _top(bullish_filter(snapshot, k_max), n, descending=False)


def top_sell(snapshot: DataFrame, n: int = config.TOP_N, k_min: float = config.SELL_K_MIN) -> DataFrame:
    """The ``n`` SELL rows with the highest %K (ties by ticker), ranked."""
    return _top(bearish_filter(snapshot, k_min), n, descending=True)


def rank_screen(snapshot: DataFrame, n: int = config.TOP_N) -> DataFrame:
    """Side, rank and ticker of every pick on both sides."""
    buys = top_buy(snapshot, n).select(F.lit(BUY).alias("side"), "rank", "ticker")
    sells = top_sell(snapshot, n).select(F.lit(SELL).alias("side"), "rank", "ticker")
    return buys.unionByName(sells)


def project_screen(snapshot: DataFrame, side: str = BUY, n: int = config.TOP_N) -> DataFrame:
    """The five-column pick table of one side, with rank."""
    top = top_buy(snapshot, n) if side == BUY else top_sell(snapshot, n)
    return top.select(
        F.col("ticker").alias("Ticker"),
        F.col("price").alias("1D_Price"),
        F.col("stoch_k").alias("1D_Stoch_K_Black"),
        F.col("nvi_black").alias("1D_NVI_Black"),
        F.col("macd_black").alias("15m_MACD_Black"),
        "rank",
    )


def screen_picks(snapshot: DataFrame, n: int = config.TOP_N) -> DataFrame:
    """Both sides' top picks with side, rank, verdict and the snapshot date."""
    cols = ["ticker", "price", "stoch_k", "nvi_black", "macd_black"]
    out = None
    for side, top in ((BUY, top_buy(snapshot, n)), (SELL, top_sell(snapshot, n))):
        part = top.select(
            F.lit(side).alias("side"),
            "rank",
            F.lit(VERDICT[side]).alias("verdict"),
            *cols,
            F.col("trade_date").alias("snapshot_date"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def lookup_ticker(snapshot: DataFrame, ticker: str) -> DataFrame:
    """The row of one ticker, matched exactly."""
    return snapshot.where(F.col("ticker") == F.lit(ticker))


def _health(nvi_black: Column, nvi_red: Column, present: Column) -> tuple[Column, Column]:
    above = F.coalesce(nan_to_null(nvi_black) > nan_to_null(nvi_red), F.lit(False))
    is_bullish = F.when(present, above).otherwise(F.lit(True))
    status = F.when(present, F.when(above, F.lit("STABLE")).otherwise(F.lit("WEAK")))
    return is_bullish, status


def market_health(snapshot: DataFrame, proxy: str = config.HEALTH_PROXY) -> DataFrame:
    """Exactly one row: proxy, is_bullish, status (NULL status without a proxy row)."""
    row = lookup_ticker(snapshot, proxy)
    agg = row.agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("nvi_black").alias("_b"),
        F.first("nvi_red").alias("_r"),
    )
    is_bullish, status = _health(F.col("_b"), F.col("_r"), F.col("_n") > 0)
    return agg.select(F.lit(proxy).alias("proxy"), is_bullish.alias("is_bullish"), status.alias("status"))


def health_history(signals: DataFrame, proxy: str = config.HEALTH_PROXY) -> DataFrame:
    """The health rule applied to every stored trade date."""
    is_proxy = F.col("ticker") == F.lit(proxy)
    per_date = signals.groupBy("trade_date").agg(
        F.count_if(is_proxy).alias("_n"),
        F.max(F.when(is_proxy, F.col("nvi_black"))).alias("_b"),
        F.max(F.when(is_proxy, F.col("nvi_red"))).alias("_r"),
    )
    is_bullish, status = _health(F.col("_b"), F.col("_r"), F.col("_n") > 0)
    return per_date.select("trade_date", is_bullish.alias("is_bullish"), status.alias("status"))


def search_tickers(snapshot: DataFrame, query: str = "") -> DataFrame:
    """Tickers containing a match of the upper-cased query as an unanchored regex."""
    if not query:
        return snapshot
    return snapshot.where(F.col("ticker").rlike(query.upper()))


def search_tickers_literal(snapshot: DataFrame, query: str = "") -> DataFrame:
    """Tickers containing the upper-cased query as a plain substring."""
    if not query:
        return snapshot
    return snapshot.where(F.col("ticker").contains(F.lit(query.upper())))


def screen_history(signals: DataFrame) -> DataFrame:
    """BUY/SELL label of every stored row on every date."""
    side = side_column()
    return signals.select("ticker", "trade_date", side.alias("side")).withColumn(
        "verdict", verdict_column(F.col("side"))
    )


def signal_transitions(signals: DataFrame) -> DataFrame:
    """Stored dates on which a ticker's side differs from its previous stored date."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    hist = screen_history(signals)
    withprev = hist.select(
        "ticker",
        "trade_date",
        F.lag("trade_date").over(w).alias("prev_trade_date"),
        F.lag("side").over(w).alias("prev_side"),
        "side",
    )
    return withprev.where(~F.col("side").eqNullSafe(F.col("prev_side")))


def pick_streaks(signals: DataFrame) -> DataFrame:
    """Consecutive stored dates each current pick has held its side.

    Dates are ranked globally with a dense rank computed from the distinct
    dates (a small, date-bounded table), so a missing row breaks a streak.
    Gaps-and-islands: within a ticker and side, consecutive dates share
    ``date_rank - row_number``.
    """
    dates = signals.select("trade_date").distinct()
    ranked_dates = dates.withColumn("date_rank", F.row_number().over(Window.orderBy("trade_date")))
    newest = signals.select(F.max("trade_date")).scalar()
    hist = screen_history(signals).join(ranked_dates, "trade_date")
    w = Window.partitionBy("ticker", "side").orderBy("date_rank")
    islands = hist.where(F.col("side").isNotNull()).withColumn(
        "island", F.col("date_rank") - F.row_number().over(w)
    )
    runs = islands.groupBy("ticker", "side", "island").agg(
        F.count(F.lit(1)).alias("streak_days"),
        F.min("trade_date").alias("streak_start"),
        F.max("trade_date").alias("streak_end"),
    )
    return runs.where(F.col("streak_end") == newest).select("ticker", "side", "streak_days", "streak_start")


def snapshot_label(signals: DataFrame, prefix: str = config.SNAPSHOT_PREFIX) -> DataFrame:
    """One row: prefix + newest trade_date as yyyy-MM-dd; no row for an empty table."""
    latest = latest_trade_date(signals).where(F.col("latest").isNotNull())
    return latest.select(text.snapshot_label("latest", prefix).alias("label"))


def format_quote(snapshot: DataFrame, currency: str = config.CURRENCY_SIGN) -> DataFrame:
    """Card price text (currency sign and shortest decimal) per row."""
    return snapshot.select("ticker", text.price_card_text("price", currency).alias("price_text"))


def industry_breadth(signals: DataFrame, instruments: DataFrame) -> DataFrame:
    """How many tickers of each industry are BUY, SELL or healthy on every stored date.

    A ticker is healthy if its daily NVI lies above its signal line. It counts
    in every industry that the listing gives it, or under NULL without any.
    """
    listed = instruments.select(provider_ticker().alias("ticker"), "industry")
    industries = listed.where("ticker is not null and industry is not null").distinct()
    healthy = F.coalesce(_v("nvi_black") > _v("nvi_red"), F.lit(False))
    rows = signals.select("ticker", "trade_date", side_column().alias("side"), healthy.alias("is_healthy"))
    counted = rows.join(industries, "ticker", "left").groupBy("trade_date", "industry").agg(
        F.count("*").alias("tickers"),
        F.count_if(F.col("side") == BUY).alias("buys"),
        F.count_if(F.col("side") == SELL).alias("sells"),
        F.count_if("is_healthy").alias("healthy"),
    )
    return counted.withColumn("healthy_share", F.col("healthy") / F.col("tickers"))
