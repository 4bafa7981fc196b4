"""What became of past picks: their returns over the following trading days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise import config
from screenwise.functions.rounding import nan_to_null
from screenwise.functions.timecols import local_date
from screenwise.operators.screens import BUY, SELL, side_column

HORIZONS = (1, 5, 20)


def usable_closes(clean_bars: DataFrame) -> DataFrame:
    """``ticker``, ``day`` and its last adjusted ``close``, where that is positive and finite."""
    daily = clean_bars.where(F.col("interval") == config.DAILY)
    closes = daily.groupBy(F.col("symbol").alias("ticker"), local_date("bar_ts").alias("day")).agg(F.max_by("adj_close", "bar_ts").alias("close"))
    return closes.where((F.col("close") > 0) & (F.col("close") < float("inf")))


def screen_backtest(signals: DataFrame, clean_bars: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Every BUY and SELL row with its return after each number of trading days.

    A trading day is a date on which any ticker has a clean daily bar; ordering
    them takes a window over one row per date. A return is NULL while its day
    lies ahead, and where either close is missing, not positive or infinite.
    """
    closes = usable_closes(clean_bars)
    in_order = Window.orderBy("trade_date")
    days = clean_bars.where(F.col("interval") == config.DAILY).select(local_date("bar_ts").alias("trade_date")).distinct()
    ahead = [F.struct(F.lit(n).alias("n"), F.lead("trade_date", n).over(in_order).alias("day")) for n in (0, *horizons)]
    calendar = days.select("trade_date", F.array(*ahead).alias("ahead"))

    picks = signals.select("ticker", "trade_date", side_column().alias("side"), "stoch_k").where("side is not null")
    asked = picks.join(calendar, "trade_date", "left").select("ticker", "trade_date", "side", "stoch_k", F.inline_outer("ahead"))
    priced = asked.join(closes, ["ticker", "day"], "left").groupBy("ticker", "trade_date", "side", "stoch_k")
    after = lambda n: F.max(F.when(F.col("n") == n, F.col("close")))
    return priced.agg(*[(after(n) / after(0) - 1).alias(f"return_{n}") for n in horizons])


def backtest_summary(returns: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per side and horizon, the number of picks with a return and their mean return."""
    each = F.inline(F.array(*[F.struct(F.lit(n).alias("days"), F.col(f"return_{n}").alias("earned")) for n in horizons]))
    return returns.select("side", each).groupBy("side", "days").agg(
        F.count("earned").alias("picks"), F.avg("earned").alias("mean_return")
    )


def portfolio_backtest(signals: DataFrame, clean_bars: DataFrame, count: int = config.TOP_N) -> DataFrame:
    """Equity of holding the top BUY picks, the top SELL picks, or ALL tickers from each stored date to the next.

    Tickers are bought with equal weights; one without a usable close on both
    dates is left out of the mean. Every date has a row for each portfolio.
    """
    dates = signals.select("trade_date").distinct()
    in_order = Window.orderBy("trade_date")  # one row per date
    calendar = dates.withColumn("next_date", F.lead("trade_date").over(in_order))
    sided = signals.select("ticker", "trade_date", side_column().alias("side"), nan_to_null("stoch_k").alias("k"))
    first = F.when(F.col("side") == BUY, F.col("k")).otherwise(-F.col("k"))
    rank = F.row_number().over(Window.partitionBy("trade_date", "side").orderBy(first, "ticker"))
    picks = sided.where("side IS NOT NULL").withColumn("rank", rank).where(F.col("rank") <= count)
    chosen = picks.select("ticker", "trade_date", F.col("side").alias("portfolio")).unionAll(
        sided.select("ticker", "trade_date", F.lit("ALL"))
    )

    closes = usable_closes(clean_bars)
    bought = closes.select("ticker", F.col("day").alias("trade_date"), F.col("close").alias("bought"))
    sold = closes.select("ticker", F.col("day").alias("next_date"), F.col("close").alias("sold"))
    held = chosen.join(calendar.where("next_date IS NOT NULL"), "trade_date")
    held = held.join(bought, ["ticker", "trade_date"], "left").join(sold, ["ticker", "next_date"], "left").select(
        "ticker", F.col("next_date").alias("trade_date"), "portfolio", F.lit(True).alias("held"), (F.col("sold") / F.col("bought") - 1).alias("earned")
    )
    both = held.unionByName(chosen.withColumn("now", F.lit(True)), allowMissingColumns=True)
    each = both.groupBy("portfolio", "trade_date", "ticker").agg(*[F.max(name).alias(name) for name in ("held", "now", "earned")])
    periods = each.groupBy("portfolio", "trade_date").agg(
        F.count("now").alias("chosen"), F.count_if(F.col("now") & F.col("held").isNull()).alias("added"), F.avg("earned").alias("period_return")
    )
    grid = dates.withColumn("portfolio", F.explode(F.array(*map(F.lit, (BUY, SELL, "ALL")))))
    rows = grid.join(periods, ["portfolio", "trade_date"], "left").fillna(0, ["chosen", "added", "period_return"])
    so_far = Window.partitionBy("portfolio").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    curve = rows.withColumn("equity", 100 * F.product(1 + F.col("period_return")).over(so_far))
    return curve.select(
        "portfolio", "trade_date", "chosen", "added", "period_return", "equity", (F.col("equity") / F.max("equity").over(so_far) - 1).alias("drawdown")
    )
