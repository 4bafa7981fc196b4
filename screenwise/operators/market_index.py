"""An equally weighted index of the companies that were listed at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise import config
from screenwise.functions.rounding import round_metric
from screenwise.functions.timecols import local_date, local_midnight
from screenwise.operators.indicators import indicator_series
from screenwise.sources.universe import provider_ticker


def _membership(days: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every trading day with the one before it and the latest listing snapshot before it.

    The windows see one row per trading day and snapshot date.
    """
    in_order = Window.orderBy("day", "snapshot_date")
    dates = snapshots.select(F.col("snapshot_date").alias("day"), "snapshot_date").distinct()
    # on a day of both, the trading day (a null) comes first and so doesn't see that day's snapshot
    both = days.withColumn("snapshot_date", F.lit(None).cast("date")).unionByName(dates)
    seen = F.last("snapshot_date", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    known = both.withColumn("seen", seen).where("snapshot_date IS NULL")
    return known.select("day", F.lag("day").over(Window.orderBy("day")).alias("before"), F.col("seen").alias("snapshot_date"))


def market_index(snapshots: DataFrame, clean_bars: DataFrame) -> DataFrame:
    """One row per trading day: members, their mean daily return as a ``level`` from 100 on, its NVI and health.

    A member is priced if it has positive, finite closes on the day and on the
    trading day before.
    """
    daily = clean_bars.where(F.col("interval") == config.DAILY).withColumn("day", local_date("bar_ts"))
    last = F.max_by(F.struct(F.col("adj_close").alias("close"), "volume"), "bar_ts").alias("last")
    prices = daily.groupBy(F.col("symbol").alias("ticker"), "day").agg(last).select("ticker", "day", "last.*")
    usable = prices.where((F.col("close") > 0) & (F.col("close") < float("inf")))
    listed = snapshots.select("snapshot_date", provider_ticker().alias("ticker")).where("ticker IS NOT NULL").distinct()
    days = _membership(daily.select("day").distinct(), snapshots)

    members = days.join(listed, "snapshot_date", "left").join(usable, ["ticker", "day"], "left")
    earlier = usable.select("ticker", F.col("day").alias("before"), F.col("close").alias("close_before"))
    priced = F.col("close").isNotNull() & F.col("close_before").isNotNull()
    index = members.join(earlier, ["ticker", "before"], "left").groupBy("day").agg(
        F.count("ticker").alias("members"),
        F.count_if(priced).alias("priced"),
        F.coalesce(F.sum(F.when(priced, F.col("volume"))), F.lit(0)).alias("volume"),
        F.coalesce(F.avg(F.col("close") / F.col("close_before") - 1), F.lit(0.0)).alias("earned"),
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per trading day
    level = index.withColumn("level", 100 * F.product(1 + F.col("earned")).over(so_far))
    series = level.select(
        F.lit("index").alias("ticker"), F.lit(config.DAILY).alias("timeframe"), local_midnight("day").alias("bar_ts"), F.col("level").alias("close"), "volume"
    )
    health = indicator_series(series).select(
        local_date("bar_ts").alias("day"), round_metric("nvi").alias("nvi"), round_metric("nvi_signal").alias("nvi_signal")
    )
    status = F.when(F.col("nvi") > F.col("nvi_signal"), "STABLE").otherwise("WEAK")
    return level.join(health, "day").select(
        F.col("day").alias("trade_date"), "members", "priced", "volume", "level", "nvi", "nvi_signal", status.alias("status")
    )
