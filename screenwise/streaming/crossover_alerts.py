"""Live alerts when a ticker's 15-minute MACD line crosses its signal line.

Alerts follow the bars that the trade stream puts out. The averages behind the
MACD go on from where they stood: the state table keeps every ticker's averages
at the end of each date. A micro-batch takes those of the date before its
earliest bar, and recomputes only the tickers and dates from there on. So a bar
that is corrected days later corrects or withdraws the alerts that it changes,
and no micro-batch reads the history before it.

Beside the tables of the trade stream, the location holds ``lines`` (crossings and
ends of dates that each micro-batch computed), ``averages`` by date, and ``alerts``, a log in which each
alert, correction and withdrawal stands once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from screenwise import config
from screenwise.functions.rounding import round_metric
from screenwise.functions.timecols import local_date
from screenwise.operators import kernels
from screenwise.session import ship_package
from screenwise.sources.partitioned import partition_values, read_or_empty, read_partitions, rewrite_partitions
from screenwise.streaming import trade_bars
from screenwise.streaming.change_log import changes, standing, write_epoch

#: ``warm`` holds the closes so far until all averages have begun; ``side`` is 1 while the MACD line lies above.
AVERAGES = "warm array<double>, fast double, slow double, signal double, side double"
STORED_AVERAGES = f"ticker string, {AVERAGES}, bucket_date date"
LINES = f"ticker string, bar_ts timestamp, bucket_date date, macd double, macd_signal double, direction string, {AVERAGES}"
ALERTS = "ticker string, bar_ts timestamp, trade_date date, direction string, macd double, macd_signal double, bucket_date date, epoch long"
KEY = ["ticker", "bar_ts", "bucket_date"]


def trace_crossings(bars: pd.DataFrame) -> pd.DataFrame:
    """The lines and averages of one ticker at its crossings and after the last bar of each date.

    Every row of ``bars`` also has the averages before the first, null for a new ticker.
    """
    bars = bars.sort_values("bar_ts", kind="stable").reset_index(drop=True)
    before = bars.iloc[0]
    warm = [] if before["warm"] is None else list(before["warm"])
    closes = np.concatenate([warm, bars["close"].to_numpy(dtype=float)])
    start = dict.fromkeys(("fast", "slow", "signal")) if np.isnan(before["signal"]) else before
    fast = kernels.ema(closes, config.MACD_FAST, start=start["fast"])
    slow = kernels.ema(closes, config.MACD_SLOW, start=start["slow"])
    signal = kernels.ema(fast - slow, config.MACD_SIGNAL, start=start["signal"])
    new = slice(len(warm), None)
    line, signal_line = (fast - slow)[new], signal[new]
    above = pd.Series(np.sign(np.rint(line * 100) / 100 - np.rint(signal_line * 100) / 100)).replace(0, np.nan)
    side = pd.concat([pd.Series([before["side"]], dtype=float), above], ignore_index=True).ffill()
    earlier, side = side[:-1].to_numpy(), side[1:].to_numpy()
    crossed = ~np.isnan(earlier) & (side != earlier)
    out = bars[KEY].assign(macd=line, macd_signal=signal_line, fast=fast[new], slow=slow[new], signal=signal_line, side=side)
    out["direction"] = np.where(crossed, np.where(side > 0, "UP", "DOWN"), None)
    day = bars["bucket_date"]
    out = out[crossed | (day != day.shift(-1)).to_numpy()]
    return out.assign(warm=[closes[: len(warm) + k + 1] if np.isnan(x) else [] for k, x in out["signal"].items()])


def update_alerts(spark: SparkSession, universe: DataFrame, epoch: int, location: str) -> None:
    """Bring averages and alerts up to date with the bars that this micro-batch put out or corrected."""
    schema = lambda ddl: StructType.fromDDL(ddl)
    path = lambda name: f"{location.rstrip('/')}/{name}"
    log = trade_bars.emitted_log(spark, location).withColumnRenamed("symbol", "ticker")
    changed = log.where(F.col("epoch") == epoch).join(universe, "ticker", "left_semi")
    first = changed.agg(F.min("bucket_date")).first()[0]
    if first is None:
        return
    touched = changed.select("ticker").distinct()
    stored = [day for day in partition_values(spark, path("averages")) if day < str(first)]
    averages = read_partitions(spark, path("averages"), schema(STORED_AVERAGES)).where(
        F.col("bucket_date") >= (max(stored) if stored else str(first))
    )
    before = averages.where(F.col("bucket_date") < first)
    bars = standing(log.where((F.col("bucket_date") >= first) & (F.col("epoch") <= epoch)), KEY, "trade_count")
    bars = bars.join(touched, "ticker", "left_semi").select(*KEY, "close").join(before.drop("bucket_date"), "ticker", "left")
    lines = bars.groupBy("ticker").applyInPandas(trace_crossings, LINES)
    lines.write.mode("overwrite").parquet(f"{path('lines')}/epoch={epoch}")
    lines = spark.read.schema(schema(LINES)).parquet(f"{path('lines')}/epoch={epoch}")

    crossings = lines.where("direction IS NOT NULL").select(
        *KEY, local_date("bar_ts").alias("trade_date"), "direction", round_metric("macd").alias("macd"), round_metric("macd_signal").alias("macd_signal")
    )
    alerts = read_or_empty(spark, path("alerts"), schema(ALERTS)).where((F.col("bucket_date") >= first) & (F.col("epoch") < epoch))
    put_out = standing(alerts.join(touched, "ticker", "left_semi"), KEY, "direction")
    write_epoch(changes(crossings, put_out, KEY), path("alerts"), "bucket_date", epoch)
    _store_averages(spark, averages, touched, lines, first, path("averages"))


def _store_averages(spark: SparkSession, averages: DataFrame, touched: DataFrame, lines: DataFrame, first, path: str) -> None:
    """Every ticker's averages at the end of each date from ``first`` on; without a bar on a date they stay."""
    names = [name for name in averages.columns if name not in ("ticker", "bucket_date")]
    last = lines.groupBy("ticker", "bucket_date").agg(F.max_by(F.struct(*names), "bar_ts").alias("last"))
    rest = averages.where(F.col("bucket_date") >= first).join(touched, "ticker", "left_anti")
    known = averages.where(F.col("bucket_date") < first).unionByName(rest).unionByName(last.select("ticker", "bucket_date", "last.*"))
    days = {str(row[0]) for row in lines.select("bucket_date").distinct().collect()}  # bounded by the calendar
    days = sorted(days.union(day for day in partition_values(spark, path) if day >= str(first)))
    until = F.lead("bucket_date").over(Window.partitionBy("ticker").orderBy("bucket_date"))
    valid = F.filter(F.array(*map(F.lit, days)).cast("array<date>"), lambda day: (day >= F.col("bucket_date")) & (day < F.coalesce("until", day + 1)))
    kept = known.withColumn("until", until).withColumn("day", F.explode(valid))
    rewrite_partitions(spark, kept.select("ticker", *names, F.col("day").alias("bucket_date")), path, "bucket_date", replaced=days)


def read_alerts(spark: SparkSession, location: str) -> DataFrame:
    """The alerts that stand: one row per ticker and bar on which its lines crossed."""
    log = read_or_empty(spark, f"{location.rstrip('/')}/alerts", StructType.fromDDL(ALERTS))
    return standing(log, KEY, "direction").select("ticker", "bar_ts", "trade_date", "direction", "macd", "macd_signal")


def start_crossover_alerts(
    spark: SparkSession, trades_source: str, universe: DataFrame, location: str, checkpoint: str, **options
) -> StreamingQuery:
    """Start the alerts from ``trades_source`` for the tickers of ``universe``; ``options`` are those of the trade stream."""
    ship_package(spark)
    then = lambda session, epoch: update_alerts(session, universe, epoch, location)
    return trade_bars.start_trade_bars(spark, trades_source, location, checkpoint, then=then, **options)
