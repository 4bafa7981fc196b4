"""Backfill: the signal record of every trading date, as that date's run made it.

For each local date D carrying a daily bar, the daily cut is bars with local
date in (D - 3 years, D] and the 15-minute cut is bars in (E - 1 month, E],
where E is the newest 15-minute bar at or before the end of day D. Each cut is
cleaned, gated and computed on its own, so NVI restarts at 100 in every cut.

Execution: one grouped pandas stage per (ticker, block of consecutive trading
dates), each group holding only the bars its cuts can reach. Inside a group,
cuts that start on the same bar share one pass of the recurrences, and each
cut reads its values at its own last bar; work is O(distinct window starts x
window) per group instead of one full recomputation per date. The date calendar (one row per trading day, bounded by
the calendar, not by data volume) is computed in Spark and shipped to the tasks
with the function.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from screenwise import config
from screenwise.functions.rounding import nan_to_null, round_metric
from screenwise.functions.timecols import local_date, local_day_end, minus_months_utc
from screenwise.operators import kernels
from screenwise.sources import bars as src_bars
from screenwise.sources.schemas import METRIC_COLUMNS
from screenwise.session import ship_package

_OUT = StructType(
    [StructField("ticker", StringType())]
    + [StructField(m, DoubleType()) for m in METRIC_COLUMNS]
    + [StructField("trade_date", DateType())]
)


def cut_calendar(raw_bars: DataFrame) -> DataFrame:
    """One row per trading date D with its cut bounds, as epoch days and micros.

    Columns: d (local date), d_day, lo_day (D - 36 months), e_us (newest
    15-minute bar at or before the end of D) and lo_us (E - 1 month, UTC).
    Dates without any earlier 15-minute bar are dropped. The as-of lookup is a
    running ``last`` over the merged, time-ordered calendar of day ends and bar
    stamps; both are bounded by the number of trading days.
    """
    days = (
        raw_bars.where(F.col("interval") == config.DAILY)
        .select(local_date("bar_ts").alias("d"))
        .distinct()
        .select("d", F.unix_micros(local_day_end("d")).alias("t"), F.lit(None).cast("long").alias("stamp"))
    )
    stamps = (
        raw_bars.where(F.col("interval") == config.INTRADAY)
        .select(F.unix_micros("bar_ts").alias("t"))
        .distinct()
        .select(F.lit(None).cast("date").alias("d"), "t", F.col("t").alias("stamp"))
    )
    w = Window.orderBy("t", F.col("d").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    merged = days.unionByName(stamps).withColumn("e_us", F.last("stamp", ignorenulls=True).over(w))
    cuts = merged.where(F.col("d").isNotNull() & F.col("e_us").isNotNull())
    return cuts.select(
        "d",
        F.unix_date("d").alias("d_day"),
        F.unix_date(F.add_months("d", -config.DAILY_LOOKBACK_MONTHS)).alias("lo_day"),
        "e_us",
        F.unix_micros(minus_months_utc(F.timestamp_micros("e_us"), config.INTRADAY_LOOKBACK_MONTHS)).alias("lo_us"),
    )


def _daily_values(close: np.ndarray, volume: np.ndarray) -> dict[str, np.ndarray]:
    r14 = kernels.rsi(close, config.RSI_LONG)
    k, _ = kernels.stoch_rsi(r14)
    index = kernels.nvi(close, volume)
    return {"price": close, "stoch_k": k, "nvi_black": index, "nvi_red": kernels.ema(index, config.NVI_SIGNAL_LENGTH)}


def _intraday_values(close: np.ndarray, volume: np.ndarray) -> dict[str, np.ndarray]:
    line, sig = kernels.macd(close)
    return {"macd_black": line, "macd_red": sig}


def _values_at_cuts(keys: np.ndarray, close: np.ndarray, volume: np.ndarray, lo: np.ndarray, hi: np.ndarray,
                    fn, min_bars: int) -> list[dict[str, float] | None]:
    """Metric values at the last bar of each cut (keys in (lo, hi]); None if unusable.

    ``keys`` are sorted. Cuts sharing a start index share one pass of ``fn``.
    """
    start = np.searchsorted(keys, lo, side="right")
    end = np.searchsorted(keys, hi, side="right")
    bad_prefix = np.concatenate([[0], np.cumsum(close <= 0)])
    result: list[dict[str, float] | None] = [None] * len(lo)
    usable = (end - start >= min_bars) & (bad_prefix[end] - bad_prefix[start] == 0)
    by_start: dict[int, list[int]] = {}
    for i in np.flatnonzero(usable):
        by_start.setdefault(int(start[i]), []).append(i)
    for s, cuts in by_start.items():
        stop = int(max(end[i] for i in cuts))
        values = fn(close[s:stop], volume[s:stop])
        for i in cuts:
            at = int(end[i]) - 1 - s
            result[i] = {name: float(arr[at]) for name, arr in values.items()}
    return result


def _block_bounds(lo: np.ndarray, hi: np.ndarray, block: int) -> tuple[list[int], list[int]]:
    """Per block of consecutive dates: the key range its cuts can reach.

    Both bounds grow with the date, and neighbouring cuts overlap, so the
    union of a block's cuts lies within (first cut's lower bound, last cut's
    upper bound]. A superset is harmless: each cut is re-selected exactly.
    """
    n = len(lo)
    starts = range(0, n, block)
    return [int(lo[i]) for i in starts], [int(hi[min(n, i + block) - 1]) for i in starts]


def signal_backfill(
    raw_bars: DataFrame,
    universe: DataFrame,
    min_bars: int = config.MIN_BARS,
    block_days: int = 63,
) -> DataFrame:
    """Rounded signal records for every (ticker, trading date) whose cuts are usable.

    Work is grouped by (ticker, block of ``block_days`` consecutive trading
    dates). Each bar is sent to every block whose cuts can include it, so a
    group holds at most the lookback plus one block of bars, however long a
    ticker's history and however large its share of the data. Daily bars are
    copied to about (36 months / block) blocks; 15-minute bars to one or two.
    """
    spark: SparkSession = raw_bars.sparkSession
    ship_package(spark)
    calendar = cut_calendar(raw_bars).orderBy("d_day")
    cal = calendar.toPandas()
    if cal.empty:
        return spark.createDataFrame([], _OUT)
    d_day = cal["d_day"].to_numpy(dtype=np.int64)
    lo_day = cal["lo_day"].to_numpy(dtype=np.int64)
    e_us = cal["e_us"].to_numpy(dtype=np.int64)
    lo_us = cal["lo_us"].to_numpy(dtype=np.int64)
    daily_lo, daily_hi = _block_bounds(lo_day, d_day, block_days)
    intra_lo, intra_hi = _block_bounds(lo_us, e_us, block_days)
    n_blocks = len(daily_lo)

    bars = src_bars.restrict_to_universe(src_bars.dedupe_bars(raw_bars), universe).where(src_bars.is_complete())
    is_daily = F.col("interval") == config.DAILY
    series = bars.select(
        F.col("symbol").alias("ticker"),
        F.col("interval").alias("timeframe"),
        F.when(is_daily, F.unix_date(local_date("bar_ts")).cast("long"))
        .otherwise(F.unix_micros("bar_ts"))
        .alias("key"),
        F.col("adj_close").alias("close"),
        F.col("volume").cast("double").alias("volume"),
    )

    def literal_array(values: list[int]):
        return F.array(*[F.lit(v).cast("long") for v in values])

    lo_arr = F.when(F.col("timeframe") == config.DAILY, literal_array(daily_lo)).otherwise(literal_array(intra_lo))
    hi_arr = F.when(F.col("timeframe") == config.DAILY, literal_array(daily_hi)).otherwise(literal_array(intra_hi))
    blocks = F.filter(
        F.sequence(F.lit(0), F.lit(n_blocks - 1)),
        lambda k: (F.element_at(lo_arr, k + 1) < F.col("key")) & (F.col("key") <= F.element_at(hi_arr, k + 1)),
    )
    routed = series.withColumn("block", F.explode(blocks))

    def per_block(pdf: pd.DataFrame) -> pd.DataFrame:
        ticker = pdf["ticker"].iloc[0]
        first = int(pdf["block"].iloc[0]) * block_days
        last = min(len(d_day), first + block_days)
        parts = {}
        for tf in config.TIMEFRAMES:
            part = pdf[pdf["timeframe"] == tf].sort_values("key")
            parts[tf] = (
                part["key"].to_numpy(dtype=np.int64),
                part["close"].to_numpy(dtype=float),
                part["volume"].to_numpy(dtype=float),
            )
        days = d_day[first:last]
        daily = _values_at_cuts(*parts[config.DAILY], lo_day[first:last], days, _daily_values, min_bars)
        intra = _values_at_cuts(
            *parts[config.INTRADAY], lo_us[first:last], e_us[first:last], _intraday_values, min_bars
        )
        rows = []
        for i in range(len(days)):
            if daily[i] is None or intra[i] is None:
                continue
            rec = {**daily[i], **intra[i]}
            rows.append([ticker, *[rec[m] for m in METRIC_COLUMNS], int(days[i])])
        out = pd.DataFrame(rows, columns=["ticker", *METRIC_COLUMNS, "d_day"])
        out["trade_date"] = pd.to_datetime(out["d_day"].astype("int64"), unit="D").dt.date
        return out.drop(columns=["d_day"])

    records = routed.groupBy("ticker", "block").applyInPandas(per_block, _OUT)
    return records.select(
        "ticker", *[round_metric(nan_to_null(m)).alias(m) for m in METRIC_COLUMNS], "trade_date"
    )


def write_backfill(records: DataFrame, location: str) -> None:
    """Write backfilled records to a new table partitioned by trade_date."""
    records.repartition("trade_date").write.mode("errorifexists").partitionBy("trade_date").parquet(location)
