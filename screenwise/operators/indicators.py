"""Technical indicators over usable series, for every bar.

Input is the long series layout ``(ticker, timeframe, bar_ts, close, volume)``.
The plan hash-partitions once by (ticker, timeframe); every later step keeps
that partitioning:

1. JVM windows: one-bar return, volume-fell flag and the Negative Volume Index
   as a running product.
2. One grouped ``applyInPandas`` for what Spark windows cannot express (EMA for
   MACD and the NVI signal, Wilder smoothing for RSI). The Stochastic RSI
   frames run in the same stage as vectorised NumPy over the RSI it just made,
   and snapshot queries keep only each series' last bar there: rows leaving
   the stage carry no partitioning, so any later window or aggregate by series
   would shuffle every bar again.

``with_stoch_rsi`` is the equivalent JVM-window form, for frames that already
hold ``rsi_14``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from screenwise import config
from screenwise.functions.rounding import nan_to_null, round_metric
from screenwise.functions.timecols import local_date
from screenwise.operators import kernels
from screenwise.operators.series import SERIES_KEY
from screenwise.session import ship_package

INDICATORS = ("macd", "macd_signal", "rsi_2", "rsi_14", "stoch_k", "stoch_d", "nvi", "nvi_signal")
SNAPSHOT_METRICS = ("price", *INDICATORS)


def _ordered() -> Window:
    return Window.partitionBy(*SERIES_KEY).orderBy("bar_ts")


def _running() -> Window:
    return _ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_bar_return(series: DataFrame) -> DataFrame:
    """Adds ``roc`` (one-bar fractional change of close) and ``volume_fell``; NULL on bar 1."""
    w = _ordered()
    prev_close = F.lag("close").over(w)
    prev_volume = F.lag("volume").over(w)
    return series.withColumns(
        {
            "roc": F.try_divide(F.col("close") - prev_close, prev_close),
            "volume_fell": F.col("volume") < prev_volume,
        }
    )


def with_nvi(series: DataFrame, base: float = config.NVI_BASE) -> DataFrame:
    """Adds ``nvi``: ``base`` times the running product of (1 + roc) on falling-volume bars."""
    stepped = with_bar_return(series)
    factor = F.when(F.col("volume_fell"), F.lit(1.0) + F.col("roc")).otherwise(F.lit(1.0))
    return stepped.withColumn("nvi", F.lit(base) * F.product(factor).over(_running()))


def _recurrence_stage(
    df: DataFrame,
    outputs: tuple[str, ...],
    ema_length: int | None = None,
    last_only: bool = False,
    ema_seed: str = "mean",
) -> DataFrame:
    """Grouped pandas stage adding the requested recurrence columns.

    Outputs may be ``ema`` (of close, length ``ema_length``), ``macd``,
    ``macd_signal``, ``rsi_2``, ``rsi_14``, ``stoch_k``, ``stoch_d`` and
    ``nvi_signal`` (needs ``nvi``). With ``last_only`` each series returns only
    its newest bar.
    """
    ship_package(df.sparkSession)
    schema = StructType(list(df.schema.fields) + [StructField(o, DoubleType(), True) for o in outputs])
    names = list(df.columns)

    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bar_ts", kind="stable").reset_index(drop=True)
        close = pdf["close"].to_numpy(dtype=float)
        if "macd" in outputs or "macd_signal" in outputs:
            line, sig = kernels.macd(close)
            pdf["macd"], pdf["macd_signal"] = line, sig
        if "rsi_2" in outputs:
            pdf["rsi_2"] = kernels.rsi(close, config.RSI_SHORT)
        if "rsi_14" in outputs or "stoch_k" in outputs or "stoch_d" in outputs:
            r14 = kernels.rsi(close, config.RSI_LONG)
            if "rsi_14" in outputs:
                pdf["rsi_14"] = r14
            if "stoch_k" in outputs or "stoch_d" in outputs:
                pdf["stoch_k"], pdf["stoch_d"] = kernels.stoch_rsi(r14)
        if "nvi_signal" in outputs:
            pdf["nvi_signal"] = kernels.ema(pdf["nvi"].to_numpy(dtype=float), config.NVI_SIGNAL_LENGTH)
        if "ema" in outputs:
            pdf["ema"] = kernels.ema(close, ema_length, seed=ema_seed)
        if last_only:
            pdf = pdf.iloc[-1:]
        return pdf[names + list(outputs)]

    out = df.groupBy(*SERIES_KEY).applyInPandas(compute, schema)
    return out.withColumns({o: nan_to_null(o) for o in outputs})


def with_stoch_rsi(df: DataFrame, length: int = config.STOCH_LENGTH) -> DataFrame:
    """Adds ``stoch_k`` and ``stoch_d`` from ``rsi_14`` with full-frame rules.

    A value is defined only when its whole frame is: 14 RSI values for the
    stochastic, then three values for each 3-bar mean.
    """
    w = _ordered()
    frame = w.rowsBetween(-(length - 1), 0)
    three = w.rowsBetween(-(config.STOCH_K - 1), 0)
    r = F.col("rsi_14")
    lo, hi = F.min(r).over(frame), F.max(r).over(frame)
    full = F.count(r).over(frame) == length
    stoch = F.when(full, F.when(hi == lo, F.lit(0.0)).otherwise(F.lit(100.0) * (r - lo) / (hi - lo)))

    def mean3(c: str) -> Column:
        return F.when(F.count(c).over(three) == 3, F.avg(c).over(three))

    return (
        df.withColumn("_stoch", stoch)
        .withColumn("stoch_k", mean3("_stoch"))
        .withColumn("stoch_d", mean3("stoch_k"))
        .drop("_stoch")
    )


_STAGE_OUTPUTS = ("macd", "macd_signal", "rsi_2", "rsi_14", "stoch_k", "stoch_d", "nvi_signal")


def indicator_series(series: DataFrame, last_only: bool = False) -> DataFrame:
    """Every bar of every usable series with all eight indicators, unrounded.

    With ``last_only`` only each series' newest bar is returned.
    """
    base = with_nvi(series.select(*SERIES_KEY, "bar_ts", "close", "volume"))
    base = base.select(*SERIES_KEY, "bar_ts", "close", "volume", "nvi")
    full = _recurrence_stage(base, _STAGE_OUTPUTS, last_only=last_only)
    return full.select(*SERIES_KEY, "bar_ts", "close", "volume", *INDICATORS)


def bar_return(series: DataFrame) -> DataFrame:
    """One-bar return and volume-fell flag on every bar (JVM windows only)."""
    return with_bar_return(series).select(*SERIES_KEY, "bar_ts", "roc", "volume_fell")


def nvi(series: DataFrame) -> DataFrame:
    """Negative Volume Index on every bar (JVM windows only)."""
    return with_nvi(series).select(*SERIES_KEY, "bar_ts", "nvi")


def nvi_signal(series: DataFrame) -> DataFrame:
    """255-bar EMA of the NVI on every bar."""
    base = with_nvi(series).select(*SERIES_KEY, "bar_ts", "close", "nvi")
    return _recurrence_stage(base, ("nvi_signal",)).select(*SERIES_KEY, "bar_ts", "nvi_signal")


def ema(series: DataFrame, length: int, seed: str = "mean") -> DataFrame:
    """EMA of close per bar; ``seed`` is "mean" (first n closes) or "first"."""
    base = series.select(*SERIES_KEY, "bar_ts", "close")
    out = _recurrence_stage(base, ("ema",), ema_length=length, ema_seed=seed)
    return out.select(*SERIES_KEY, "bar_ts", "ema")


def macd(series: DataFrame) -> DataFrame:
    """MACD line and signal (12, 26, 9) on every bar."""
    base = series.select(*SERIES_KEY, "bar_ts", "close")
    return _recurrence_stage(base, ("macd", "macd_signal")).select(*SERIES_KEY, "bar_ts", "macd", "macd_signal")


def rsi(series: DataFrame) -> DataFrame:
    """RSI(2) and RSI(14) on every bar."""
    base = series.select(*SERIES_KEY, "bar_ts", "close")
    return _recurrence_stage(base, ("rsi_2", "rsi_14")).select(*SERIES_KEY, "bar_ts", "rsi_2", "rsi_14")


def stoch_rsi(series: DataFrame) -> DataFrame:
    """Stochastic RSI %K and %D on every bar."""
    base = series.select(*SERIES_KEY, "bar_ts", "close")
    rec = _recurrence_stage(base, ("stoch_k", "stoch_d"))
    return rec.select(*SERIES_KEY, "bar_ts", "stoch_k", "stoch_d")


def last_bar(indicators: DataFrame, keys=SERIES_KEY) -> DataFrame:
    """Values on the newest bar of each series, exactly as on that bar (NULLs kept)."""
    value_cols = [c for c in indicators.columns if c not in keys and c != "bar_ts"]
    last = F.max_by(F.struct("bar_ts", *value_cols), F.col("bar_ts")).alias("l")
    return indicators.groupBy(*keys).agg(last).select(
        *keys, "l.bar_ts", *[F.col(f"l.{c}").alias(c) for c in value_cols]
    )


def round_snapshot(last: DataFrame, keys=SERIES_KEY) -> DataFrame:
    """Last-bar rows to the nine rounded metrics (close becomes ``price``)."""
    return last.select(
        *keys,
        round_metric("close").alias("price"),
        *[round_metric(m).alias(m) for m in INDICATORS],
    )


def indicator_snapshot(indicators: DataFrame, keys=SERIES_KEY) -> DataFrame:
    """The nine metrics at the last bar of each series, rounded to two decimals."""
    return round_snapshot(last_bar(indicators, keys), keys)


def series_snapshot(series: DataFrame) -> DataFrame:
    """Rounded last-bar metrics straight from usable series (one shuffle in all)."""
    return round_snapshot(indicator_series(series, last_only=True).drop("bar_ts"))


def series_last_bar(series: DataFrame) -> DataFrame:
    """Unrounded values on each series' newest bar straight from usable series."""
    return indicator_series(series, last_only=True)


def prefix_metrics(snapshot: DataFrame, timeframe: str = config.DAILY) -> DataFrame:
    """One timeframe's snapshot per ticker, metrics named ``d1_*`` or ``m15_*``."""
    prefix = {config.DAILY: "d1_", config.INTRADAY: "m15_"}[timeframe]
    return snapshot.where(F.col("timeframe") == timeframe).select(
        "ticker", *[F.col(m).alias(prefix + m) for m in SNAPSHOT_METRICS]
    )


def combine_timeframes(snapshot: DataFrame) -> DataFrame:
    """One row per ticker with both timeframes' metrics; a ticker lacking one is dropped.

    A single conditional aggregation by ticker instead of a self-join, so the
    snapshot plan (and its pandas stage) runs once.
    """
    tf = F.col("timeframe")
    cols = []
    for timeframe, prefix in ((config.DAILY, "d1_"), (config.INTRADAY, "m15_")):
        cols += [F.max(F.when(tf == timeframe, F.col(m))).alias(prefix + m) for m in SNAPSHOT_METRICS]
    has_both = (F.count_if(tf == config.DAILY) > 0) & (F.count_if(tf == config.INTRADAY) > 0)
    return (
        snapshot.groupBy("ticker")
        .agg(*cols, has_both.alias("_both"))
        .where(F.col("_both"))
        .drop("_both")
    )


def macd_crossovers(series: DataFrame) -> DataFrame:
    """Bars on which a series' rounded MACD line changes sides with its signal line.

    On a bar where both are equal the line keeps its side. ``direction`` is UP
    if the line comes to lie above the signal line, else DOWN.
    """
    lines = macd(series).select(
        *SERIES_KEY, "bar_ts", round_metric("macd").alias("macd"), round_metric("macd_signal").alias("macd_signal")
    )
    side = F.when(F.col("macd") > F.col("macd_signal"), "UP").when(F.col("macd") < F.col("macd_signal"), "DOWN")
    earlier = Window.partitionBy(*SERIES_KEY).orderBy("bar_ts").rowsBetween(Window.unboundedPreceding, -1)
    sided = lines.withColumn("direction", side)
    sided = sided.withColumn("before", F.last("direction", ignorenulls=True).over(earlier))
    return sided.where("direction <> before").select(
        "ticker", "bar_ts", local_date("bar_ts").alias("trade_date"), "direction", "macd", "macd_signal"
    )
