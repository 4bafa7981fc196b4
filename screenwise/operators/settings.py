"""Signal records under other indicator settings, side by side.

The bars of a series are grouped once. All settings are computed from them in
one pass, and an average that several settings share is computed only once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise import config
from screenwise.functions.rounding import round_metric
from screenwise.operators import kernels
from screenwise.operators.indicators import SERIES_KEY, with_nvi
from screenwise.operators.screens import side_column
from screenwise.session import ship_package

VALUES = "price double, stoch_k double, macd_black double, macd_red double, nvi_black double, nvi_red double"


@dataclass(frozen=True)
class Setting:
    """Indicator lengths, and how averages begin: with a ``mean`` or at the ``first`` value."""

    name: str
    macd: tuple[int, int, int] = (config.MACD_FAST, config.MACD_SLOW, config.MACD_SIGNAL)
    stoch_rsi: tuple[int, int, int] = (config.STOCH_LENGTH, config.RSI_LONG, config.STOCH_K)
    nvi_signal: int = config.NVI_SIGNAL_LENGTH
    seed: str = "mean"


SETTINGS = (
    Setting("reference"),
    Setting("first_seed", seed="first"),
    Setting("short", macd=(8, 17, 9), stoch_rsi=(10, 10, 3), nvi_signal=100),
)


def average(values: np.ndarray, length: int, seed: str) -> np.ndarray:
    """EMA that begins with the mean of ``length`` values, or equals the first one and goes on from there."""
    if seed == "mean":
        return kernels.ema(values, length)
    present = values[~np.isnan(values)]
    return kernels.ema(values, length, start=present[0] if len(present) else np.nan)


def last_values(bars: pd.DataFrame, settings: Iterable[Setting]) -> pd.DataFrame:
    """The metrics of one series at its last bar, a row for each setting; daily and 15-minute series have their own."""
    bars = bars.sort_values("bar_ts", kind="stable")
    close, nvi = bars["close"].to_numpy(dtype=float), bars["nvi"].to_numpy(dtype=float)
    ticker, timeframe = bars[list(SERIES_KEY)].iloc[0]
    of_close = cache(lambda length, seed: average(close, length, seed))
    rsi = cache(lambda length: kernels.rsi(close, length))
    rows = []
    for each in settings:
        row = {"setting": each.name, "ticker": ticker, "timeframe": timeframe}
        if timeframe == config.DAILY:
            length, rsi_length, k = each.stoch_rsi
            row |= {"price": close[-1], "nvi_black": nvi[-1], "nvi_red": average(nvi, each.nvi_signal, each.seed)[-1]}
            row["stoch_k"] = kernels.stoch_rsi(rsi(rsi_length), length, k)[0][-1]
        else:
            fast, slow, signal = each.macd
            line = of_close(fast, each.seed) - of_close(slow, each.seed)
            row |= {"macd_black": line[-1], "macd_red": average(line, signal, each.seed)[-1]}
        rows.append(row)
    return pd.DataFrame(rows)


def compare_indicator_settings(series: DataFrame, settings: Iterable[Setting] = SETTINGS) -> DataFrame:
    """Per setting and ticker with both timeframes: the six stored metrics, rounded, and the screen side.

    ``series`` are usable series, as for the indicators.
    """
    ship_package(series.sparkSession)
    settings, names = tuple(settings), [part.split()[0] for part in VALUES.split(", ")]
    schema = f"setting string, ticker string, timeframe string, {VALUES}"
    base = with_nvi(series.select(*SERIES_KEY, "bar_ts", "close", "volume")).select(*SERIES_KEY, "bar_ts", "close", "nvi")
    last = base.groupBy(*SERIES_KEY).applyInPandas(lambda bars: last_values(bars, settings).reindex(columns=["setting", *SERIES_KEY, *names]), schema)
    rounded = last.select("setting", *SERIES_KEY, *[round_metric(name).alias(name) for name in names])
    both = rounded.groupBy("setting", "ticker").agg(*[F.max(name).alias(name) for name in names], F.count("*").alias("timeframes"))
    return both.where("timeframes = 2").drop("timeframes").withColumn("side", side_column())
