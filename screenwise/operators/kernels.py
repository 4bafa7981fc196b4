"""Per-series recurrences on NumPy arrays.

A Spark window cannot read its own previous output, so exponential and Wilder
smoothing run here, one series per call inside a grouped ``applyInPandas``.
Each call sees one (ticker, timeframe) series, whose length is bounded by the
lookback window, so memory per task does not grow with the dataset. Missing
values are NaN.
"""

from __future__ import annotations

import math

import numpy as np

from screenwise import config


def ema(x: np.ndarray, n: int, seed: str = "mean", start: float | None = None) -> np.ndarray:
    """EMA(n): NaN before the n-th non-missing input, the seed at it, then
    ``e += 2 / (n + 1) * (x - e)``.

    ``seed="mean"`` (the default) seeds with the mean of the first n inputs;
    ``seed="first"`` starts the recurrence at the first input instead, the
    other common convention, and still reports values from the n-th input on.
    A missing input after the seed carries the previous value forward. With
    ``start``, the average goes on from that value instead of being seeded.
    """
    if seed not in ("mean", "first"):
        raise ValueError(f"unknown EMA seed {seed!r}")
    values = np.asarray(x, dtype=float).tolist()
    out = [math.nan] * len(values)
    alpha = 2.0 / (n + 1)
    window: list[float] = []
    e = math.nan if start is None else start
    seeded = start is not None
    for i, v in enumerate(values):
        if v != v:
            if seeded:
                out[i] = e
            continue
        if not seeded:
            window.append(v)
            if seed == "first":
                e = v if len(window) == 1 else e + alpha * (v - e)
            if len(window) == n:
                if seed == "mean":
                    e = float(np.mean(window))
                seeded = True
                out[i] = e
            continue
        e = e + alpha * (v - e)
        out[i] = e
    return np.array(out, dtype=float)


def rsi(close: np.ndarray, n: int) -> np.ndarray:
    """Wilder RSI(n), seeded with the first change at bar 2.

    ``G += (gain - G) / n`` and ``L += (loss - L) / n``; RSI = 100 G / (G + L),
    NaN at bar 1 and wherever G + L = 0.
    """
    c = np.asarray(close, dtype=float).tolist()
    out = [math.nan] * len(c)
    g = l = 0.0
    for i in range(1, len(c)):
        d = c[i] - c[i - 1]
        gain = d if d > 0 else 0.0
        loss = -d if d < 0 else 0.0
        if i == 1:
            g, l = gain, loss
        else:
            g = g + (gain - g) / n
            l = l + (loss - l) / n
        total = g + l
        out[i] = 100.0 * g / total if total != 0 else math.nan
    return np.array(out, dtype=float)


def macd(close: np.ndarray, fast: int = config.MACD_FAST, slow: int = config.MACD_SLOW,
         signal: int = config.MACD_SIGNAL) -> tuple[np.ndarray, np.ndarray]:
    """MACD line (fast EMA - slow EMA) and its signal EMA."""
    line = ema(close, fast) - ema(close, slow)
    return line, ema(line, signal)


def nvi(close: np.ndarray, volume: np.ndarray, base: float = config.NVI_BASE) -> np.ndarray:
    """Negative volume index as a running product of (1 + return) on falling-volume bars."""
    c = np.asarray(close, dtype=float)
    v = np.asarray(volume, dtype=float)
    factor = np.ones(len(c))
    if len(c) > 1:
        fell = v[1:] < v[:-1]
        roc = (c[1:] - c[:-1]) / c[:-1]
        factor[1:] = np.where(fell, 1.0 + roc, 1.0)
    return base * np.cumprod(factor)


def _full_frame(x: np.ndarray, width: int, fn) -> np.ndarray:
    """fn over each trailing frame of ``width`` values; NaN unless all are present."""
    out = np.full(len(x), np.nan)
    if len(x) < width:
        return out
    frames = np.lib.stride_tricks.sliding_window_view(x, width)
    full = ~np.isnan(frames).any(axis=1)
    vals = fn(np.where(np.isnan(frames), 0.0, frames))
    out[width - 1:] = np.where(full, vals, np.nan)
    return out


def _mean(x: np.ndarray, width: int) -> np.ndarray:
    out = np.full(len(x), np.nan)
    if len(x) >= width:
        out[width - 1:] = sum(x[i:len(x) - width + 1 + i] for i in range(width)) / width
    return out


def stoch_rsi(r: np.ndarray, length: int = config.STOCH_LENGTH, k_length: int = config.STOCH_K
              ) -> tuple[np.ndarray, np.ndarray]:
    """%K (a mean of ``k_length`` values) and %D of an RSI series, with full-frame rules."""
    lo = _full_frame(r, length, lambda f: f.min(axis=1))
    hi = _full_frame(r, length, lambda f: f.max(axis=1))
    with np.errstate(invalid="ignore", divide="ignore"):
        s = np.where(hi == lo, 0.0, 100.0 * (r - lo) / (hi - lo))
    s = np.where(np.isnan(lo), np.nan, s)
    k = _mean(s, k_length)
    return k, _mean(k, config.STOCH_D)


METRICS = ("macd", "macd_signal", "rsi_2", "rsi_14", "stoch_k", "stoch_d", "nvi", "nvi_signal")


def all_metrics(close: np.ndarray, volume: np.ndarray, nvi_signal_length: int = config.NVI_SIGNAL_LENGTH
                ) -> dict[str, np.ndarray]:
    """All eight indicators of one series at every bar (NaN where undefined)."""
    line, sig = macd(close)
    r14 = rsi(close, config.RSI_LONG)
    k, d = stoch_rsi(r14)
    index = nvi(close, volume)
    return {
        "macd": line,
        "macd_signal": sig,
        "rsi_2": rsi(close, config.RSI_SHORT),
        "rsi_14": r14,
        "stoch_k": k,
        "stoch_d": d,
        "nvi": index,
        "nvi_signal": ema(index, nvi_signal_length),
    }
