"""Unit cases of the per-series recurrences."""

import math

import numpy as np
import pytest

from screenwise.operators import kernels


def _nan_list(a):
    return [None if (x is None or math.isnan(x)) else x for x in a]


def test_ema_seeds_with_mean_of_first_n():
    assert _nan_list(kernels.ema(np.array([1, 2, 3, 4, 8.0]), 3)) == [None, None, 2.0, 3.0, 5.5]


def test_ema_skips_missing_inputs_before_seed():
    out = _nan_list(kernels.ema(np.array([math.nan, 1, 2, 3.0]), 3))
    assert out == [None, None, None, 2.0]


def test_rsi_wilder_unit_case():
    out = _nan_list(kernels.rsi(np.array([10, 11, 10, 12, 12.0]), 2))
    assert out[:3] == [None, 100.0, 50.0]
    assert out[3] == pytest.approx(83.3333333333, rel=1e-9)
    assert out[4] == pytest.approx(83.3333333333, rel=1e-9)


def test_rsi_flat_series_is_undefined():
    assert all(v is None for v in _nan_list(kernels.rsi(np.full(20, 5.0), 14)))


def test_nvi_unit_case():
    out = kernels.nvi(np.array([10, 11, 12, 9, 18.0]), np.array([100, 90, 90, 80, 200.0]))
    assert list(out) == pytest.approx([100, 110, 110, 82.5, 82.5])


def test_macd_first_values():
    close = np.linspace(100, 140, 60)
    line, sig = kernels.macd(close)
    assert np.isnan(line[24]) and not np.isnan(line[25])
    assert np.isnan(sig[32]) and not np.isnan(sig[33])


def test_stoch_rsi_first_values_and_range():
    rng = np.random.default_rng(7)
    close = 100 + np.cumsum(rng.normal(0, 1, 200))
    k, d = kernels.stoch_rsi(kernels.rsi(close, 14))
    assert np.isnan(k[15]) and not np.isnan(k[16])
    assert np.isnan(d[17]) and not np.isnan(d[18])
    valid = k[~np.isnan(k)]
    assert valid.min() >= 0 and valid.max() <= 100


def unit_series():
    i = np.arange(300)
    close = 100 + ((37 * i) % 23) * 0.25 + 0.05 * i
    volume = 1000 + ((53 * i) % 17) * 10
    return close, volume.astype(float)


def test_all_metrics_unit_case_rounded():
    close, volume = unit_series()
    m = kernels.all_metrics(close, volume)
    got = [close[-1]] + [m[k][-1] for k in kernels.METRICS]
    rounded = [float(np.rint(x * 100) / 100) for x in got]
    assert rounded == [114.95, 0.18, 0.39, 21.51, 47.09, 36.98, 40.58, 97.93, 98.51]


def test_ema_first_value_seed():
    out = _nan_list(kernels.ema(np.array([1, 2, 3, 4.0]), 3, seed="first"))
    assert out[:2] == [None, None]
    assert out[2] == pytest.approx(1 + 0.5 * (2 - 1) + 0.5 * (3 - 1.5))
    with pytest.raises(ValueError):
        kernels.ema(np.array([1.0]), 3, seed="median")
