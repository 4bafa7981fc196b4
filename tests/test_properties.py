"""Property tests of the per-series kernels."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from screenwise.operators import kernels

prices = st.lists(st.floats(min_value=0.5, max_value=1e4, allow_nan=False), min_size=2, max_size=120)


@settings(max_examples=60, deadline=None)
@given(prices)
def test_rsi_and_stoch_stay_in_range(closes):
    c = np.array(closes)
    for n in (2, 14):
        r = kernels.rsi(c, n)
        ok = r[~np.isnan(r)]
        assert ((ok >= -1e-9) & (ok <= 100 + 1e-9)).all()  # one ulp either side
    k, d = kernels.stoch_rsi(kernels.rsi(c, 14))
    for arr in (k, d):
        ok = arr[~np.isnan(arr)]
        assert ((ok >= -1e-9) & (ok <= 100 + 1e-9)).all()


@settings(max_examples=60, deadline=None)
@given(prices, st.integers(min_value=0, max_value=10**6))
def test_nvi_flat_when_volume_never_falls(closes, start):
    c = np.array(closes)
    v = start + np.arange(len(c), dtype=float)
    assert (kernels.nvi(c, v) == 100.0).all()


@settings(max_examples=40, deadline=None)
@given(st.floats(min_value=0.5, max_value=1e4, allow_nan=False), st.integers(min_value=2, max_value=30),
       st.integers(min_value=0, max_value=40))
def test_ema_of_constant_is_constant(value, n, extra):
    out = kernels.ema(np.full(n + extra, value), n)
    assert np.isnan(out[: n - 1]).all()
    assert np.allclose(out[n - 1:], value)


@settings(max_examples=40, deadline=None)
@given(prices)
def test_macd_defined_from_bar_26_and_34(closes):
    line, sig = kernels.macd(np.array(closes))
    assert np.isnan(line[:25]).all() and not np.isnan(line[25:]).any()
    assert np.isnan(sig[:33]).all() and not np.isnan(sig[33:]).any()
