"""Spark indicator pipeline against a direct per-series computation."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenwise.operators import indicators as ind
from screenwise.operators import kernels
from screenwise.operators.series import usable_series

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def build_series(spark, series: dict):
    rows = []
    for (ticker, tf), (close, volume) in series.items():
        for i, (c, v) in enumerate(zip(close, volume)):
            rows.append((ticker, tf, T0 + dt.timedelta(minutes=15 * i), float(c), int(v)))
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "ticker string, timeframe string, bar_ts timestamp, close double, volume long")


def random_walk(seed, n):
    rng = np.random.default_rng(seed)
    close = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, n)))
    volume = rng.integers(1000, 5000, n)
    volume[5] = volume[4]  # equal volume carries NVI forward
    return close, volume


@pytest.fixture(scope="module")
def sample(spark):
    data = {
        ("AAA.NS", "1d"): random_walk(1, 320),
        ("AAA.NS", "15m"): random_walk(2, 280),
        ("BBB.NS", "1d"): random_walk(3, 300),
        ("FLAT.NS", "1d"): (np.full(260, 50.0), np.full(260, 1000)),
    }
    return data, build_series(spark, data)


def test_indicator_series_matches_direct_computation(sample):
    data, df = sample
    got = ind.indicator_series(df).toPandas()
    for (ticker, tf), (close, volume) in data.items():
        part = got[(got.ticker == ticker) & (got.timeframe == tf)].sort_values("bar_ts")
        want = kernels.all_metrics(np.asarray(close, float), np.asarray(volume, float))
        assert len(part) == len(close)
        for name in ind.INDICATORS:
            a = part[name].to_numpy(dtype=float)
            b = want[name]
            assert np.array_equal(np.isnan(a), np.isnan(b)), (ticker, tf, name)
            ok = ~np.isnan(b)
            assert np.allclose(a[ok], b[ok], rtol=1e-9, atol=1e-9), (ticker, tf, name)


def test_flat_series_snapshot(sample):
    _, df = sample
    snap = ind.indicator_snapshot(ind.indicator_series(df)).where(F.col("ticker") == "FLAT.NS").first()
    assert snap.macd == 0.0 and snap.macd_signal == 0.0 and snap.nvi == 100.0 and snap.nvi_signal == 100.0
    assert snap.rsi_2 is None and snap.rsi_14 is None and snap.stoch_k is None and snap.stoch_d is None


def test_snapshot_unit_case(spark):
    i = np.arange(300)
    close = 100 + ((37 * i) % 23) * 0.25 + 0.05 * i
    volume = 1000 + ((53 * i) % 17) * 10
    df = build_series(spark, {("UNIT.NS", "1d"): (close, volume)})
    row = ind.indicator_snapshot(ind.indicator_series(df)).first()
    assert [row[c] for c in ind.SNAPSHOT_METRICS] == [114.95, 0.18, 0.39, 21.51, 47.09, 36.98, 40.58, 97.93, 98.51]


def test_results_ignore_partition_count(sample, spark):
    _, df = sample
    a = ind.indicator_snapshot(ind.indicator_series(df.repartition(1))).collect()
    b = ind.indicator_snapshot(ind.indicator_series(df.repartition(7))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_bar_return_and_nvi_rules(spark):
    df = build_series(spark, {("U.NS", "1d"): ([10, 11, 12, 9, 18], [100, 90, 90, 80, 200])})
    nvi = [r.nvi for r in ind.nvi(df).orderBy("bar_ts").collect()]
    assert nvi == pytest.approx([100, 110, 110, 82.5, 82.5])
    ret = ind.bar_return(df).orderBy("bar_ts").collect()
    assert ret[0].roc is None and ret[0].volume_fell is None
    assert ret[1].roc == pytest.approx(0.1) and ret[1].volume_fell is True
    assert ret[2].volume_fell is False


def test_ema_parameter(spark):
    df = build_series(spark, {("E.NS", "1d"): ([1, 2, 3, 4, 8], [1, 1, 1, 1, 1])})
    got = [r.ema for r in ind.ema(df, 3).orderBy("bar_ts").collect()]
    assert got == [None, None, 2.0, 3.0, 5.5]


def test_usable_gate_counts_and_prices(spark):
    data = {
        ("OK.NS", "1d"): (np.full(260, 5.0), np.full(260, 1)),
        ("SHORT.NS", "1d"): (np.full(259, 5.0), np.full(259, 1)),
        ("ZERO.NS", "1d"): (np.r_[np.full(299, 5.0), 0.0], np.full(300, 1)),
    }
    kept = {r.ticker for r in usable_series(build_series(spark, data)).select("ticker").distinct().collect()}
    assert kept == {"OK.NS"}


def test_last_bar_keeps_undefined_values(spark):
    df = build_series(spark, {("S.NS", "1d"): (np.linspace(1, 2, 10), np.arange(10))})
    row = ind.last_bar(ind.indicator_series(df)).first()
    assert row.macd is None and row.nvi == 100.0 and not math.isnan(row.close)


def test_jvm_window_stoch_rsi_matches_stage(sample):
    _, df = sample
    base = df.select("ticker", "timeframe", "bar_ts", "close")
    staged = ind._recurrence_stage(base, ("rsi_14", "stoch_k", "stoch_d")).toPandas()
    windowed = ind.with_stoch_rsi(ind._recurrence_stage(base, ("rsi_14",))).toPandas()
    key = ["ticker", "timeframe", "bar_ts"]
    merged = staged.merge(windowed, on=key, suffixes=("_np", "_jvm"))
    assert len(merged) == len(staged)
    for c in ("stoch_k", "stoch_d"):
        a, b = merged[f"{c}_np"].to_numpy(float), merged[f"{c}_jvm"].to_numpy(float)
        assert np.array_equal(np.isnan(a), np.isnan(b))
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-12, atol=1e-12)
