"""Listing, provider-bar cleaning, gating and quarantine on built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from screenwise.functions.timecols import local_date, minus_months_utc, ts_literal
from screenwise.operators import series as ser
from screenwise.sources import bars as src_bars
from screenwise.sources import schemas
from screenwise.sources import universe as uni

UTC = dt.timezone.utc


def listing(spark, symbols):
    rows = [(s, "Co", None, "EQ", None, None) for s in symbols]
    return spark.createDataFrame(rows, schemas.INSTRUMENTS)


def test_scan_universe_cleans_symbols(spark):
    df = listing(spark, [" tcs ", "TCS", "tcs\t", None, "   ", "M&M", "BAJAJ-AUTO", "TCS"])
    got = sorted(r.ticker for r in uni.scan_universe(df).collect())
    assert got == ["BAJAJ-AUTO.NS", "M&M.NS", "TCS.NS"]


def test_exchange_suffix_keeps_symbols_as_stored(spark):
    df = listing(spark, [" tcs ", None, "TCS", "TCS"])
    got = sorted((r.symbol, r.ticker) for r in uni.exchange_suffix(df).collect())
    assert got == [(" tcs ", " tcs .NS"), ("TCS", "TCS.NS"), ("TCS", "TCS.NS")]


def test_extend_universe_adds_only_missing_extras(spark):
    base = spark.createDataFrame([("GOLDBEES.NS",), ("TCS.NS",)], "ticker string")
    got = sorted(r.ticker for r in uni.extend_universe(base).collect())
    assert got == ["GOLDBEES.NS", "SILVERBEES.NS", "TCS.NS"]


def test_fallback_when_listing_missing(spark, tmp_path):
    result = uni.load_universe(spark, str(tmp_path / "absent.parquet"))
    assert result.used_fallback
    assert sorted(r.ticker for r in result.tickers.collect()) == sorted(
        ["RELIANCE.NS", "TCS.NS", "HDFCBANK.NS", "SILVERBEES.NS", "GOLDBEES.NS"]
    )


def test_fallback_when_listing_has_no_symbol_column(spark, tmp_path):
    path = str(tmp_path / "nosymbol.parquet")
    spark.createDataFrame([("x",)], "company_name string").write.parquet(path)
    assert uni.load_universe(spark, path).used_fallback


def test_empty_listing_does_not_fall_back(spark, tmp_path):
    path = str(tmp_path / "empty.parquet")
    spark.createDataFrame([], schemas.INSTRUMENTS).write.parquet(path)
    result = uni.load_universe(spark, path)
    assert not result.used_fallback
    assert sorted(r.ticker for r in result.tickers.collect()) == ["GOLDBEES.NS", "SILVERBEES.NS"]


def bar(symbol, interval, ts, close=10.0, adj=None, volume=100, fetched=None, **kw):
    fetched = fetched or dt.datetime(2026, 12, 1, tzinfo=UTC)
    adj = close if adj is None else adj
    return (symbol, interval, ts, kw.get("open", close), kw.get("high", close), kw.get("low", close),
            close, adj, volume, fetched)


def test_dedupe_keeps_latest_download_and_ignores_repeats(spark):
    ts = dt.datetime(2026, 11, 2, 3, 45, tzinfo=UTC)
    early, late = dt.datetime(2026, 11, 3, tzinfo=UTC), dt.datetime(2026, 11, 4, tzinfo=UTC)
    rows = [bar("A.NS", "15m", ts, 10.0, fetched=early), bar("A.NS", "15m", ts, 11.0, fetched=late),
            bar("A.NS", "15m", ts, 11.0, fetched=late)]
    df = spark.createDataFrame(rows, schemas.PRICE_BARS)
    got = src_bars.dedupe_bars(df).collect()
    assert len(got) == 1 and got[0].close == 11.0
    again = src_bars.dedupe_bars(df.union(df).repartition(5)).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in got]


def test_incomplete_bars_dropped_but_infinity_kept(spark):
    day = dt.datetime(2026, 11, 29, 18, 30, tzinfo=UTC)
    rows = [bar("A.NS", "1d", day - dt.timedelta(days=i), 10.0) for i in range(3)]
    rows[1] = bar("A.NS", "1d", day - dt.timedelta(days=1), float("nan"))
    rows[2] = bar("A.NS", "1d", day - dt.timedelta(days=2), float("inf"))
    df = spark.createDataFrame(rows, schemas.PRICE_BARS)
    clean = src_bars.clean_bars(df)
    assert clean.count() == 2


def daily_bars(spark, symbol, n, end=dt.date(2026, 11, 30), bad=None):
    rows = []
    for i in range(n):
        d = end - dt.timedelta(days=i)
        ts = dt.datetime(d.year, d.month, d.day, tzinfo=UTC) - dt.timedelta(hours=5, minutes=30)
        adj = float("nan") if i == bad else 10.0 + i
        rows.append(bar(symbol, "1d", ts, 10.0 + i, adj=adj))
    return rows


def test_min_history_gate_boundaries(spark):
    rows = daily_bars(spark, "A.NS", 259) + daily_bars(spark, "B.NS", 260) + daily_bars(spark, "C.NS", 260, bad=7)
    df = spark.createDataFrame(rows, schemas.PRICE_BARS)
    gated = ser.min_history_gate(src_bars.clean_bars(df))
    counts = {r.symbol: r.bar_count for r in gated.select("symbol", "bar_count").distinct().collect()}
    assert counts == {"B.NS": 260}


def test_quarantine_reasons(spark):
    rows = daily_bars(spark, "A.NS", 259) + daily_bars(spark, "B.NS", 270)
    rows += [bar("Z.NS", "1d", r[2], 0.0) for r in daily_bars(spark, "Z.NS", 270)]
    df = spark.createDataFrame(rows, schemas.PRICE_BARS)
    universe = spark.createDataFrame([("A.NS",), ("B.NS",), ("Z.NS",), ("N.NS",)], "ticker string")
    series = ser.append_results(src_bars.restrict_to_universe(src_bars.clean_bars(df), universe))
    got = {(r.ticker, r.timeframe): (r.reason, r.bars) for r in ser.quarantine_series(universe, series).collect()}
    assert got[("A.NS", "1d")] == ("short_history", 259)
    assert got[("Z.NS", "1d")] == ("bad_price", 270)
    assert got[("N.NS", "1d")] == ("no_bars", 0)
    assert ("B.NS", "1d") not in got
    assert got[("B.NS", "15m")] == ("no_bars", 0)


def test_local_date_and_month_arithmetic(spark):
    df = spark.range(1).select(
        local_date(ts_literal("2026-11-29T18:30:00+00:00")).alias("d"),
        minus_months_utc(ts_literal("2026-03-31T10:00:00+00:00"), 1).alias("m"),
        F.add_months(F.lit(dt.date(2027, 2, 28)), -36).alias("y"),
    ).first()
    assert df.d == dt.date(2026, 11, 30)
    assert df.m.replace(tzinfo=None) == dt.datetime(2026, 2, 28, 10, 0)
    assert df.y == dt.date(2024, 2, 28)


def test_adjust_prices_zero_close(spark):
    ts = dt.datetime(2026, 11, 29, 18, 30, tzinfo=UTC)
    rows = [bar("A.NS", "1d", ts, 0.0, adj=5.0)]
    df = spark.createDataFrame(rows, schemas.PRICE_BARS)
    got = src_bars.adjust_prices(src_bars.clean_bars(df)).first()
    assert got.open is None and got.close == 5.0


@pytest.mark.parametrize("sep", ["|"])
def test_wide_layout_round_trip(spark, sep):
    ts = dt.datetime(2026, 11, 2, 3, 45, tzinfo=UTC)
    wide = spark.createDataFrame(
        [("15m", ts, 1.0, 2.0, 0.5, 1.5, 1.5, 10, None, None, None, None, None, None)],
        "interval string, bar_ts timestamp, `open|A.NS` double, `high|A.NS` double, `low|A.NS` double, "
        "`close|A.NS` double, `adj_close|A.NS` double, `volume|A.NS` long, `open|B.NS` double, "
        "`high|B.NS` double, `low|B.NS` double, `close|B.NS` double, `adj_close|B.NS` double, `volume|B.NS` long",
    )
    got = src_bars.normalize_bar_columns(wide, sep=sep).collect()
    assert [(r.symbol, r.close, r.volume) for r in got] == [("A.NS", 1.5, 10)]


def test_csv_listing_uses_symbol_header(spark, tmp_path):
    path = tmp_path / "listing.csv"
    path.write_text("Company Name,Industry,Symbol,Series\nAlpha Ltd,X, alpha ,EQ\nBeta Ltd,Y,BETA,EQ\n")
    result = uni.load_universe(spark, str(path))
    assert not result.used_fallback
    got = sorted(r.ticker for r in result.tickers.collect())
    assert got == ["ALPHA.NS", "BETA.NS", "GOLDBEES.NS", "SILVERBEES.NS"]
    bad = tmp_path / "bad.csv"
    bad.write_text("Name,Industry\nAlpha Ltd,X\n")
    assert uni.load_universe(spark, str(bad)).used_fallback


def test_run_summary_one_row_even_when_empty(spark):
    from screenwise.plans.daily_scan import run_summary

    universe = spark.createDataFrame([("A.NS",), ("B.NS",)], "ticker string")
    rejects = spark.createDataFrame([("B.NS", "1d", "no_bars", 0), ("B.NS", "15m", "no_bars", 0)],
                                    "ticker string, timeframe string, reason string, bars long")
    records = spark.createDataFrame([], "ticker string")
    row = run_summary(universe, rejects, records).collect()
    assert [tuple(r) for r in row] == [(2, 1, 1, 2, 0, False)]
    empty = spark.createDataFrame([], "ticker string")
    none = run_summary(empty, rejects.limit(0), empty).collect()
    assert [tuple(r) for r in none] == [(0, 0, 0, 0, 0, False)]
