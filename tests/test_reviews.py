"""Reviews of listings, signals and bars on rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenwise.functions.text import shortest_decimal
from screenwise.operators import backtest, indicators, kernels, screens
from screenwise.sources import schemas, universe

D = dt.date


def bars(spark, rows):
    """Daily bars of (symbol, date, adj_close), at local midnight."""
    made = [
        (s, "1d", dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) - dt.timedelta(hours=5.5), c, c, c, c, c, 1, None)
        for s, d, c in rows
    ]
    names = ["symbol", "interval", "bar_ts", "open", "high", "low", "close", "adj_close", "volume", "fetched_at"]
    ddl = "symbol string, interval string, bar_ts timestamp, open double, high double, low double, close double, adj_close double, volume long, fetched_at timestamp"
    return spark.createDataFrame(made, ddl).select(*names)


def test_tickers_enter_and_leave_the_listing_repeatedly(spark):
    days = [D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1), D(2024, 4, 1)]
    rows = [(days[0], "a"), (days[0], " A "), (days[0], "B"), (days[1], "B"), (days[2], "A"), (days[2], "b"), (days[3], None)]
    listed = spark.createDataFrame(rows, "snapshot_date date, symbol string")
    found = universe.universe_changes(listed, bars(spark, [("A.NS", D(2023, 5, 2), 1.0), ("A.NS", D(2023, 5, 9), 1.0)]))
    span = (D(2023, 5, 2), D(2023, 5, 9))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        (days[1], "A.NS", days[0], "left", *span),
        (days[2], "A.NS", days[1], "entered", *span),
        (days[3], "A.NS", days[2], "left", *span),
        (days[3], "B.NS", days[2], "left", None, None),
    ]


def signals(spark, rows):
    """(ticker, date, %K, MACD above its signal, NVI above its signal)."""
    made = [(t, 1.0, k, float(m), 0.5, float(n), 0.5, d, None) for t, d, k, m, n in rows]
    return spark.createDataFrame(made, schemas.SIGNALS)


def test_returns_count_trading_days_and_leave_gaps_null(spark):
    dates = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 5)]
    priced = bars(spark, [("A", dates[0], 10.0), ("A", dates[1], 11.0), ("B", dates[2], 5.0), ("B", dates[0], 4.0), ("A", dates[2], 0.0)])
    picks = signals(spark, [("A", dates[0], 10.0, 1, 1), ("B", dates[0], 90.0, 0, 0), ("A", D(2024, 1, 3), 10.0, 1, 1), ("C", dates[0], 50.0, 1, 1)])
    found = backtest.screen_backtest(picks, priced, (1, 2))
    got = {(r["ticker"], r["trade_date"]): (r["side"], r["return_1"], r["return_2"]) for r in found.collect()}
    assert got == {
        ("A", dates[0]): ("BUY", pytest.approx(0.1), None),
        ("B", dates[0]): ("SELL", None, pytest.approx(0.25)),
        ("A", D(2024, 1, 3)): ("BUY", None, None),
    }
    summary = {(r["side"], r["days"]): (r["picks"], r["mean_return"]) for r in backtest.backtest_summary(found, (1, 2)).collect()}
    assert summary[("BUY", 1)] == (1, pytest.approx(0.1)) and summary[("BUY", 2)] == (0, None)


def test_a_ticker_counts_in_each_of_its_industries(spark):
    listing = spark.createDataFrame([("a", "X"), ("A", "X"), ("A", "Y"), ("B", None)], "symbol string, industry string")
    day = D(2024, 1, 1)
    rows = signals(spark, [("A.NS", day, 10.0, 1, 1), ("B.NS", day, 90.0, 0, 0), ("Z.NS", day, 50.0, 0, 1)])
    found = {r["industry"]: tuple(r)[2:] for r in screens.industry_breadth(rows, listing).collect()}
    assert found == {"X": (1, 1, 0, 1, 1.0), "Y": (1, 1, 0, 1, 1.0), None: (2, 0, 1, 1, 0.5)}


def test_crossovers_alternate_and_follow_the_rounded_lines(spark):
    close = 100 + 5 * np.sin(np.arange(300) / 9)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("A", "15m", start + dt.timedelta(minutes=15 * i), float(c), 1) for i, c in enumerate(close)]
    series = spark.createDataFrame(rows, "ticker string, timeframe string, bar_ts timestamp, close double, volume long")
    line, signal = (np.round(x, 2) for x in kernels.macd(close))
    want, state = [], None
    for i in range(len(close)):
        now = "UP" if line[i] > signal[i] else "DOWN" if line[i] < signal[i] else state
        if state and now != state:
            want.append((i, now))
        state = now
    found = indicators.macd_crossovers(series).orderBy("bar_ts").select(F.unix_micros("bar_ts"), "direction").collect()
    first = int(start.timestamp() * 1e6)
    assert len(want) > 5 and [((t - first) // 900_000_000, d) for t, d in found] == want


@pytest.mark.parametrize(
    "price, text",
    [(100.0, "100.0"), (108.89, "108.89"), (0.0, "0.0"), (12345678.9, "12345678.9"), (1.25e-4, "0.000125"), (-3e20, "-3" + "0" * 20 + ".0"), (1.5e-15, "0.0000000000000015"), (None, None), (float("nan"), None)],
)
def test_prices_are_written_out_whatever_their_size(spark, price, text):
    assert spark.createDataFrame([(price,)], "p double").select(shortest_decimal("p")).first()[0] == text
