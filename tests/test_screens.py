"""Screens over built signal rows, including the edge cases of each rule."""

import datetime as dt

import pytest

from screenwise.operators import screens as scr
from screenwise.sources import schemas

D1, D2, D3 = dt.date(2026, 11, 26), dt.date(2026, 11, 27), dt.date(2026, 11, 30)
NAN = float("nan")


def signals(spark, rows):
    full = [(t, p, k, mb, mr, nb, nr, d, None) for (t, p, k, mb, mr, nb, nr, d) in rows]
    return spark.createDataFrame(full, schemas.SIGNALS)


def buy_row(t, k, d=D3):
    return (t, 10.0, float(k), 1.0, 0.5, 101.0, 100.0, d)


def sell_row(t, k, d=D3):
    return (t, 10.0, float(k), 0.5, 1.0, 99.0, 100.0, d)


def tickers(df):
    return sorted(r.ticker for r in df.collect())


def test_thresholds_are_strict(spark):
    df = signals(spark, [buy_row("A", 39.99), buy_row("B", 40.0), sell_row("C", 75.0), sell_row("D", 75.01),
                         ("E", 1.0, 10.0, 1.0, 1.0, 101.0, 100.0, D3),  # equal MACD lines
                         ("F", 1.0, NAN, 0.5, 1.0, 99.0, 100.0, D3),  # NaN %K never sells
                         ("G", 1.0, 10.0, None, 0.5, 101.0, 100.0, D3)])
    snap = scr.latest_snapshot(df)
    assert tickers(scr.bullish_filter(snap)) == ["A"]
    assert tickers(scr.bearish_filter(snap)) == ["D"]
    labels = {r.ticker: (r.side, r.verdict) for r in scr.label_signals(snap).collect()}
    assert labels["A"] == ("BUY", "REBOUND") and labels["D"] == ("SELL", "COLLAPSE")
    assert labels["F"] == (None, None) and labels["E"] == (None, None)


def test_snapshot_is_table_wide_newest_date(spark):
    df = signals(spark, [buy_row("A", 10, D2), buy_row("B", 10, D3)])
    assert tickers(scr.latest_snapshot(df)) == ["B"]


def test_top_ten_ties_break_by_ticker(spark):
    df = signals(spark, [buy_row(f"T{i:02d}", 20.0) for i in range(12, 0, -1)])
    top = scr.top_buy(scr.latest_snapshot(df)).orderBy("rank").collect()
    assert [r.ticker for r in top] == [f"T{i:02d}" for i in range(1, 11)]
    assert [r.rank for r in top] == list(range(1, 11))


def test_top_sell_orders_descending(spark):
    df = signals(spark, [sell_row("A", 80.0), sell_row("B", 95.0), sell_row("C", 95.0)])
    got = [(r.ticker, r.rank) for r in scr.top_sell(scr.latest_snapshot(df)).orderBy("rank").collect()]
    assert got == [("B", 1), ("C", 2), ("A", 3)]


def test_dashboard_rows(spark):
    df = signals(spark, [buy_row("A", 5.0), sell_row("B", 90.0), buy_row("OLD", 1.0, D1)])
    picks = scr.screen_picks(scr.latest_snapshot(df)).collect()
    rows = {(r.side, r.rank): (r.verdict, r.ticker, r.snapshot_date) for r in picks}
    assert rows == {("BUY", 1): ("REBOUND", "A", D3), ("SELL", 1): ("COLLAPSE", "B", D3)}


def test_market_health_cases(spark):
    def health(nb, nr, ticker="RELIANCE.NS"):
        df = signals(spark, [(ticker, 1.0, 50.0, 1.0, 1.0, nb, nr, D3)])
        r = scr.market_health(scr.latest_snapshot(df)).first()
        return r.is_bullish, r.status

    assert health(101.0, 100.0) == (True, "STABLE")
    assert health(100.0, 100.0) == (False, "WEAK")
    assert health(None, 100.0) == (False, "WEAK")
    assert health(NAN, 100.0) == (False, "WEAK")
    assert health(101.0, 100.0, ticker="TCS.NS") == (True, None)
    empty = spark.createDataFrame([], schemas.SIGNALS)
    assert scr.market_health(scr.latest_snapshot(empty)).collect()[0][1:] == (True, None)


def test_search_regex_and_literal(spark):
    df = signals(spark, [buy_row("TCS.NS", 1), buy_row("TCSXNS", 1), buy_row("ABC.NS", 1)])
    snap = scr.latest_snapshot(df)
    assert tickers(scr.search_tickers(snap, "tcs.ns")) == ["TCS.NS", "TCSXNS"]
    assert tickers(scr.search_tickers_literal(snap, "tcs.ns")) == ["TCS.NS"]
    assert len(tickers(scr.search_tickers(snap, ""))) == 3


def test_transitions_replay_sides(spark):
    rows = [buy_row("A", 10, D1), sell_row("A", 90, D2), buy_row("A", 10, D3),
            ("B", 1.0, 50.0, 1.0, 1.0, 1.0, 1.0, D1), buy_row("B", 10, D3)]
    df = signals(spark, rows)
    found = scr.signal_transitions(df).collect()
    changes = {(r.ticker, r.trade_date): (r.prev_trade_date, r.prev_side, r.side) for r in found}
    assert changes == {
        ("A", D1): (None, None, "BUY"),
        ("A", D2): (D1, "BUY", "SELL"),
        ("A", D3): (D2, "SELL", "BUY"),
        ("B", D3): (D1, None, "BUY"),
    }
    # Law: applying the changes in date order reproduces every stored side.
    hist = {(r.ticker, r.trade_date): r.side for r in scr.screen_history(df).collect()}
    state = {}
    for (t, d) in sorted(hist, key=lambda k: k[1]):
        if (t, d) in changes:
            state[t] = changes[(t, d)][2]
        assert state.get(t) == hist[(t, d)]


def test_pick_streaks_break_on_missing_dates(spark):
    rows = [buy_row("A", 10, D1), buy_row("A", 10, D2), buy_row("A", 10, D3),
            buy_row("B", 10, D1), buy_row("B", 10, D3),
            sell_row("C", 90, D2), sell_row("C", 90, D3), buy_row("Z", 10, D1)]
    got = {r.ticker: (r.side, r.streak_days, r.streak_start) for r in scr.pick_streaks(signals(spark, rows)).collect()}
    assert got == {"A": ("BUY", 3, D1), "B": ("BUY", 1, D3), "C": ("SELL", 2, D2)}


def test_labels_and_text(spark):
    df = signals(spark, [("A", 100.0, 1.0, 1.0, 1.0, 1.0, 1.0, D3), ("B", 2345.5, 1.0, 1.0, 1.0, 1.0, 1.0, D3),
                         ("C", NAN, 1.0, 1.0, 1.0, 1.0, 1.0, D3), ("D", 12345678.25, 1.0, 1.0, 1.0, 1.0, 1.0, D3)])
    texts = {r.ticker: r.price_text for r in scr.format_quote(scr.latest_snapshot(df)).collect()}
    assert texts == {"A": "₹100.0", "B": "₹2345.5", "C": None, "D": "₹12345678.25"}
    assert scr.snapshot_label(df).first().label == "Cloud Vault - 2026-11-30"
    assert scr.snapshot_label(spark.createDataFrame([], schemas.SIGNALS)).count() == 0


def test_invalid_regex_is_an_error(spark):
    snap = scr.latest_snapshot(signals(spark, [buy_row("TCS.NS", 1)]))
    with pytest.raises(Exception):
        scr.search_tickers(snap, "tcs[").collect()
    assert tickers(scr.search_tickers_literal(snap, "tcs[")) == []


def test_dashboard_parts_equal_their_own_jobs(spark, sf0001, tmp_path):
    from screenwise import jobs
    from screenwise.plans.dashboard import PARTS, write_dashboard
    from screenwise.sources.tables import read_table

    closes, catalog = jobs.index_daily_closes(spark, sf0001), read_table(spark, sf0001, "index_catalog")
    returned = write_dashboard(spark, jobs.scan_signals(spark, sf0001), closes, catalog, str(tmp_path))
    expected = (jobs.latest_snapshot, None, jobs.market_health, jobs.snapshot_label, jobs.index_pulse)
    for name, job in zip(PARTS, expected):
        want = job(spark, sf0001) if job else returned
        read = spark.read.parquet(f"{tmp_path}/{name}")
        assert read.columns == want.columns and sorted(map(str, read.collect())) == sorted(map(str, want.collect()))
