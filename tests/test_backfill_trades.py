"""Backfill against a per-date brute force, and trade bars against pandas."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import same_rows
from screenwise import jobs
from screenwise.operators import kernels
from screenwise.operators import trades as trd
from screenwise.plans import backfill
from screenwise.session import new_location
from screenwise.sources import schemas
from screenwise.streaming import index_panel, trade_bars

UTC = dt.timezone.utc
OFFSET = dt.timedelta(hours=5, minutes=30)


def r2(x):
    return None if x is None or np.isnan(x) else float(np.rint(x * 100) / 100) + 0.0


def build_bars(n_days=275, seed=5):
    """Daily bars for n_days weekdays and 15-minute bars for the last 12 of them."""
    rng = np.random.default_rng(seed)
    days = []
    d = dt.date(2026, 11, 30)
    while len(days) < n_days:
        if d.weekday() < 5:
            days.append(d)
        d -= dt.timedelta(days=1)
    days.reverse()
    rows = []
    fetched = dt.datetime(2026, 12, 1, tzinfo=UTC)
    for ticker in ("AAA.NS", "BBB.NS"):
        closes = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, n_days)))
        vols = rng.integers(100, 200, n_days)
        for day, c, v in zip(days, closes.tolist(), vols.tolist()):
            ts = dt.datetime(day.year, day.month, day.day, tzinfo=UTC) - OFFSET
            rows.append((ticker, "1d", ts, c, c, c, c, c, int(v), fetched))
        for day in days[-12:]:
            start = dt.datetime(day.year, day.month, day.day, 3, 45, tzinfo=UTC)
            for k in range(25):
                c = float(100 + rng.normal(0, 1))
                rows.append((ticker, "15m", start + dt.timedelta(minutes=15 * k), c, c, c, c, c,
                             int(rng.integers(100, 200)), fetched))
    return rows


def brute_force(rows):
    df = pd.DataFrame(rows, columns=[f.name for f in schemas.PRICE_BARS.fields])
    df["local"] = (df.bar_ts + OFFSET).dt.date
    out = []
    daily_dates = sorted(df[df.interval == "1d"].local.unique())
    stamps = sorted(df[df.interval == "15m"].bar_ts.unique())
    for D in daily_dates:
        end = pd.Timestamp(dt.datetime(D.year, D.month, D.day, tzinfo=UTC) - OFFSET + dt.timedelta(days=1))
        earlier = [s for s in stamps if s < end]
        if not earlier:
            continue
        E = earlier[-1]
        lo_day = (pd.Timestamp(D) - pd.DateOffset(months=36)).date()
        lo_e = E - pd.DateOffset(months=1)
        for t in ("AAA.NS", "BBB.NS"):
            mine = df[df.symbol == t]
            dd = mine[(mine.interval == "1d") & (mine.local > lo_day) & (mine.local <= D)].sort_values("bar_ts")
            ii = mine[(mine.interval == "15m") & (mine.bar_ts > lo_e) & (mine.bar_ts <= E)].sort_values("bar_ts")
            if len(dd) < 260 or len(ii) < 260:
                continue
            m = kernels.all_metrics(dd.adj_close.to_numpy(float), dd.volume.to_numpy(float))
            line, sig = kernels.macd(ii.adj_close.to_numpy(float))
            out.append((t, r2(dd.adj_close.iloc[-1]), r2(m["stoch_k"][-1]), r2(line[-1]), r2(sig[-1]),
                        r2(m["nvi"][-1]), r2(m["nvi_signal"][-1]), D))
    return out


@pytest.fixture(scope="module")
def built_bars():
    rows = build_bars()
    return rows, brute_force(rows)


@pytest.mark.parametrize("block_days", [1, 4, 63])
def test_backfill_matches_brute_force(spark, built_bars, block_days):
    rows, want = built_bars
    raw = spark.createDataFrame(rows, schemas.PRICE_BARS)
    universe = spark.createDataFrame([("AAA.NS",), ("BBB.NS",), ("CCC.NS",)], "ticker string")
    got = backfill.signal_backfill(raw, universe, block_days=block_days).collect()
    assert len(want) > 0
    ok, a, b = same_rows([tuple(r) for r in got], want, digits=9)
    assert ok, (a, b)


def test_backfill_newest_date_equals_daily_scan(spark, sf001):
    scan = jobs._scan(spark, sf001)
    records = scan.records
    newest = records.select(F.max("trade_date")).first()[0]
    back = jobs.signal_backfill(spark, sf001).where(F.col("trade_date") == newest)
    ok, a, b = same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in records.collect()])
    assert ok, (a, b)


def made_up_trades():
    """Invented trade prints with repeats, re-sends, null and zero fields and pre-open prints."""
    t = lambda h, m, s=0: dt.datetime(2026, 11, 2, h, m, s, tzinfo=UTC)
    rows = [
        (1, "A.NS", t(3, 46), 10.0, 5, t(3, 46, 1)),
        (1, "A.NS", t(3, 46), 10.0, 5, t(3, 46, 1)),      # exact repeat
        (1, "A.NS", t(3, 46), 10.0, 5, t(6, 0)),          # later re-send
        (2, "A.NS", t(3, 50), 12.0, 1, t(3, 50, 1)),
        (3, "A.NS", t(3, 50), 9.0, 2, t(3, 50, 2)),       # same ts, higher id closes
        (4, "A.NS", t(3, 55), None, 3, t(3, 55, 1)),      # null price
        (5, "A.NS", t(3, 56), 11.0, 0, t(3, 56, 1)),      # zero quantity
        (6, "A.NS", t(3, 31), 8.0, 4, t(3, 31, 1)),       # pre-open print
        (7, "A.NS", t(4, 1), 13.0, 2, t(5, 20)),          # 64 minutes after bucket end: late
        (8, "B.NS", t(4, 2), 20.0, 1, t(5, 14)),          # 59 minutes after bucket end: on time
        (9, "A.NS", t(3, 47), float("nan"), 1, t(3, 47, 1)),
    ]
    return rows


def pandas_bars(rows, counted=None):
    df = pd.DataFrame(rows, columns=list(trd.TRADE_COLUMNS))
    df = df.sort_values("ingest_ts").drop_duplicates("trade_id", keep="first")
    df = df[(df.price > 0) & (df.quantity > 0)]
    if counted is not None:
        df = df[df.apply(counted, axis=1)]
    df["bar_ts"] = df.ts.dt.floor("15min")
    out = []
    for (s, b), g in df.groupby(["symbol", "bar_ts"]):
        g = g.sort_values(["ts", "trade_id"])
        out.append((s, b.to_pydatetime(), g.price.iloc[0], g.price.max(), g.price.min(), g.price.iloc[-1],
                    int(g.quantity.sum()), len(g)))
    return out


def test_resample_matches_pandas(spark):
    rows = made_up_trades()
    df = spark.createDataFrame(rows, schemas.TRADES)
    got = trd.resample_intraday_bars(df).collect()
    assert same_rows([tuple(r) for r in got], pandas_bars(rows))[0]
    daily = trd.resample_daily_bars(df).collect()
    assert {(r.symbol, r.trade_date, r.trade_count) for r in daily} == {
        ("A.NS", dt.date(2026, 11, 2), 5), ("B.NS", dt.date(2026, 11, 2), 1)}


def test_stream_trade_bars_applies_allowance_and_restarts(spark, tmp_path):
    rows = made_up_trades()
    df = spark.createDataFrame(rows, schemas.TRADES)
    src = str(tmp_path / "trades")
    spark.createDataFrame(rows[:6], schemas.TRADES).coalesce(1).write.parquet(src)
    location = new_location(spark, "test_trade_stream")
    checkpoint = new_location(spark, "test_ckpt")
    trade_bars.start_trade_bars(spark, src, location, checkpoint).awaitTermination()
    spark.createDataFrame(rows[6:] + rows[:3], schemas.TRADES).coalesce(1).write.mode("append").parquet(src)
    trade_bars.start_trade_bars(spark, src, location, checkpoint).awaitTermination()
    got = trade_bars.read_bars(spark, location).collect()

    def on_time(r):
        end = r.ts.floor("15min") + pd.Timedelta(minutes=15)
        return r.ingest_ts <= end + pd.Timedelta(minutes=60)

    assert same_rows([tuple(r) for r in got], pandas_bars(rows, on_time))[0]
    late = trade_bars.late_trades(spark, location).collect()
    assert [r.trade_id for r in late] == [7]
    # Bars whose allowance ends by the newest arrival, a re-send's included, are emitted, each once.
    emitted = trade_bars.emitted_bars(spark, location).collect()
    keys = [(r.symbol, r.bar_ts.hour, r.bar_ts.minute) for r in emitted]
    assert sorted(keys) == [("A.NS", 3, 30), ("A.NS", 3, 45), ("B.NS", 4, 0)]


def test_small_files_of_a_backlog_share_a_micro_batch(spark, tmp_path):
    rows, source = made_up_trades(), str(tmp_path / "trades")
    for part in (rows[:6], rows[6:]):
        spark.createDataFrame(part, schemas.TRADES).coalesce(1).write.mode("append").parquet(source)
    outcomes = []
    for size in (trade_bars.BATCH_BYTES, 1):
        location = new_location(spark, "test_backlog")
        query = trade_bars.start_trade_bars(spark, source, location, new_location(spark, "test_ckpt"), batch_bytes=size)
        query.awaitTermination()
        tables = trade_bars.read_bars(spark, location), trade_bars.late_trades(spark, location)
        outcomes.append((query.lastProgress["batchId"], *(sorted(map(tuple, table.collect())) for table in tables)))
    assert outcomes[0][0] == 0 and outcomes[1][0] == 1
    assert outcomes[0][1:] == outcomes[1][1:] and outcomes[0][1]


def test_stream_index_panel_equals_batch(spark, sf001):
    location = new_location(spark, "test_index_stream")
    catalog = spark.read.parquet(f"{sf001}/index_catalog.parquet")
    index_panel.start_index_panel(spark, f"{sf001}/index_quotes.parquet", catalog, location,
                                  new_location(spark, "test_ckpt")).awaitTermination()
    got = index_panel.read_panel(spark, location).collect()
    want = jobs.label_indices(spark, sf001).collect()
    assert same_rows([tuple(r) for r in got], [tuple(r) for r in want])[0]


def test_past_scan_equals_backfill_for_that_date(spark, sf001):
    from screenwise.plans import daily_scan
    from screenwise.sources.tables import table_path

    day = dt.date(2026, 11, 27)
    raw = spark.read.parquet(f"{sf001}/price_bars.parquet")
    intraday_end = (
        raw.where((F.col("interval") == "15m") & (F.col("bar_ts") < F.lit("2026-11-27T18:30:00Z").cast("timestamp")))
        .agg(F.max("bar_ts")).first()[0]
    )
    result = daily_scan.daily_signal_scan(
        spark,
        listing_path=table_path(sf001, "instruments"),
        bars_path=table_path(sf001, "price_bars"),
        location=new_location(spark, "past_scan"),
        run_folder=new_location(spark, "past_run"),
        trade_date=day,
        now="2026-11-28T00:00:00+00:00",
        daily_as_of=day,
        intraday_as_of=intraday_end.replace(tzinfo=UTC),
    )
    back = jobs.signal_backfill(spark, sf001).where(F.col("trade_date") == day)
    ok, a, b = same_rows([tuple(r) for r in result.records.collect()], [tuple(r) for r in back.collect()])
    assert ok, (a, b)
    assert result.records.count() > 0


def test_replayed_trade_batch_changes_nothing(spark):
    rows = made_up_trades()
    batch = spark.createDataFrame(rows, schemas.TRADES)
    location = new_location(spark, "test_trade_replay")

    def snapshot():
        return (
            sorted(map(tuple, trade_bars.read_bars(spark, location).collect())),
            sorted(map(tuple, trade_bars.late_trades(spark, location).collect())),
            sorted(map(tuple, trade_bars.emitted_bars(spark, location).collect())),
        )

    trade_bars.apply_trades(spark, batch, 0, location, 60)
    first = snapshot()
    trade_bars.apply_trades(spark, batch, 0, location, 60)  # the same micro-batch re-executed
    assert snapshot() == first
    assert len(first[0]) == 3 and len(first[1]) == 1


def test_replayed_quote_batch_changes_nothing(spark, sf001):
    quotes = spark.read.parquet(f"{sf001}/index_quotes.parquet")
    catalog = spark.read.parquet(f"{sf001}/index_catalog.parquet").select("symbol", "display_name", "position")
    location = new_location(spark, "test_panel_replay")
    index_panel.apply_quotes(spark, quotes, catalog, location, 0)
    first = sorted(map(tuple, index_panel.read_panel(spark, location).collect()))
    closes = sorted(map(tuple, index_panel.read_closes(spark, location).collect()))
    index_panel.apply_quotes(spark, quotes, catalog, location, 0)  # the same micro-batch re-executed
    assert sorted(map(tuple, index_panel.read_panel(spark, location).collect())) == first
    assert sorted(map(tuple, index_panel.read_closes(spark, location).collect())) == closes
    assert same_rows(first, [tuple(r) for r in jobs.label_indices(spark, sf001).collect()])[0]


def test_resend_on_another_date_counts_once_and_moves_time_on(spark):
    def at(day, hour, minute):
        return dt.datetime(2026, 11, day, hour, minute, tzinfo=UTC)

    location = new_location(spark, "test_resend")
    first = [(1, "A.NS", at(2, 4, 1), 10.0, 5, at(2, 4, 2))]
    resent = [(1, "A.NS", at(3, 4, 1), 10.0, 5, at(3, 9, 0))]  # made up: the same trade with a corrected time
    trade_bars.apply_trades(spark, spark.createDataFrame(first, schemas.TRADES), 0, location, 60)
    assert trade_bars.emitted_bars(spark, location).count() == 0
    trade_bars.apply_trades(spark, spark.createDataFrame(resent, schemas.TRADES), 1, location, 60)
    assert [row.trade_count for row in trade_bars.read_bars(spark, location).collect()] == [1]
    assert trade_bars.emitted_bars(spark, location).count() == 1


def test_bars_do_not_depend_on_the_order_of_delivery(spark):
    def at(hour, minute, day=2):
        return dt.datetime(2026, 11, day, hour, minute, tzinfo=UTC)

    files = [  # made-up files of a feed
        [(1, "A.NS", at(4, 1), 10.0, 5, at(4, 2)), (2, "A.NS", at(4, 3), 11.0, 1, at(4, 4))],
        [(1, "A.NS", at(4, 1), 10.0, 5, at(9, 0)), (3, "B.NS", at(4, 1), 7.0, 1, at(8, 0))],  # a re-send; a late trade
        [(2, "A.NS", at(4, 20), 12.0, 1, at(4, 30)), (3, "B.NS", at(4, 1, 3), 7.0, 1, at(4, 2))],  # other times for the same trades
    ]
    outcomes = []
    for order in itertools.permutations(files):
        location = new_location(spark, "test_order")
        for epoch, rows in enumerate(order):
            trade_bars.apply_trades(spark, spark.createDataFrame(rows, schemas.TRADES), epoch, location, 60)
        tables = trade_bars.read_bars(spark, location), trade_bars.late_trades(spark, location), trade_bars.emitted_bars(spark, location).drop("epoch")
        outcomes.append([sorted(map(tuple, table.collect())) for table in tables])
    assert all(outcome == outcomes[0] for outcome in outcomes)
    assert [bar[0] for bar in outcomes[0][0]] == ["A.NS", "B.NS"] and outcomes[0][0][0][-1] == 2 and not outcomes[0][1]


def test_panel_write_that_was_cut_short_is_repeated(spark, tmp_path):
    def quotes(price):
        time = dt.datetime(2026, 11, 2, 10, tzinfo=UTC) + dt.timedelta(days=price // 100)
        return spark.createDataFrame([(price, "^X", time, time, float(price))], "quote_id long, symbol string, quote_ts timestamp, ingest_ts timestamp, price double")

    catalog = spark.createDataFrame([("^X", "Made up", 1)], "symbol string, display_name string, position int")
    location = f"file:{tmp_path}/panel"
    index_panel.apply_quotes(spark, quotes(110), catalog, location, 0)
    (tmp_path / "panel" / "panel" / "epoch=1").mkdir()  # what an aborted write leaves
    index_panel.apply_quotes(spark, quotes(220), catalog, location, 1)
    assert [row.price for row in index_panel.read_panel(spark, location).collect()] == [220.0]
