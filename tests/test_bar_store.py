"""Wide downloads merged into the stored bar table."""

import pytest

from screenwise.sources import bar_store
from screenwise.sources.schemas import BAR_DOWNLOADS, PRICE_BARS

NAN = float("nan")


def download(spark, download_id, tickers, close, volume, bar_ts="2026-11-02 04:00:00", fetched_at="2026-11-03 00:00:00", rest=None):
    row = (download_id, "15m", bar_ts, fetched_at, tickers, rest, rest, rest, close, rest, volume)
    frame = spark.createDataFrame([row], "download_id long, interval string, bar_ts string, fetched_at string, tickers array<string>, "
                                  "open array<double>, high array<double>, low array<double>, close array<double>, adj_close array<double>, volume array<long>")
    return frame.select(*[frame[f.name].cast(f.dataType) for f in BAR_DOWNLOADS])


def test_lists_are_read_by_place(spark):
    wide = download(spark, 1, ["A", None, "B", "A", "C", "D"], [1.0, 2.0, NAN, 4.0, NAN], [10, 20, 30], rest=[NAN])
    found = {row.symbol: (row.close, row.volume, row.open) for row in bar_store.downloaded_bars(wide).collect()}
    assert set(found) == {"A", "B"}  # C and D have no value at all
    assert found["A"][:2] == (1.0, 10) and found["B"][1:] == (30, None)


@pytest.fixture
def store(spark, tmp_path):
    rows = [("A", "15m", "2026-11-02 04:00:00", 5.0, "2026-11-03 00:00:00"), ("A", "15m", "2026-10-02 04:00:00", 3.0, "2026-10-03 00:00:00")]
    bars = spark.createDataFrame(rows, "symbol string, interval string, bar_ts string, close double, fetched_at string")
    bars = bars.selectExpr("symbol", "interval", "cast(bar_ts AS timestamp) AS bar_ts", "close AS open", "close AS high", "close AS low", "close",
                           "close AS adj_close", "1L AS volume", "cast(fetched_at AS timestamp) AS fetched_at")
    bar_store.create_bar_store(spark, bars.select(*PRICE_BARS.fieldNames()), f"{tmp_path}/bars")
    return f"{tmp_path}/bars"


def closes(spark, store):
    return sorted((row.symbol, row.close) for row in bar_store.read_bar_store(spark, store).collect())


def test_ties_and_order_of_downloads(spark, store):
    tie = download(spark, 9, ["A", "B"], [6.0, 6.0], [1, 1])
    bar_store.refresh_bar_store(spark, tie, store)
    assert closes(spark, store) == [("A", 3.0), ("A", 5.0), ("B", 6.0)]
    bar_store.refresh_bar_store(spark, download(spark, 8, ["B"], [7.0], [1]), store)  # as late, with a lower id
    assert closes(spark, store) == [("A", 3.0), ("A", 5.0), ("B", 6.0)]
    later = download(spark, 2, ["A"], [8.0], [1], fetched_at="2026-11-04 00:00:00")
    for _ in range(2):
        bar_store.refresh_bar_store(spark, later, store)
        assert closes(spark, store) == [("A", 3.0), ("A", 8.0), ("B", 6.0)]


def test_only_months_of_the_download_are_rewritten(spark, store, tmp_path):
    untouched = sorted((tmp_path / "bars/data/month=2026-10").rglob("*.parquet"))
    assert not bar_store.refresh_bar_store(spark, download(spark, 1, [], [], []), store)
    assert bar_store.refresh_bar_store(spark, download(spark, 1, ["C"], [1.0], [1]), store)
    assert sorted((tmp_path / "bars/data/month=2026-10").rglob("*.parquet")) == untouched
    assert len(list((tmp_path / "bars/data/month=2026-11").iterdir())) == 2
