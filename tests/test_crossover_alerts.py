"""Streamed MACD alerts against those of a batch over the final bars."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from screenwise.operators import indicators as ind
from screenwise.session import new_location
from screenwise.sources import schemas
from screenwise.streaming import crossover_alerts, trade_bars

START = dt.datetime(2026, 11, 2, 4, tzinfo=dt.timezone.utc)


def made_up_trades():
    """A trade for each quarter of an hour over five days and two tickers; some are re-sent, some arrive too late."""
    random, rows = np.random.default_rng(5), []
    for symbol in ("A.NS", "B.NS", "X.NS"):
        price = 100 + np.cumsum(random.normal(size=110))
        for k in range(110):
            time = START + dt.timedelta(days=k // 22, minutes=15 * (k % 22), seconds=5)
            late = dt.timedelta(hours=30 if random.random() < 0.05 else 0, seconds=1)
            rows.append((len(rows), symbol, time, float(price[k]), 1, time + late))
            if random.random() < 0.1:
                rows.append((*rows[-1][:5], time + dt.timedelta(days=2)))
    return rows


def test_alerts_equal_a_batch_whatever_the_order_of_delivery(spark):
    rows, random = made_up_trades(), np.random.default_rng(6)
    rows.append((10**7, "X.NS", START, 1.0, 1, START + dt.timedelta(days=20)))  # all allowances have passed
    universe = spark.createDataFrame([("A.NS",), ("B.NS",)], "ticker string")
    outcomes = []
    for order in (sorted(rows, key=lambda row: row[5]), [rows[k] for k in random.permutation(len(rows))]):
        location = new_location(spark, "test_alerts")
        for epoch, part in enumerate(np.array_split(np.arange(len(order)), 3)):
            batch = spark.createDataFrame([order[k] for k in part], schemas.TRADES)
            for _ in range(1 + (epoch == 1)):  # the second micro-batch runs again
                trade_bars.apply_trades(spark, batch, epoch, location, 60)
                crossover_alerts.update_alerts(spark, universe, epoch, location)
        outcomes.append(sorted(map(tuple, crossover_alerts.read_alerts(spark, location).collect())))
    bars = trade_bars.read_bars(spark, location).join(universe.withColumnRenamed("ticker", "symbol"), "symbol")
    series = bars.select(F.col("symbol").alias("ticker"), F.lit("15m").alias("timeframe"), "bar_ts", "close", "volume")
    expected = sorted(map(tuple, ind.macd_crossovers(series).collect()))
    assert len(expected) > 3 and outcomes == [expected, expected]


def test_only_crossings_and_ends_of_dates_are_kept():
    times = pd.Series([START + dt.timedelta(days=k // 22, minutes=15 * (k % 22)) for k in range(110)])
    bars = pd.DataFrame({"ticker": "A.NS", "bar_ts": times, "bucket_date": times.dt.date, "close": 100 + 9 * np.sin(np.arange(110) / 6)})
    bars = bars.assign(warm=None, fast=np.nan, slow=np.nan, signal=np.nan, side=np.nan)
    found = crossover_alerts.trace_crossings(bars)
    ends = bars.groupby("bucket_date")["bar_ts"].max()
    assert set(found["bar_ts"]) == set(ends) | set(found["bar_ts"][found["direction"].notna()])
    assert found["direction"].notna().sum() > 2 and len(found) < 20
    assert [len(x) for x in found["warm"]][:2] == [22, 0]  # no signal line yet after the first date
