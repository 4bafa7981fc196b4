"""Merging, writing and streaming into the signal table."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from screenwise.operators import signals as sig
from screenwise.session import new_location
from screenwise.plans.daily_scan import daily_signal_scan, merge_records
from screenwise.sources import schemas
from screenwise.sources import signal_store as store
from screenwise.sources.partitioned import table_exists
from screenwise.streaming.signal_upsert import apply_signal_batches, start_signal_upsert

UTC = dt.timezone.utc
D1, D2 = dt.date(2026, 11, 27), dt.date(2026, 11, 30)
NOW = "2026-12-01T00:00:00+00:00"


def table(spark):
    rows = [("A", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, D1, None), ("B", 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, D1, None),
            ("A", 3.0, 3.0, 3.0, 3.0, 3.0, 3.0, D2, None)]
    return spark.createDataFrame(rows, schemas.SIGNALS)


def batches(spark):
    e1, e2 = dt.datetime(2026, 11, 30, 12, tzinfo=UTC), dt.datetime(2026, 11, 30, 14, tzinfo=UTC)
    rows = [(1, "A", 9.0, None, 9.0, 9.0, 9.0, 9.0, D2, e1), (1, "C", 8.0, 8.0, 8.0, 8.0, 8.0, 8.0, D2, e1),
            (1, "C", 8.0, 8.0, 8.0, 8.0, 8.0, 8.0, D2, e1),
            (2, "C", 7.0, 7.0, float("nan"), 7.0, 7.0, 7.0, D2, e2)]
    return spark.createDataFrame(rows, schemas.SIGNAL_BATCHES)


def as_dict(df):
    return {(r.ticker, r.trade_date): r for r in df.collect()}


def test_upsert_replaces_inserts_and_keeps(spark):
    merged = as_dict(sig.upsert_signals(table(spark), sig.signal_batch(batches(spark), 1), NOW))
    assert merged[("A", D2)].price == 9.0 and merged[("A", D2)].stoch_k is None
    assert merged[("A", D2)].updated_at.replace(tzinfo=None) == dt.datetime(2026, 12, 1)
    assert merged[("C", D2)].price == 8.0
    assert merged[("B", D1)].updated_at is None and len(merged) == 4


def test_upsert_is_idempotent(spark):
    batch = sig.signal_batch(batches(spark))
    once = sig.upsert_signals(table(spark), batch, NOW)
    twice = sig.upsert_signals(once, batch, NOW)
    assert same_rows([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()])[0]


def test_replay_equals_sequential_application(spark):
    b = batches(spark)
    seq = table(spark)
    emitted_at = {1: dt.datetime(2026, 11, 30, 12, tzinfo=UTC), 2: dt.datetime(2026, 11, 30, 14, tzinfo=UTC)}
    for bid, emitted in emitted_at.items():
        seq = sig.upsert_signals(seq, sig.signal_batch(b, bid), F.lit(emitted).cast("timestamp"))
    replay = sig.replay_signal_batches(table(spark), b.union(b))
    assert same_rows([tuple(r) for r in seq.collect()], [tuple(r) for r in replay.collect()])[0]
    assert as_dict(replay)[("C", D2)].macd_black is None  # NaN reads as NULL


def test_partition_rewrite_touches_only_batch_dates(spark):
    location = new_location(spark, "test_signals")
    store.initialize_signal_table(spark, table(spark), location)
    folder = os.path.join(location.replace("file:", ""), "data", f"trade_date={D1}")

    def files():
        return {os.path.join(d, name): os.path.getmtime(os.path.join(d, name)) for d, _, names in os.walk(folder) for name in names}

    before = files()
    batch = sig.signal_batch(batches(spark), 1)
    current = store.read_signal_table(spark, location)
    store.write_signal_dates(spark, sig.upsert_signals(sig.touched_dates(current, batch), batch, NOW), location)
    assert files() == before and before
    after = as_dict(store.read_signal_table(spark, location))
    assert after[("C", D2)].price == 8.0 and after[("B", D1)].price == 2.0
    # An empty batch writes nothing.
    empty = spark.createDataFrame([], schemas.SIGNALS)
    assert not store.write_signal_dates(spark, empty, location)
    assert len(as_dict(store.read_signal_table(spark, location))) == 4


def test_stream_equals_replay_and_survives_restart(spark, tmp_path):
    b = batches(spark)
    src = str(tmp_path / "batches")
    b.where("batch_id = 1").coalesce(1).write.parquet(src)
    location = new_location(spark, "test_stream")
    checkpoint = new_location(spark, "test_ckpt")
    store.initialize_signal_table(spark, table(spark), location)
    start_signal_upsert(spark, src, location, checkpoint).awaitTermination()
    # Restart after both batches (batch 1 again, as a replay) have arrived.
    b.coalesce(1).write.mode("append").parquet(src)
    start_signal_upsert(spark, src, location, checkpoint).awaitTermination()
    apply_signal_batches(spark, b.where("batch_id = 1"), location)
    got = store.read_signal_table(spark, location)
    want = sig.replay_signal_batches(table(spark), b)
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])[0]


def test_a_replay_does_not_undo_a_later_scan(spark):
    location = new_location(spark, "test_replay")
    store.initialize_signal_table(spark, table(spark), location)
    older, newer = (batches(spark).where("batch_id = 1").withColumn("batch_id", F.lit(n)).withColumn("price", F.lit(float(n))) for n in (3, 5))
    apply_signal_batches(spark, older, location)
    apply_signal_batches(spark, newer, location)
    scanned = spark.createDataFrame([("A", 6.0, 6.0, 6.0, 6.0, 6.0, 6.0, D2), ("Z", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, D2)], store.SIGNAL_COLUMNS[:-1])
    merge_records(spark, scanned, location, now=NOW)
    before = as_dict(store.read_signal_table(spark, location))
    assert before[("A", D2)].price == 6.0 and before[("C", D2)].price == 5.0
    for replayed in (older, newer):
        apply_signal_batches(spark, replayed, location)
        assert as_dict(store.read_signal_table(spark, location)) == before
    apply_signal_batches(spark, newer.withColumn("batch_id", F.lit(6)), location)
    assert as_dict(store.read_signal_table(spark, location))[("A", D2)].price == 5.0


def test_audit_names_what_disagrees(spark):
    nan, row = float("nan"), lambda ticker, day, *values: (ticker, *values, day, None)
    buy, sell = (5.0, 10.0, 2.0, 1.0, 2.0, 1.0), (5.0, 80.0, 1.0, 2.0, 1.0, 2.0)
    stored = [row("A", D2, *buy), row("B", D2, *buy), row("C", D2, nan, *buy[1:]), row("D", D2, *buy), row("A", D1, *buy)]
    expected = [row("A", D2, 5.01, *buy[1:]), row("B", D2, *sell), row("C", D2, None, *buy[1:]), row("E", D2, *sell)]
    found = sig.audit_signals(*(spark.createDataFrame(rows, schemas.SIGNALS) for rows in (stored, expected))).collect()
    assert sorted(map(tuple, found)) == [
        ("B", D2, "changed", ["stoch_k", "macd_black", "macd_red", "nvi_black", "nvi_red"], "BUY", "SELL"),
        ("D", D2, "unsupported", [], "BUY", None),
        ("E", D2, "missing", [], None, "SELL"),
    ]


def test_failed_writes_leave_the_table_and_a_retry_keeps_history(spark):
    broken = table(spark).withColumn("price", F.when(F.col("ticker") == "A", F.raise_error(F.lit("made up"))).otherwise(1.0))
    location = new_location(spark, "test_failed")
    with pytest.raises(Exception, match="made up"):
        store.initialize_signal_table(spark, broken, location)
    assert not table_exists(spark, location)
    store.initialize_signal_table(spark, table(spark), location)
    before = as_dict(store.read_signal_table(spark, location))
    with pytest.raises(Exception, match="made up"):
        store.write_signal_dates(spark, broken, location)
    assert as_dict(store.read_signal_table(spark, location)) == before
    assert store.write_signal_dates(spark, table(spark), location)
    assert as_dict(store.read_signal_table(spark, location)) == before


@pytest.mark.parametrize("files_per_trigger", [1, 100])
def test_a_batch_may_be_spread_over_files(spark, tmp_path, files_per_trigger):
    rows, source = batches(spark), str(tmp_path / "batches")
    for ticker in sorted({row.ticker for row in rows.collect()}):
        rows.where(F.col("ticker") == ticker).orderBy(F.desc("batch_id")).coalesce(1).write.mode("append").parquet(source)
    location = new_location(spark, "test_spread")
    store.initialize_signal_table(spark, table(spark), location)
    start_signal_upsert(
        spark, source, location, new_location(spark, "test_ckpt"), files_per_trigger=files_per_trigger
    ).awaitTermination()
    assert as_dict(store.read_signal_table(spark, location)) == as_dict(sig.replay_signal_batches(table(spark), rows))


def test_restart_adds_only_the_missing_tickers(spark, sf0001):
    location = new_location(spark, "test_restart")

    def scan():
        run = new_location(spark, "test_run")
        paths = f"{sf0001}/instruments.parquet", f"{sf0001}/price_bars.parquet"
        return daily_signal_scan(spark, *paths, location, run, only_missing=True)

    full = as_dict(scan().table)
    assert len(full) > 3
    lost = sorted(key[0] for key in full)[:2]
    rest = store.read_signal_table(spark, location).where(~F.col("ticker").isin(lost))
    store.write_signal_dates(spark, rest, location)
    first = scan()
    assert sorted(row.ticker for row in first.records.collect()) == lost
    assert set(as_dict(first.table)) == set(full)
    again = scan()
    assert again.records.count() == 0 and as_dict(again.table) == as_dict(first.table)
