"""Physical-plan properties: pushdown, pruning, shuffles and Python boundaries."""

import re

import pytest

from screenwise import jobs
from screenwise.operators import screens as scr
from screenwise.session import new_location
from screenwise.sources import signal_store as store


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["indicator_snapshot", "indicator_series", "daily_signal_scan", "resample_intraday_bars", "screen_dashboard",
     "index_pulse", "signal_transitions", "bar_quality_report"],
)
def test_no_row_at_a_time_python(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in text
    assert "ArrowEvalPython" not in text


def test_indicator_stage_keeps_partitioning(spark, sf0001):
    text = plan(jobs.indicator_snapshot(spark, sf0001))
    assert text.count("FlatMapGroupsInPandas") == 1
    above_stage = text.split("FlatMapGroupsInPandas")[0]
    assert "Exchange" not in above_stage
    assert "Window" in text.split("FlatMapGroupsInPandas")[1]


def test_bar_scan_pushes_interval_filter_and_prunes_columns(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        df = jobs.scan_daily_bars(spark, sf0001)
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(interval,1d)" in text
    assert "GreaterThanOrEqual(bar_ts" in text and "LessThan(bar_ts" in text
    narrow = jobs.index_daily_closes(spark, sf0001)
    assert "ingest_ts" not in narrow._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]


def test_snapshot_prunes_signal_partitions(spark, sf0001):
    location = new_location(spark, "plan_signals")
    store.initialize_signal_table(spark, jobs.scan_signals(spark, sf0001), location)
    snap = scr.latest_snapshot(store.read_signal_table(spark, location))
    snap.collect()
    text = snap._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in text and "subquery" in text.lower()


def test_top_k_is_planned_as_limit(spark, sf0001):
    text = plan(jobs.top_buy(spark, sf0001))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("name", ["scan_daily_bars", "resample_daily_bars", "index_daily_closes"])
def test_results_do_not_depend_on_session_time_zone(spark, sf0001, name):
    from compare import same_rows

    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [tuple(r) for r in getattr(jobs, name)(spark, sf0001).collect()]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        local = [tuple(r) for r in getattr(jobs, name)(spark, sf0001).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert same_rows(utc, local)[0]


@pytest.mark.parametrize(
    "name,partial",
    [("resample_intraday_bars", "partial_min_by"), ("dedupe_trades", "partial_min_by"),
     ("dedupe_bars", "partial_max_by"), ("index_daily_closes", "partial_max_by")],
)
def test_aggregations_combine_before_shuffle(spark, sf0001, name, partial):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert partial in text


def test_bars_meet_the_universe_by_broadcast_before_they_are_resolved(spark, sf001):
    """Neither a shuffle by symbol nor a sort of all bars; other tickers' bars are never shuffled."""
    text = plan(jobs.append_results(spark, sf001))
    assert "SortMergeJoin" not in text and "SortAggregate" not in text
    assert "hashpartitioning(symbol#" in text and not re.search(r"hashpartitioning\(symbol#\d+, \d+\)", text)
    assert text.index("HashAggregate(keys=[symbol#") < text.index("BroadcastHashJoin [symbol#")
