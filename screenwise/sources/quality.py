"""Bar quality report: how dirty each provider series is, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise import config
from screenwise.sources import bars as src_bars
from screenwise.sources.schemas import BAR_FIELDS


def bar_quality_report(raw: DataFrame) -> DataFrame:
    """Per (symbol, interval): raw rows, distinct bars, repeats, revisions and dirt counts.

    Three aggregations, each combining map-side before its shuffle: exact
    repeats collapse into counted distinct rows, distinct rows into value
    combinations per bar, combinations into one row per bar. A bar repeated
    very many times is thus reduced in every map task instead of being sent
    whole to one.
    """
    key = ["symbol", "interval", "bar_ts"]
    distinct_rows = raw.groupBy(*key, "fetched_at", *BAR_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    per_combo = distinct_rows.groupBy(*key, *BAR_FIELDS).agg(
        F.sum("n").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("fetched_at").alias("fetched_at"),
    )
    per_bar = per_combo.groupBy(*key).agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("combos"),
        F.max_by(F.struct(*BAR_FIELDS), F.col("fetched_at")).alias("latest"),
    )
    daily_as_of = src_bars.latest_daily_date(raw)
    intraday_as_of = src_bars.latest_intraday_ts(raw)
    in_window = (
        F.when(
            F.col("interval") == config.DAILY,
            src_bars.daily_window(src_bars.local_date(F.col("bar_ts")), daily_as_of),
        )
        .when(F.col("interval") == config.INTRADAY, src_bars.intraday_window(F.col("bar_ts"), intraday_as_of))
        .otherwise(F.lit(False))
    )
    complete = src_bars.is_complete("latest.")
    return per_bar.groupBy("symbol", "interval").agg(
        F.sum("raw_rows").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_bars"),
        (F.sum("raw_rows") - F.sum("distinct_rows")).cast("long").alias("repeated_rows"),
        F.count_if(F.col("combos") > 1).alias("revised_bars"),
        F.count_if(~complete).alias("incomplete_bars"),
        F.count_if(complete & (F.col("latest.adj_close") <= 0)).alias("zero_close_bars"),
        F.count_if(~in_window).alias("out_of_window_bars"),
        F.min("bar_ts").alias("first_bar_ts"),
        F.max("bar_ts").alias("last_bar_ts"),
    )
