"""World index quotes: daily closes, day-over-day change and the display panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise.functions import text
from screenwise.functions.timecols import utc_date


def index_daily_closes(quotes: DataFrame) -> DataFrame:
    """Close per (symbol, UTC quote date): the price of the latest quote by quote_ts.

    Ties go to the higher quote_id. Arrival time is ignored, so a late quote
    counts on the day it was quoted. Repeated quote_ids count once.
    """
    unique = quotes.dropDuplicates(["quote_id"])
    valid = unique.where((F.col("price") > 0) & ~F.isnan("price"))
    return (
        valid.withColumn("quote_date", utc_date("quote_ts"))
        .groupBy("symbol", "quote_date")
        .agg(
            F.max_by("price", F.struct("quote_ts", "quote_id")).alias("close"),
            F.count(F.lit(1)).alias("quotes"),
        )
    )


def _with_prev(closes: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("quote_date")
    return closes.withColumn("prev_close", F.lag("close").over(w))


def index_daily_changes(closes: DataFrame) -> DataFrame:
    """Change from the preceding quoted day, for every day but each symbol's first."""
    changes = _with_prev(closes).where(F.col("prev_close").isNotNull())
    return changes.select(
        "symbol",
        "quote_date",
        "close",
        "prev_close",
        (F.lit(100.0) * (F.col("close") - F.col("prev_close")) / F.col("prev_close")).alias("change"),
    )


def scan_recent_quotes(closes: DataFrame, days: int = 2) -> DataFrame:
    """Each symbol's newest ``days`` daily closes with day_rank 1 = newest.

    A rank filter over a window plans as a per-partition group limit, so only
    the top rows per symbol are kept before the final window.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("quote_date").desc())
    ranked = closes.withColumn("day_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("day_rank") <= days).select("symbol", "quote_date", "close", "day_rank")


def index_change(closes: DataFrame) -> DataFrame:
    """Latest level and percent change from the previous quoted day (symbols with 2+ days)."""
    recent = scan_recent_quotes(closes, 2)
    pair = recent.groupBy("symbol").agg(
        F.max(F.when(F.col("day_rank") == 1, F.col("close"))).alias("price"),
        F.max(F.when(F.col("day_rank") == 2, F.col("close"))).alias("prev"),
    )
    return pair.where(F.col("prev").isNotNull()).select(
        "symbol",
        "price",
        (F.lit(100.0) * (F.col("price") - F.col("prev")) / F.col("prev")).alias("change"),
    )


def label_indices(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Display name and position from the catalog."""
    dim = catalog.select("symbol", "display_name", "position")
    return changes.join(dim, "symbol").select(
        F.col("display_name").alias("name"), "price", "change", "position"
    )


def index_pulse(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """The panel: name, price, change, their display strings and position."""
    labelled = label_indices(changes, catalog)
    return labelled.select(
        "name",
        "price",
        "change",
        text.thousands_2dp("price").alias("price_text"),
        text.percent_2dp("change").alias("change_text"),
        "position",
    )
