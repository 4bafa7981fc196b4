"""Streaming world-index panel.

State is the table of daily closes, partitioned by quote date. Each
micro-batch reduces its quotes to a candidate close per (symbol, UTC date) —
the quote with the latest (quote_ts, quote_id) — and merges it with the stored
close of the touched dates by the same rule. That merge is idempotent, so a
repeated quote or a replayed micro-batch changes nothing, and a late quote
replaces the close of its own day when it is the last one quoted. The panel
(one row per cataloged index) is rebuilt from the closes after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenwise import config
from screenwise.functions.timecols import utc_date
from screenwise.operators import indices as idx
from screenwise.sources.partitioned import read_partitions, rewrite_partitions, stream_source_path
from screenwise.sources.schemas import INDEX_QUOTES

CLOSES_SCHEMA = "symbol string, close double, close_ts timestamp, close_id long, quote_date date"


def closes_path(location: str) -> str:
    """Folder of the daily-close state table."""
    return f"{location.rstrip('/')}/closes"


def panel_path(location: str) -> str:
    """Folder of the published panels."""
    return f"{location.rstrip('/')}/panel"


def _candidates(quotes: DataFrame) -> DataFrame:
    valid = quotes.where((F.col("price") > 0) & ~F.isnan("price"))
    best = F.max_by(F.struct("price", "quote_ts", "quote_id"), F.struct("quote_ts", "quote_id")).alias("b")
    return (
        valid.withColumn("quote_date", utc_date("quote_ts"))
        .groupBy("symbol", "quote_date")
        .agg(best)
        .select("symbol", F.col("b.price").alias("close"), F.col("b.quote_ts").alias("close_ts"),
                F.col("b.quote_id").alias("close_id"), "quote_date")
    )


def _merge(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    rows = existing.unionByName(fresh)
    best = F.max_by(F.struct("close", "close_ts", "close_id"), F.struct("close_ts", "close_id")).alias("b")
    return rows.groupBy("symbol", "quote_date").agg(best).select(
        "symbol", "b.close", "b.close_ts", "b.close_id", "quote_date"
    )


def read_closes(spark: SparkSession, location: str) -> DataFrame:
    """The daily-close state table (empty before the first batch)."""
    return read_partitions(spark, closes_path(location), spark.createDataFrame([], CLOSES_SCHEMA).schema)


def apply_quotes(spark: SparkSession, quotes: DataFrame, catalog: DataFrame, location: str, epoch: int) -> None:
    """Merge one micro-batch of quotes and publish the panel as of this batch.

    Each batch's panel goes to its own ``epoch=<n>`` folder; a replayed batch
    writes it anew, so a write that was cut short doesn't stay.
    """
    fresh = _candidates(quotes)
    existing = read_closes(spark, location).join(fresh.select("quote_date").distinct(), "quote_date", "left_semi")
    rewrite_partitions(spark, _merge(existing, fresh), closes_path(location), "quote_date")
    target = f"{panel_path(location)}/epoch={epoch}"
    closes = read_closes(spark, location).select("symbol", "quote_date", "close")
    panel = idx.label_indices(idx.index_change(closes), catalog)
    panel.write.mode("overwrite").parquet(target)


def read_panel(spark: SparkSession, location: str) -> DataFrame:
    """The newest published panel: name, price, change, position."""
    panels = spark.read.parquet(panel_path(location))
    newest = panels.select(F.max("epoch")).scalar()
    return panels.where(F.col("epoch") == newest).select("name", "price", "change", "position")


def start_index_panel(
    spark: SparkSession,
    quotes_path: str,
    catalog: DataFrame,
    location: str,
    checkpoint: str,
    available_now: bool = True,
    refresh_seconds: int = config.INDEX_REFRESH_SECONDS,
    files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Keep the panel at ``location``/panel current; refreshes every ``refresh_seconds``."""
    source = (
        spark.readStream.schema(INDEX_QUOTES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(stream_source_path(spark, quotes_path))
    )
    cat = catalog.select("symbol", "display_name", "position")
    writer = source.writeStream.foreachBatch(
        lambda df, epoch: apply_quotes(df.sparkSession, df, cat, location, epoch)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{refresh_seconds} seconds")
    return writer.start()
