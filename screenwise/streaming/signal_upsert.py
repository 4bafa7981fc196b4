"""Streaming merge of arriving signal batches into the signal table.

Every stored row keeps the id of the batch it came from. Each micro-batch is
reduced to the last record per key and replaces rows of older batches on the
trade dates it touches. The result doesn't depend on how batches are spread
over files and micro-batches, and replaying one changes nothing. Rows of a scan
bear the id of the newest batch applied before it, so that no replay undoes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenwise.operators import signals as sig
from screenwise.sources import signal_store as store
from screenwise.sources.partitioned import stream_source_path
from screenwise.sources.schemas import SIGNAL_BATCHES


def apply_signal_batches(spark: SparkSession, rows: DataFrame, location: str) -> bool:
    """Merge rows of signal batches into the table at ``location``; the highest batch id of a key wins."""
    final = sig.latest_per_key(rows)
    touched = sig.touched_dates(store.read_stored_signals(spark, location), final)
    both = touched.withColumn("stored", F.lit(1)).unionByName(final.withColumn("stored", F.lit(0)))
    values = [name for name in final.columns if name not in sig.KEY]
    rank = F.struct(F.coalesce("batch_id", F.lit(-1)), "stored")
    merged = both.groupBy(*sig.KEY).agg(F.max_by(F.struct(*values), rank).alias("last")).select(*sig.KEY, "last.*")
    return store.write_signal_dates(spark, merged, location)


def start_signal_upsert(
    spark: SparkSession,
    batches_path: str,
    location: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Start the stream from ``batches_path`` (Parquet files, one or more per batch)."""
    source = (
        spark.readStream.schema(SIGNAL_BATCHES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(stream_source_path(spark, batches_path))
    )
    writer = source.writeStream.foreachBatch(
        lambda df, _epoch: apply_signal_batches(df.sparkSession, df, location)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
