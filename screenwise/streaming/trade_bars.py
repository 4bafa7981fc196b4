"""Streaming 15-minute bars from the trade feed, with a fixed lateness allowance.

A trade counts once, with the values of its copy of earliest arrival. It counts
toward its bucket when that arrival was at most ``allowance`` after the
bucket's end; otherwise it is kept as a late trade. Files may be delivered in
any order: a copy that turns out to be earlier replaces the one before it, and
the bars, late trades and emitted bars that it changes are corrected. So the
outcome depends only on which rows have been delivered.

State:

* ``ids``: where each trade stands and when that copy arrived, partitioned by
  blocks of trade numbers. A micro-batch reads the blocks of its own numbers.
* ``trades``: copies of trades with their status (counted, late or invalid), by
  bucket date. A copy counts until an earlier one comes; ``replaced`` lists those
  that no longer count. They are few, so no stored trade has to be shuffled for them.
* ``bars`` and ``late``: OHLCV per (symbol, bucket), and the late trades. Those of
  touched dates are built anew from the stored trades of these dates.
* ``emitted``: each bar as soon as the newest arrival passes its end plus the
  allowance. A correction puts the bar out again; without trades it withdraws it.

Tables of rows are also partitioned by micro-batch, and a micro-batch that runs
again overwrites its own. None reads more than the dates and numbers it touches.
As each has a cost of its own, it takes files by their size, not their number.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenwise import config
from screenwise.functions.timecols import MICROS_PER_15M, floor_15m, utc_date
from screenwise.operators import trades as trd
from screenwise.sources.partitioned import read_or_empty, read_partitions, rewrite_partitions, stream_source_path
from screenwise.sources.schemas import TRADES
from screenwise.streaming.change_log import changes, standing, write_epoch

STORED_TRADES = (
    "trade_id long, symbol string, ts timestamp, price double, quantity long, ingest_ts timestamp, "
    "bar_ts timestamp, status string, bucket_date date, epoch long"
)
LATE = (
    "trade_id long, symbol string, ts timestamp, price double, quantity long, ingest_ts timestamp, "
    "bar_ts timestamp, bucket_date date"
)
#: What the trade table holds of a trade besides its number.
PLACED = ("symbol", "ts", "price", "quantity", "ingest_ts", "bar_ts")
BAR_KEY = ["symbol", "bar_ts", "bucket_date"]
STORED_IDS = "trade_id long, arrived timestamp, symbol string, bar_ts timestamp, id_block long, epoch long"
#: Trade numbers to a partition of ``ids``.
ID_BLOCK = 1 << 20
#: Bytes of files that a micro-batch takes from a backlog.
BATCH_BYTES = 256 << 20
BARS = (
    "symbol string, bar_ts timestamp, open double, high double, low double, close double, "
    "volume long, trade_count long, bucket_date date"
)


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def ids_path(location: str) -> str:
    """Folder of the place and arrival of every trade's earliest copy."""
    return f"{location.rstrip('/')}/ids"


def trades_path(location: str) -> str:
    """Folder of trades with their status."""
    return f"{location.rstrip('/')}/trades"


def replaced_path(location: str) -> str:
    """Folder of the copies of trades that an earlier copy has replaced."""
    return f"{location.rstrip('/')}/replaced"


def bars_path(location: str) -> str:
    """Folder of the bar table."""
    return f"{location.rstrip('/')}/bars"


def late_path(location: str) -> str:
    """Folder of the late-trade side table."""
    return f"{location.rstrip('/')}/late"


def arrivals_path(location: str) -> str:
    """Folder of the newest arrival time in each micro-batch, re-sends included."""
    return f"{location.rstrip('/')}/arrivals"


def emitted_path(location: str) -> str:
    """Folder of emitted bars and their corrections."""
    return f"{location.rstrip('/')}/emitted"


def classify(trades: DataFrame, allowance_minutes: int) -> DataFrame:
    """Earliest copy per trade with its bucket and status: counted, late or invalid."""
    first = trd.dedupe_trades(trades)
    bucket_end_us = F.unix_micros(floor_15m("ts")) + F.lit(MICROS_PER_15M)
    on_time = F.unix_micros("ingest_ts") <= bucket_end_us + F.lit(allowance_minutes * 60_000_000)
    valid = (F.col("price") > 0) & (F.col("quantity") > 0) & ~F.isnan("price")
    status = F.when(~F.coalesce(valid, F.lit(False)), "invalid").when(on_time, "counted").otherwise("late")
    return first.select(
        *trd.TRADE_COLUMNS,
        floor_15m("ts").alias("bar_ts"),
        status.alias("status"),
        utc_date(floor_15m("ts")).alias("bucket_date"),
    )


def apply_trades(spark: SparkSession, rows: DataFrame, epoch: int, location: str, allowance_minutes: int) -> None:
    """Apply one micro-batch of trade messages to the state tables.

    What the batch changes is computed and written once; the other tables are
    brought up to date from that write.
    """
    blocks, now = rows.agg(F.collect_set(_id_block()), F.unix_micros(F.max("ingest_ts"))).first()
    known = read_or_empty(spark, ids_path(location), _schema(spark, STORED_IDS))
    known = known.where(F.col("id_block").isin(blocks) & (F.col("epoch") < epoch))
    known = known.withColumn("ingest_ts", F.col("arrived"))
    place = F.struct(*[F.col(name) if name in known.columns else F.lit(None).alias(name) for name in PLACED])
    known = known.groupBy("trade_id").agg(F.min_by(place, "arrived").alias("old"), F.min("arrived").alias("arrived"))
    write_epoch(_changes(classify(rows, allowance_minutes), known), trades_path(location), "bucket_date", epoch)

    stored = read_or_empty(spark, trades_path(location), _schema(spark, STORED_TRADES))
    mine = stored.where(F.col("epoch") == epoch)
    write_epoch(mine.where("status = 'replaced'").drop("epoch"), replaced_path(location), "bucket_date", epoch)
    placed = mine.where("status != 'replaced'").select(
        "trade_id", F.col("ingest_ts").alias("arrived"), "symbol", "bar_ts", _id_block().alias("id_block")
    )
    write_epoch(placed, ids_path(location), "id_block", epoch)
    arrivals = spark.createDataFrame([(now,)], "newest long")
    arrivals.write.mode("overwrite").parquet(f"{arrivals_path(location)}/epoch={epoch}")
    dates = [row.bucket_date for row in mine.select("bucket_date").distinct().collect()]  # bounded by the calendar
    if dates:
        _rebuild(spark, stored, dates, location)
    _emit(spark, dates, location, epoch, allowance_minutes)


def _id_block() -> Column:
    return F.expr(f"trade_id div {ID_BLOCK}")


def _changes(new: DataFrame, known: DataFrame) -> DataFrame:
    """Trades that are new or whose earliest copy has only come now, and the copies that these replace."""
    both = new.join(known, "trade_id", "left").where("arrived IS NULL OR ingest_ts < arrived")
    status = F.struct(F.col("status"), F.struct(*PLACED).alias("row"))
    places = F.array(status, F.struct(F.lit("replaced").alias("status"), F.col("old").alias("row")))
    each = both.select("trade_id", F.explode(places).alias("place")).where("place.row IS NOT NULL")
    placed = each.select("trade_id", "place.row.*", "place.status")
    return placed.withColumn("bucket_date", utc_date("bar_ts"))


def _rebuild(spark: SparkSession, stored: DataFrame, dates: list[dt.date], location: str) -> None:
    """Build the bars and late trades of the dates that this micro-batch touched anew."""
    replaced = read_or_empty(spark, replaced_path(location), stored.schema)
    copies, gone = (rows.where(F.col("bucket_date").isin(dates)) for rows in (stored.where("status != 'replaced'"), replaced))
    current = copies.join(gone, ["trade_id", "ingest_ts"], "left_anti")
    bars = trd.resample_counted(current.where("status = 'counted'")).withColumn("bucket_date", utc_date("bar_ts"))
    late = current.where("status = 'late'").select(*_schema(spark, LATE).names)
    for path, rows in ((bars_path, bars), (late_path, late)):
        rewrite_partitions(spark, rows, path(location), "bucket_date", replaced=dates)


def _emit(spark: SparkSession, dates: list[dt.date], location: str, epoch: int, allowance_minutes: int) -> None:
    """Put out the bars whose allowance has passed, as far as they differ from what was put out before."""
    arrivals = spark.read.schema("newest long, epoch long").parquet(arrivals_path(location))
    before, now = arrivals.select(
        F.max(F.when(F.col("epoch") < epoch, F.col("newest"))), F.max(F.when(F.col("epoch") <= epoch, F.col("newest")))
    ).first()
    if now is None:
        return
    wait = MICROS_PER_15M + allowance_minutes * 60_000_000
    passed = [F.timestamp_micros(F.lit(at - wait)) for at in (now if before is None else before, now)]
    near = F.col("bucket_date").isin(dates) | F.col("bucket_date").between(*map(utc_date, passed))
    bars = read_partitions(spark, bars_path(location), _schema(spark, BARS)).where(near)
    due = bars.where(F.col("bar_ts") <= passed[1])
    log = emitted_log(spark, location).where(near & (F.col("epoch") < epoch))
    write_epoch(changes(due, standing(log, BAR_KEY, "trade_count"), BAR_KEY), emitted_path(location), "bucket_date", epoch)


def read_bars(spark: SparkSession, location: str) -> DataFrame:
    """The bar table: one row per (symbol, bar_ts) with counted trades."""
    bars = read_partitions(spark, bars_path(location), _schema(spark, BARS))
    return bars.drop("bucket_date")


def late_trades(spark: SparkSession, location: str) -> DataFrame:
    """The side table of late trades."""
    late = read_partitions(spark, late_path(location), _schema(spark, LATE))
    return late.select(*trd.TRADE_COLUMNS, "bar_ts")


def emitted_log(spark: SparkSession, location: str) -> DataFrame:
    """All versions of emitted bars, with the micro-batch that put them out; nulls withdraw a bar."""
    return read_or_empty(spark, emitted_path(location), _schema(spark, BARS + ", epoch long"))


def emitted_bars(spark: SparkSession, location: str) -> DataFrame:
    """Bars emitted so far as last corrected, with the micro-batch that put them out."""
    return standing(emitted_log(spark, location), BAR_KEY, "trade_count").drop("bucket_date")


def start_trade_bars(
    spark: SparkSession,
    trades_source: str,
    location: str,
    checkpoint: str,
    allowance_minutes: int = config.LATE_TRADE_ALLOWANCE_MINUTES,
    available_now: bool = True,
    processing_time: str = "1 minute",
    batch_bytes: int = BATCH_BYTES,
    then: Callable[[SparkSession, int], None] | None = None,
) -> StreamingQuery:
    """Start the trade-bar stream from ``trades_source`` (files in any order).

    ``then`` is called with the session and number of each micro-batch after it was applied.
    """

    def apply(rows: DataFrame, epoch: int) -> None:
        apply_trades(rows.sparkSession, rows, epoch, location, allowance_minutes)
        if then is not None:
            then(rows.sparkSession, epoch)

    source = (
        spark.readStream.schema(TRADES)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(stream_source_path(spark, trades_source))
    )
    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
