"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INSTRUMENTS = _schema(
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("industry", StringType()),
    ("series", StringType()),
    ("isin_code", StringType()),
    ("listed_on", DateType()),
)

LISTING_SNAPSHOTS = _schema(
    ("snapshot_date", DateType()),
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("industry", StringType()),
    ("series", StringType()),
    ("isin_code", StringType()),
)

PRICE_BARS = _schema(
    ("symbol", StringType()),
    ("interval", StringType()),
    ("bar_ts", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("fetched_at", TimestampType()),
)

TRADES = _schema(
    ("trade_id", LongType()),
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("price", DoubleType()),
    ("quantity", LongType()),
    ("ingest_ts", TimestampType()),
)

INDEX_CATALOG = _schema(
    ("symbol", StringType()),
    ("display_name", StringType()),
    ("region", StringType()),
    ("position", IntegerType()),
)

INDEX_QUOTES = _schema(
    ("quote_id", LongType()),
    ("symbol", StringType()),
    ("quote_ts", TimestampType()),
    ("price", DoubleType()),
    ("ingest_ts", TimestampType()),
)

METRIC_COLUMNS = ("price", "stoch_k", "macd_black", "macd_red", "nvi_black", "nvi_red")

SIGNALS = _schema(
    ("ticker", StringType()),
    *[(m, DoubleType()) for m in METRIC_COLUMNS],
    ("trade_date", DateType()),
    ("updated_at", TimestampType()),
)

SIGNAL_BATCHES = _schema(
    ("batch_id", LongType()),
    ("ticker", StringType()),
    *[(m, DoubleType()) for m in METRIC_COLUMNS],
    ("trade_date", DateType()),
    ("emitted_at", TimestampType()),
)

BAR_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")

BAR_DOWNLOADS = _schema(
    ("download_id", LongType()),
    ("interval", StringType()),
    ("bar_ts", TimestampType()),
    ("fetched_at", TimestampType()),
    ("tickers", ArrayType(StringType())),
    *[(name, ArrayType(PRICE_BARS[name].dataType)) for name in BAR_FIELDS],
)

TABLES = {
    "instruments": INSTRUMENTS,
    "listing_snapshots": LISTING_SNAPSHOTS,
    "price_bars": PRICE_BARS,
    "bar_downloads": BAR_DOWNLOADS,
    "trades": TRADES,
    "index_catalog": INDEX_CATALOG,
    "index_quotes": INDEX_QUOTES,
    "signal_history": SIGNALS,
    "signal_batches": SIGNAL_BATCHES,
}

RUN_SUMMARY = _schema(
    ("symbols", LongType()),
    ("daily_usable", LongType()),
    ("intraday_usable", LongType()),
    ("quarantined", LongType()),
    ("records", LongType()),
    ("written", BooleanType()),
)
