"""Merging signal records into the dated signal table.

The key is (ticker, trade_date). A merge replaces a matching row entirely,
NULLs included, and stamps ``updated_at``; new keys are inserted; other rows
keep every value. Re-applying the same batch gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.functions.rounding import nan_to_null
from screenwise.functions.timecols import ts_literal
from screenwise.sources.schemas import METRIC_COLUMNS
from screenwise.sources.signal_store import SIGNAL_COLUMNS, conform_signals

KEY = ("ticker", "trade_date")


def _now(now: dt.datetime | str | Column | None) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    return ts_literal(now)


def signal_batch(batches: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Rows of one batch (default: the highest batch_id), repeats counted once."""
    chosen = batches.select(F.max("batch_id")).scalar() if batch_id is None else F.lit(batch_id)
    return batches.where(F.col("batch_id") == chosen).dropDuplicates(["ticker", "trade_date"])


def upsert_signals(target: DataFrame, batch: DataFrame, now=None) -> DataFrame:
    """Merge one batch of records into the signal table on (ticker, trade_date)."""
    records = (
        batch.select("ticker", *METRIC_COLUMNS, "trade_date")
        .dropDuplicates(list(KEY))
        .withColumn("updated_at", _now(now))
    )
    kept = target.join(records.select(*KEY), list(KEY), "left_anti")
    return conform_signals(kept.unionByName(records.select(*SIGNAL_COLUMNS)))


def touched_dates(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``target`` on the trade dates a batch writes to (for partition rewrites)."""
    return target.join(batch.select("trade_date").distinct(), "trade_date", "left_semi")


def latest_per_key(batches: DataFrame, after_batch_id: Column | int | None = None) -> DataFrame:
    """The final record of each key when batches apply in batch_id order.

    Each batch replaces its keys entirely, so the last batch touching a key
    decides it, stamped with that batch's ``emitted_at``. One aggregation
    replaces a loop over batches.
    """
    rows = batches
    if after_batch_id is not None:
        rows = rows.where(F.col("batch_id") > after_batch_id)
    last = F.max_by(F.struct("batch_id", *METRIC_COLUMNS, "emitted_at"), F.col("batch_id")).alias("b")
    return rows.groupBy(*KEY).agg(last).select(
        "ticker",
        *[F.col(f"b.{m}").alias(m) for m in METRIC_COLUMNS],
        "trade_date",
        F.col("b.emitted_at").alias("updated_at"),
        F.col("b.batch_id").alias("batch_id"),
    )


def replay_signal_batches(target: DataFrame, batches: DataFrame) -> DataFrame:
    """Apply every batch, in ascending batch_id, to the table (each batch once)."""
    final = conform_signals(latest_per_key(batches))
    kept = target.join(final.select(*KEY), list(KEY), "left_anti")
    return conform_signals(kept.unionByName(final))


def audit_signals(stored: DataFrame, expected: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Records on which the signal table and records computed anew disagree, on the dates that both have.

    ``problem`` is ``missing`` (not stored), ``unsupported`` (only stored) or
    ``changed``, with the names of the ``differing`` metrics. Numbers within
    ``tolerance`` agree, so that rounding of the last digit doesn't count.
    """
    from screenwise.operators.screens import side_column

    def record(rows: DataFrame, other: DataFrame, name: str) -> DataFrame:
        values = [nan_to_null(metric).alias(metric) for metric in METRIC_COLUMNS]
        common = rows.join(other.select("trade_date").distinct(), "trade_date", "left_semi").select(*KEY, *values)
        return common.select(*KEY, F.struct(*METRIC_COLUMNS, side_column().alias("side")).alias(name))

    both = record(stored, expected, "stored").join(record(expected, stored, "expected"), list(KEY), "full")

    def differs(metric: str) -> Column:
        old, new = F.col(f"stored.{metric}"), F.col(f"expected.{metric}")
        return ~old.eqNullSafe(new) & F.coalesce(F.abs(old - new) > tolerance, F.lit(True))

    each = F.array_compact(F.array(*[F.when(differs(metric), metric) for metric in METRIC_COLUMNS]))
    problem = F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "unsupported").when(F.size(each) > 0, "changed")
    found = both.withColumn("problem", problem).where("problem IS NOT NULL")
    differing = F.when(F.col("problem") == "changed", each).otherwise(F.array().cast("array<string>"))
    return found.select(
        *KEY, "problem", differing.alias("differing"), F.col("stored.side").alias("stored_side"), F.col("expected.side").alias("expected_side")
    )
