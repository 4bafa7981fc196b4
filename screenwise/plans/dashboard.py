"""Everything a dashboard page shows, written in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenwise.operators import indices as idx
from screenwise.operators import screens as scr
from screenwise.sources.schemas import SIGNALS

#: ``snapshot`` serves symbol search; ``health``, ``label`` and ``indices`` stand above and beside the picks.
PARTS = ("snapshot", "picks", "health", "label", "indices")


def write_dashboard(spark: SparkSession, signals: DataFrame, closes: DataFrame, catalog: DataFrame, location: str) -> DataFrame:
    """Write each of PARTS to a folder of its own in ``location`` (new or empty) and return the picks.

    The newest snapshot is read from the signal table once; all that is derived
    from it reads the written copy, so the parts belong to the same date.
    """
    scr.latest_snapshot(signals).write.parquet(f"{location}/snapshot")
    snapshot = spark.read.schema(SIGNALS).parquet(f"{location}/snapshot")
    picks = scr.screen_picks(snapshot)
    for name, part in (
        ("picks", picks),
        ("health", scr.market_health(snapshot)),
        ("label", scr.snapshot_label(snapshot)),
        ("indices", idx.index_pulse(idx.index_change(closes), catalog)),
    ):
        part.write.parquet(f"{location}/{name}")
    return picks
