"""Connected components of links, by shuffles only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.session import new_location


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Each round joins every node's larger neighbours to its smallest one, and
    then its smaller neighbours likewise, until all links lead to a root. The
    rounds needed grow with the logarithm of the longest chain. Every round is
    written to the shared scratch folder, so that no lineage builds up and a
    lost executor costs no earlier round.
    """
    spark, location = links.sparkSession, new_location(links.sparkSession, "components")

    def stored(links: DataFrame, round_no: int) -> tuple[DataFrame, tuple]:
        links.distinct().write.parquet(f"{location}/{round_no}")
        kept = spark.read.parquet(f"{location}/{round_no}")
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, state = stored(ordered, 0)
    before, round_no = None, 0
    while state != before:
        before, round_no = state, round_no + 1
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(smallest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        now, state = stored(smaller.unionAll(smallest.select("a", F.col("root").alias("b"))), round_no)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
