"""Nearest neighbours by multi-index hashing.

Vectors are turned by a learned rotation and cut to the signs of their
components, a code of one bit each. Codes are listed once for each of their
eight substrings. Two codes that differ in at most ``radius`` bits agree up to
an eighth of that in at least one substring, so a query that visits all
buckets that near in every substring meets every code within the radius. Those
are ranked by the cosine of the original vectors, in double precision.

Equal vectors are searched once. Buckets are dealt out in blocks of bounded
size, and a task returns only the best of each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.session import new_location, ship_package

SUBSTRINGS = 8


def learn_rotation(vectors: np.ndarray, bits: int = 64, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """A centre and a projection whose signs keep near vectors near: principal axes, turned to lose least by rounding."""
    centre = vectors.mean(axis=0)
    moved = vectors - centre
    axes = np.linalg.eigh(moved.T @ moved)[1][:, ::-1]
    random = np.random.default_rng(0)
    axes = np.concatenate([axes, random.normal(size=(len(axes), max(0, bits - len(axes))))], axis=1)[:, :bits]
    projected = moved @ axes
    turn = np.linalg.qr(random.normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return centre, axes @ turn


def probes(radius: int) -> list[list[int]]:
    """What to flip in each of the eight substrings so that every code within ``radius`` bits is met."""
    flips = [sum(1 << bit for bit in bits) for n in range(9) for bits in combinations(range(8), n)]
    least, more = divmod(radius, SUBSTRINGS)
    reach = [least if k <= more else least - 1 for k in range(SUBSTRINGS)]
    return [[flip for flip in flips if flip.bit_count() <= most] for most in reach]


def _best(queries: tuple, items: tuple, radius: int, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, item ids and cosines of the ``k`` items nearest to each query among those within ``radius`` bits."""
    ids, codes, vectors = items
    for query, code, vector in zip(*queries):
        within = np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
        if len(within):
            cosines = (vectors[within] * vector).sum(axis=1)
            if len(within) > k:
                keep = np.flatnonzero(cosines >= np.partition(cosines, -k)[-k])
                keep = keep[np.lexsort((ids[within[keep]], -cosines[keep]))][:k]
                within, cosines = within[keep], cosines[keep]
            yield np.full(len(within), query), ids[within], cosines


def _search(queries: DataFrame, items: DataFrame, radius: int, k: int, block_rows: int) -> DataFrame:
    """``query, item, cosine``: the ``k`` best items within ``radius`` bits of each query (both ``id, code, vector``)."""
    flips = probes(radius)
    sizes = [frame.count() for frame in (queries, items)]
    a, b = (max(1, ceil(size / 256 / block_rows)) for size in sizes)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda k: F.shiftrightunsigned("code", 8 * k).bitwiseAND(255).cast("int")

    def listed(k: int, buckets: Column) -> Column:
        return F.transform(buckets, lambda bucket: F.struct(F.lit(k).alias("substring"), bucket.alias("bucket")))

    def asked_for(k: int) -> Column:
        return F.transform(F.array(*map(F.lit, flips[k])), lambda flip: flip.bitwiseXOR(own(k)))

    everywhere = lambda buckets: F.explode(F.concat(*[listed(k, buckets(k)) for k in range(SUBSTRINGS) if flips[k]])).alias("at")
    asked = queries.select("*", everywhere(asked_for))
    kept = items.select("*", everywhere(lambda k: F.array(own(k))))
    both = asked.select("at.*", block(a).alias("a"), every(b).alias("b"), F.lit(True).alias("query"), "id", "code", "vector").unionAll(
        kept.select("at.*", every(a).alias("a"), block(b).alias("b"), F.lit(False).alias("query"), "id", "code", "vector")
    )

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        now = None

        def ranked() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks()
            asks = rows["query"].to_numpy()
            sides = []
            for side in (asks, ~asks):
                part = rows.filter(pa.array(side))
                vectors = part["vector"].combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1) if part.num_rows else None
                sides.append((part["id"].to_numpy(), part["code"].to_numpy().view(np.uint64), vectors))
            if all(len(side[0]) for side in sides):
                found = list(_best(*sides, radius, k))
                if found:
                    columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
                    yield pa.RecordBatch.from_arrays(columns, names=["query", "item", "cosine"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(n).to_numpy() for n in range(4)])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(starts, starts[1:]):
                if held and tuple(keys[:, start]) != now:
                    yield from ranked()
                    held = []
                now = tuple(keys[:, start])
                held.append(batch.slice(start, end - start))
        if held:
            yield from ranked()

    keys = ("substring", "bucket", "a", "b")
    found = both.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(nearest, "query long, item long, cosine double")
    found = found.groupBy("query", "item").agg(F.max("cosine").alias("cosine"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("cosine"), "item"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, radius: int = 30, sample: int = 20_000, block_rows: int = 4_000
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest vectors found for each query, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` has a ``vec_id``
    column with some of these ids. The rotation is learned from at most
    ``sample`` vectors; all are indexed. A query that finds fewer than ``k``
    within ``radius`` bits is compared with all vectors. Ties go to the smaller
    id. Null, zero and non-finite vectors and null ids take no part; rows that
    repeat an id with the same vector count once.
    """
    spark, location = vectors.sparkSession, new_location(vectors.sparkSession, "hamming")
    ship_package(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = whole.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()

    # of equal vectors, the first k + 1 ids can be among the nearest of one of them
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    firsts = usable.withColumn("place", place).where(F.col("place") <= k + 1)
    members = firsts.groupBy("vector").agg(F.min("vec_id").alias("id"), F.array_sort(F.collect_list("vec_id")).alias("members"))
    members.write.parquet(f"{location}/distinct")
    distinct = spark.read.parquet(f"{location}/distinct")
    learned = distinct.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toPandas()["vector"]
    if not len(learned):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    unit = np.stack(learned.to_list())
    centre, projection = learn_rotation(unit / np.linalg.norm(unit, axis=1, keepdims=True))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
                codes = np.packbits((rows - centre) @ projection > 0, axis=1, bitorder="little").view(np.int64)[:, 0]
                kept = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], np.int32), rows.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes), kept], names=["id", "code", "vector"])

    distinct.select("id", "vector").mapInArrow(encode, "id long, code long, vector array<double>").write.parquet(f"{location}/coded")
    coded = spark.read.parquet(f"{location}/coded")
    asking = usable.join(queries.select("vec_id").distinct(), "vec_id").join(distinct.select("vector", "id"), "vector")
    asking.select("vec_id", "id").write.parquet(f"{location}/queries")
    asking = spark.read.parquet(f"{location}/queries")
    searched = coded.join(asking.select("id").distinct(), "id").select("id", "code", "vector")
    _search(searched, coded, radius, k + 1, block_rows).write.parquet(f"{location}/near")
    near = spark.read.parquet(f"{location}/near")
    counted = near.join(distinct.select(F.col("id").alias("item"), F.size("members").alias("n")), "item")
    enough = counted.groupBy("query").agg(F.sum("n").alias("n")).where(F.col("n") > k).select(F.col("query").alias("id"))
    lacking = searched.join(enough, "id", "left_anti")
    if not lacking.isEmpty():
        _search(lacking, coded, 64, k + 1, block_rows).write.parquet(f"{location}/near", mode="append")
        near = spark.read.parquet(f"{location}/near").distinct()
    expanded = near.join(distinct.select(F.col("id").alias("item"), F.explode("members").alias("member")), "item")
    pairs = asking.join(expanded, asking["id"] == expanded["query"]).where("member <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
    scored = pairs.select(F.col("vec_id").alias("query_id"), F.col("member").alias("vec_id"), F.col("cosine").alias("score"))
    return scored.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)
