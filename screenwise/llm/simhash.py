"""Near-duplicates by SimHash, found by bit counts of fingerprint segments.

A fingerprint is embedded as the number of set bits in each of its 32 segments
of two bits. The Manhattan distance between two such vectors never exceeds the
number of differing bits, so it serves as a lower bound. The vectors are joined
on a grid: one half of the segments of a linked pair lies within ``distance //
2``, hence some cell is at most half of that from both. Whoever shares a cell
is compared exactly.

Equal fingerprints are one node. In a cell only as many links come out as keep
its groups connected, never all pairs. A cell with more than ``cell_rows``
fingerprints is dealt out in blocks, every two of which meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from screenwise.llm.components import components
from screenwise.llm.workers import frees_memory
from screenwise.session import new_location, ship_package

EVEN_BITS = 0x55555555
EDGES = "a long, b long"


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time; a text with fewer words is one shingle; without words the
    fingerprint is 0. A bit is set if over half of the shingles' XXH64 values
    have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[shingle_words - 1 :] or ends[-1:]
    set_bits = np.zeros(64, np.int64)
    for k in range(0, len(last), 65_536):
        hashes = [xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[k : k + 65_536], last[k : k + 65_536])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, row_key: str | None = None) -> DataFrame:
    """``doc_id``, the column ``row_key`` if named, and ``fingerprint`` (a long holding the 64 bits) of every row of ``docs``."""
    names = ["doc_id", *([row_key] if row_key else [])]
    ship_package(docs.sparkSession)

    @frees_memory
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch.column(len(names))]
            columns = [*batch.columns[:-1], pa.array(np.array(bits, np.uint64).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "fingerprint"])

    return docs.select(*[F.col(name).cast("long") for name in names], F.col("text").cast("string")).mapInArrow(
        hashed, ", ".join(f"{name} long" for name in [*names, "fingerprint"])
    )


def _ball(cell: Column, radius: int) -> Column:
    """The grid cells within ``radius`` steps of a vector of sixteen two-bit counts."""
    around = F.array(cell)
    for _ in range(radius):
        around = F.array_distinct(F.flatten(F.transform(around, _neighbours)))
    return around


def _neighbours(cell: Column) -> Column:
    """A cell and those one step away along an axis; counts go from 0 to 2."""
    count = lambda axis: F.shiftright(cell, 2 * axis).bitwiseAND(3)
    up = [F.when(count(axis) < 2, cell + (1 << 2 * axis)) for axis in range(16)]
    down = [F.when(count(axis) > 0, cell - (1 << 2 * axis)) for axis in range(16)]
    return F.array_compact(F.array(cell, *up, *down))


def _cells(nodes: DataFrame, distance: int) -> DataFrame:
    """``fingerprint`` with each ``cell`` of the grid it is listed in; the two halves have cells of their own."""
    counts = []
    for half in (0, 1):
        bits = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(0xFFFFFFFF)
        pairs = bits.bitwiseAND(EVEN_BITS) + F.shiftrightunsigned(bits, 1).bitwiseAND(EVEN_BITS)
        counts.append(pairs.alias(f"half{half}"))
    # two vectors within distance // 2 of each other have a cell halfway
    radius = (distance // 2 + 1) // 2
    halves = nodes.select("fingerprint", *counts)
    listed = [
        halves.select("fingerprint", F.explode(_ball(F.col(f"half{half}"), radius)).alias("cell")).withColumn(
            "cell", F.col("cell") * 2 + half
        )
        for half in (0, 1)
    ]
    return reduce(DataFrame.unionAll, listed)


def _spanning_links(bits: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``bits`` (positions), at most one less than there are."""
    links, left = [], np.arange(1, len(bits))
    queue = [0]
    while len(left) or queue:
        if not queue:
            queue, left = [int(left[0])], left[1:]
        at = queue.pop()
        near = np.bitwise_count(bits[left] ^ bits[at]) <= distance
        found = left[near].tolist()
        links += [(at, other) for other in found]
        queue += found
        left = left[~near]
    return links


def _links_by_cell(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each cell of rows sorted by cell (``cell, part, fingerprint``)."""
    held = np.empty((3, 0), np.int64)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        bits = rows[2].view(np.uint64)
        new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        starts, ends = np.concatenate([[0], new]), np.concatenate([new, [rows.shape[1]]])
        pairs = starts[ends - starts == 2]
        pairs = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= distance]
        links = [np.stack([rows[2][pairs], rows[2][pairs + 1]])]
        for start, end in zip(*(x[ends - starts > 2].tolist() for x in (starts, ends))):
            if found := _spanning_links(bits[start:end], distance):
                links.append(rows[2][start + np.array(found).T])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(links, axis=1)], names=["a", "b"])

    for batch in batches:
        if batch.num_rows:
            rows = np.concatenate([held, np.stack([np.asarray(column, np.int64) for column in batch.columns])], axis=1)
            open_from = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            cut = int(open_from[-1]) + 1 if len(open_from) else 0
            held = rows[:, cut:].copy()
            if cut:
                yield linked(rows[:, :cut])
    if held.shape[1]:
        yield linked(held)


def links(nodes: DataFrame, distance: int = 4, cell_rows: int = 50_000) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``fingerprint`` values within ``distance`` bits, directly or in steps."""
    ship_package(nodes.sparkSession)
    listed = _cells(nodes, distance)
    sizes = listed.groupBy("cell").count().where(F.col("count") > cell_rows)
    blocks = F.ceil(F.col("count") / cell_rows).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    met = F.transform(F.sequence(F.lit(0), blocks - 1), lambda x: F.least(x, own) * blocks + F.greatest(x, own))
    parts = F.when(F.col("count").isNull(), F.array(F.lit(0).cast("long"))).otherwise(met)
    dealt = listed.join(sizes, "cell", "left").select("cell", F.explode(parts).alias("part"), "fingerprint")
    return (
        dealt.repartition("cell", "part")
        .sortWithinPartitions("cell", "part")
        .mapInArrow(frees_memory(lambda batches: _links_by_cell(batches, distance)), EDGES)
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, row_key: str | None = None) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest document id reachable over links.
    Null and empty texts have fingerprint 0 and are linked like any other. Rows
    that repeat stay. A null id is never the smallest; a group with no other id
    has a null ``component_id``.

    ``row_key`` names a column of longs that tells all rows apart. The result
    then has it too, and ``component_key``: its value in the group's row with
    the smallest id, null ids last.
    """
    spark, location = docs.sparkSession, new_location(docs.sparkSession, "simhash")

    def written(rows: DataFrame, name: str) -> DataFrame:
        """A join of written rows can split a large group; one with an aggregate can't."""
        rows.write.parquet(f"{location}/{name}")
        return spark.read.parquet(f"{location}/{name}")

    prints = written(fingerprints(docs, shingle_words, row_key), "prints")
    rank = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", F.col(row_key).alias("key")) if row_key else F.col("doc_id")
    nodes = prints.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    roots = components(links(nodes, distance))
    grouped = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    grouped = written(grouped, "grouped")
    smallest = written(grouped.groupBy("root").agg(F.min("first").alias("smallest")), "smallest")
    named = prints.join(grouped.join(smallest, "root").select("fingerprint", "smallest"), "fingerprint")
    if not row_key:
        return named.select("doc_id", "fingerprint", F.col("smallest").alias("component_id"))
    component = F.col("smallest.doc_id").alias("component_id"), F.col("smallest.key").alias("component_key")
    return named.select("doc_id", row_key, "fingerprint", *component)
