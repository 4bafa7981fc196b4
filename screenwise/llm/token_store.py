"""Token ids of a corpus as compressed byte planes.

A store is a Parquet table written by Spark, with a row per chunk of whole
documents. The ids of a chunk, as unsigned 32-bit numbers, are cut into blocks
of a fixed number of ids. Each block is transposed into four planes, one for
each byte of an id, and each plane is compressed with zstandard: high bytes are
mostly equal and shrink to almost nothing. The columns beside the planes are
the chunk index: which documents a chunk holds, and how many ids each has. A
reader that needs a few documents reads the index first and then only their
chunks.

Chunks follow each other by ``(shard, chunk)`` in ascending order of document
id. Spark commits the table, so a lost executor leaves no half-written files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenwise.llm.pieces import tokenizer_memo
from screenwise.session import new_location, ship_package

BLOCK_IDS = 65_536
CHUNKS = pa.schema(
    [
        ("shard", pa.int32()),
        ("chunk", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("planes", pa.list_(pa.binary())),
    ]
)
CHUNKS_DDL = "shard int, chunk long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"


def to_planes(ids: bytes, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """The compressed byte planes of little-endian 32-bit ids: four for each block, lowest byte first."""
    pack = zstandard.ZstdCompressor(level=3).compress
    blocks = (ids[k : k + 4 * block_ids] for k in range(0, len(ids), 4 * block_ids))
    return [pack(plane.tobytes()) for block in blocks for plane in np.frombuffer(block, np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = (planes[k : k + 4] for k in range(0, len(planes), 4))
    return b"".join(np.stack([np.frombuffer(unpack(x), np.uint8) for x in block], axis=1).tobytes() for block in blocks)


def write_tokens(
    docs: DataFrame, location: str, tokenizer_json: bytes, end_id: int, chunk_ids: int = 1_000_000
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them as a new store at ``location``.

    Every document ends with ``end_id``; a null or empty text holds nothing
    else. Null document ids come first; rows with one id stand next to each
    other, ordered by text. A chunk is closed at ``chunk_ids`` ids or more.
    """
    ship_package(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, shard, chunk = tokenizer_memo(tokenizer_json), TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0

        def closed() -> pa.RecordBatch:
            lengths = [len(ids) // 4 for ids in encoded]
            row = (shard, chunk, sum(lengths), doc_ids, lengths, to_planes(b"".join(encoded)))
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, CHUNKS.types)], schema=CHUNKS)

        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), memo.encode_all(texts)):
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                size += len(encoded[-1]) // 4
                if size >= chunk_ids:
                    yield closed()
                    chunk, doc_ids, encoded, size = chunk + 1, [], [], 0
        if encoded:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, CHUNKS_DDL).write.parquet(location)


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it in the store. Only the
    totals of shards, one row for each file written, meet in a single task.
    """
    ship_package(spark)
    stored = spark.read.schema(CHUNKS_DDL).parquet(location)
    ahead = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda size, *by: F.coalesce(F.sum(size).over(ahead(*by)), F.lit(0))
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    shards = shards.select("shard", before("shard_ids", "shard").alias("shard_start"))
    chunks = stored.select("shard", "chunk", before("n_ids", "shard", "chunk").alias("chunk_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = from_planes(row["planes"]), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                parts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), *map(pa.array, (row["start"] + starts, row["lengths"], parts))],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    starts = chunks.join(shards, "shard").select("shard", "chunk", (F.col("shard_start") + F.col("chunk_start")).alias("start"))
    # once written, a few starts are known to be few, and the planes stay where they are
    index = new_location(spark, "chunk_starts")
    starts.write.parquet(index)
    starts = spark.read.parquet(index)
    placed = stored.join(starts, ["shard", "chunk"]).select("start", "doc_ids", "lengths", "planes")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
