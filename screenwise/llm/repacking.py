"""Packing tokenized documents into as few training sequences as possible, with a proof of how few those are.

Each task packs its own documents by best-fit decreasing and compares the
number of sequences with a lower bound from dual feasible functions. Where the
two agree, no other packing of those documents needs fewer. Where there is a
gap, the documents of all sequences with room are exchanged with those of other
tasks and packed again; elsewhere only those of sequences that are an eighth
empty, as they may fit together with what other tasks have left over. This
goes on until the bound over all documents is reached or nothing more is won.

Groups that exchange documents hold a bounded number of tokens. Every round is
written to the shared scratch folder, so a lost executor costs no earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.llm.packing import best_fit
from screenwise.llm.pieces import tokenizer_memo
from screenwise.session import new_location, ship_package

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("moves", pa.bool_()),
    ]
)
PIECES_DDL = "doc_id long, piece long, start long, length long, ids binary, sequence_id long, offset long, moves boolean"
#: A sequence with this part of it empty may take documents from other tasks.
LOOSE = 1 / 8


def fewest_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no packing can go below; ``counts[n]`` pieces have ``n`` tokens, the last index is the capacity.

    A dual feasible function maps lengths so that what fits into one sequence
    still does; the mapped total then is a bound too. One kind counts pieces
    that leave less than ``t`` tokens as whole sequences and those below ``t``
    as nothing. The other rounds lengths to multiples of 1/k.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    least = np.arange(1, capacity // 2 + 1)
    whole = (number[-1] - number[capacity - least]) * capacity
    best = (whole + tokens[capacity - least] - tokens[least - 1]).max(initial=tokens[-1])
    bound = -(-int(best) // capacity)
    for k in range(1, 33):
        parts = (k + 1) * lengths
        rounded = np.where(parts % capacity == 0, k * lengths, capacity * (parts // capacity))
        bound = max(bound, -(-int((counts * rounded).sum()) // (k * capacity)))
    return bound


def place(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, and whether it should be exchanged with other tasks."""
    if not lengths:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    placed, count = best_fit(lengths, capacity)
    sequence, offset = np.array(placed).T
    room = capacity - np.bincount(sequence, lengths, minlength=count)
    certified = count == fewest_sequences(np.bincount(lengths, minlength=capacity + 1))
    return sequence, offset, room[sequence] >= (capacity * LOOSE if certified else 1)


def _pack_first(docs: DataFrame, tokenizer_json: bytes, end: bytes, capacity: int, block_tokens: int) -> DataFrame:
    """Every task's documents tokenized, cut and packed, a block at a time."""

    def packed(block: list[tuple[int | None, bytes]], first: int) -> tuple[pa.RecordBatch, int]:
        cuts = [(doc_id, k, ids[4 * k * capacity :][: 4 * capacity]) for doc_id, ids in block for k in range(-(-len(ids) // (4 * capacity)))]
        doc_ids, numbers, ids = zip(*cuts)
        lengths = [len(x) // 4 for x in ids]
        sequence, offset, moves = place(lengths, capacity)
        numbers = np.array(numbers)
        columns = [doc_ids, numbers, numbers * capacity, lengths, ids, first + sequence, offset, moves]
        batch = pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, PIECES.types)], schema=PIECES)
        return batch, first + int(sequence.max()) + 1

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = tokenizer_memo(tokenizer_json)
        block, tokens, first = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), memo.encode_all(texts)):
                block.append((doc_id, ids + end))
                tokens += len(block[-1][1]) // 4
                if tokens >= block_tokens:
                    out, first = packed(block, first)
                    yield out
                    block, tokens = [], 0
        if block:
            yield packed(block, first)[0]

    return docs.select("doc_id", "text").mapInArrow(pack_task, PIECES_DDL)


def _pack_again(moved: DataFrame, groups: int, first: int, capacity: int) -> DataFrame:
    """Pieces dealt into ``groups`` by their sequence, and packed anew in each; ``first`` is above all sequences so far."""

    def pack_group(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        sequence, offset, moves = place(pieces["length"].to_pylist(), capacity)
        own = pieces.select(PIECES.names[:5]).combine_chunks()
        start = first + (key[0].as_py() << 32)
        for name, column in (("sequence_id", start + sequence), ("offset", offset), ("moves", moves)):
            own = own.append_column(name, pa.array(column))
        return own.cast(PIECES)

    dealt = moved.withColumn("group", F.expr(f"pmod(xxhash64(sequence_id), {groups})"))
    return dealt.groupBy("group").applyInArrow(pack_group, PIECES_DDL)


def pack(docs: DataFrame, tokenizer_json: bytes, end_id: int, capacity: int = 4096, block_tokens: int = 8_000_000) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_json`` is the content of a tokenizer's JSON file. Every document
    ends with ``end_id``, so a null or empty text is a single token. Documents
    are cut only where they are longer than ``capacity``, into full pieces and a
    rest. ``ids`` are little-endian unsigned 32-bit ids. The pieces of a
    sequence lie at gapless offsets from 0. Rows that repeat are documents of
    their own; a null ``doc_id`` is kept. Sequence ids are unique but not
    consecutive.
    """
    spark = docs.sparkSession
    ship_package(spark)
    location = new_location(spark, "repacking")
    packed = _pack_first(docs, tokenizer_json, end_id.to_bytes(4, "little"), capacity, block_tokens)
    rounds, settled, before = [], 0, None
    while True:
        packed.write.parquet(f"{location}/{len(rounds)}")
        rounds.append(spark.read.parquet(f"{location}/{len(rounds)}"))
        sizes = rounds[-1].groupBy("moves", "length").agg(F.count("*").alias("pieces"), F.count_if(F.col("offset") == 0).alias("sequences"))
        sizes = sizes.toPandas()  # two rows at most for each length up to the capacity
        moving = sizes[sizes.moves]
        if before is None:
            fewest = fewest_sequences(np.bincount(sizes.length, sizes.pieces, minlength=capacity + 1).astype(np.int64))
        settled += int(sizes.sequences[~sizes.moves].sum())
        loose, tokens = int(moving.sequences.sum()), int((moving.length * moving.pieces).sum())
        if settled + loose <= fewest or loose < 2 or loose == before:
            break
        packed = _pack_again(rounds[-1].where("moves"), -(-tokens // block_tokens), len(rounds) << 56, capacity)
        before = loose
    kept = [*(one.where("not moves") for one in rounds[:-1]), rounds[-1]]
    return reduce(DataFrame.unionAll, kept).drop("moves")
