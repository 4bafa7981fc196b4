"""Packing tokenized documents into training sequences of one length.

Best-fit decreasing: documents longer than a sequence are first cut into full
sequences; what is left is placed from the longest piece to the shortest, each
into the open sequence with the least room that still holds it. A segment tree
over the remaining capacities finds that sequence.

Each task packs its own documents, a block of tokens at a time, so no step
holds more than a block whatever the size of the corpus. A block leaves at most
a few partly filled sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from screenwise.llm.pieces import LIMIT, tokenizer_memo
from screenwise.llm.workers import frees_memory
from screenwise.session import ship_package

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)
PIECES_DDL = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree that marks which capacities occur."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        if room:
            self._open[room].append(sequence)
            self._count(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Removes and returns the open sequence with the least room of at least ``need``, and its room."""
        node = self._leaves + need
        if not self._tree[node]:
            while node > 1 and (node & 1 or not self._tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node + (not self._tree[2 * node])
        room = node - self._leaves
        self._count(room, -1)
        return self._open[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._tree[node] += change
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int]], int]:
    """(sequence, offset) of every piece, and the number of sequences; no piece is longer than ``capacity``."""
    placed, count, opened = [(0, 0)] * len(lengths), 0, OpenSequences(capacity)
    for k in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = opened.take_tightest(lengths[k])
        if found is None:
            found, count = (count, capacity), count + 1
        sequence, room = found
        placed[k] = (sequence, capacity - room)
        opened.add(sequence, room - lengths[k])
    return placed, count


def pack(
    docs: DataFrame,
    tokenizer_json: bytes,
    end_id: int,
    capacity: int = 4096,
    block_tokens: int = 16_000_000,
    keep_memory: bool = True,
) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_json`` is the content of a tokenizer's JSON file. Every document
    ends with ``end_id``, so a null or empty text is a single token. ``ids`` are
    little-endian unsigned 32-bit ids. The pieces of a sequence lie at gapless
    offsets from 0. Rows that repeat are packed as documents of their own; a
    null ``doc_id`` is kept. Sequence ids are unique but not consecutive.

    Workers remember the encodings of words for their next task, which takes
    some 200 MB each. Without ``keep_memory`` they remember half as many and free
    them after each task, for sessions that have other work to do next.
    """
    ship_package(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def packed(block: list[tuple[int | None, bytes]], first: int) -> tuple[pa.RecordBatch, int]:
        rows, rest = [], []
        for doc_id, ids in block:
            total = len(ids) // 4
            for start in range(0, total, capacity):
                piece = ids[4 * start : 4 * (start + capacity)]
                row = (doc_id, start, len(piece) // 4, piece, total)
                if row[2] == capacity:
                    rows.append((*row, first, 0))
                    first += 1
                else:
                    rest.append(row)
        placed, count = best_fit([row[2] for row in rest], capacity)
        rows += [(*row, first + sequence, offset) for row, (sequence, offset) in zip(rest, placed)]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), PIECES.types)]
        return pa.RecordBatch.from_arrays(columns, schema=PIECES), first + count

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = tokenizer_memo(tokenizer_json) if keep_memory else tokenizer_memo(tokenizer_json, LIMIT // 2)
        block, tokens, sequence = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), memo.encode_all(texts)):
                block.append((doc_id, ids + end))
                tokens += len(block[-1][1]) // 4
                if tokens >= block_tokens:
                    out, sequence = packed(block, sequence)
                    yield out
                    block, tokens = [], 0
        if block:
            yield packed(block, sequence)[0]
        if not keep_memory:
            memo.forget()

    task = pack_task if keep_memory else frees_memory(pack_task)
    return docs.select("doc_id", "text").mapInArrow(task, PIECES_DDL)

