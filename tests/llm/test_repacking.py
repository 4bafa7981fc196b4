"""Packing into as few sequences as possible, and the bound that proves it."""

import random

import numpy as np
import pytest

from screenwise.llm import repacking


def fewest(lengths, capacity):
    """Tries all packings of a few pieces."""
    best = len(lengths)

    def place(rest, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= rest[0]:
                place(rest[1:], [*rooms[:k], rooms[k] - rest[0], *rooms[k + 1 :]])
        place(rest[1:], [*rooms, capacity - rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_bound_never_exceeds_the_best_packing():
    chosen, reached = random.Random(1), 0
    for _ in range(400):
        capacity = chosen.randint(2, 30)
        lengths = [chosen.randint(1, capacity) for _ in range(chosen.randint(1, 8))]
        bound, best = repacking.fewest_sequences(np.bincount(lengths, minlength=capacity + 1)), fewest(lengths, capacity)
        assert -(-sum(lengths) // capacity) <= bound <= best
        reached += bound == best
    assert reached > 350
    assert repacking.fewest_sequences(np.zeros(5, np.int64)) == 0


@pytest.mark.parametrize("block_tokens", [40, 10**6])
def test_every_id_lies_in_one_piece(spark, odd_docs, vocabulary, block_tokens):
    docs = odd_docs.repartition(5)
    rows = repacking.pack(docs, vocabulary("word_bpe_49k.json"), 1, 64, block_tokens).toPandas()
    assert (rows.ids.map(len) == 4 * rows.length).all() and (rows.start == 64 * rows.piece).all()
    assert (rows.piece == 0).sum() == 11
    placed = rows.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= 64
    long = rows[rows.doc_id == 7].sort_values("piece")
    assert long.length.sum() == 20_001 and (long.length[:-1] == 64).all()
    assert repacking.pack(docs.limit(0), vocabulary("word_bpe_49k.json"), 1).count() == 0


def test_tasks_exchange_what_is_left_over(spark, vocabulary):
    # made-up texts of 30 tokens with their end; four fit into a sequence, and each task has one
    docs = spark.range(0, 8, 1, 8).selectExpr("id AS doc_id", "repeat('a ', 29) AS text")
    rows = repacking.pack(docs, vocabulary("word_bpe_49k.json"), 1, 120).collect()
    assert len({row.sequence_id for row in rows}) == 2
