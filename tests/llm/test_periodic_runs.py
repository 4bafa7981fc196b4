"""Runs of repeated words, held against a search that tries every period."""

import random

import numpy as np
import pyarrow as pa

from screenwise.llm import periodic_runs


def brute_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        end = period
        while end < len(words):
            start = end - period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            smaller = lambda: any(words[start + p : end] == words[start : end - p] for p in range(1, period))
            if end - start >= max(6, 4 * period) and not smaller():
                found.append([start, end - start, period])
            end += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_all_runs_are_found_with_their_smallest_period():
    chosen = random.Random(1)
    for _ in range(3000):
        words, letters = [], chosen.choice([1, 2, 3, 5])
        for _ in range(chosen.randint(0, 6)):
            words += [chosen.randrange(letters) for _ in range(chosen.randint(1, 12))] * chosen.randint(1, 7)
        assert periodic_runs.find_runs(np.array(words, np.int64)).tolist() == brute_runs(words)


def test_texts_searched_together_do_not_match_each_other():
    runs, collapsed = periodic_runs.search([b"a b a b", b"a b a b a b", b"", b"x  a\tb a b\na b a b y"])
    assert [found.tolist() for found in runs] == [[], [], [], [[1, 8, 2]]]
    assert collapsed == [b"a b a b", b"a b a b a b", b"", b"x a b y"]


def test_time_does_not_grow_with_repetitions():
    words = np.tile(np.arange(3), 300_000)
    assert periodic_runs.find_runs(words).tolist() == [[0, 900_000, 3]]


def test_blocks_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCK_BYTES", 5)
    texts = pa.array([b"abc", None, b"x" * 9, b"d", b""])
    parts = periodic_runs.blocks(texts)
    assert len(parts) > 1 and [x for part in parts for x in part.to_pylist()] == texts.to_pylist()
    assert periodic_runs.blocks(texts[:0])[0].to_pylist() == []


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.withColumnRenamed("score", "runs").withColumnRenamed("digest", "row")
    found = periodic_runs.with_periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "row", "runs", "collapsed"]
    rows = found.collect()
    assert len(rows) == 11 and [tuple(x) for row in rows for x in row.runs] == [(0, 20_000, 1)]
    by_text = {row.text: row.collapsed for row in rows}
    assert by_text[None] == by_text[""] == by_text[" "] == "" and by_text["x " * 20_000] == "x"
    assert by_text["漢字 🙂 é\x85x\x1cy"] == "漢字 🙂 é\x85x\x1cy"
    assert periodic_runs.with_periodic_runs(docs.limit(0)).count() == 0
