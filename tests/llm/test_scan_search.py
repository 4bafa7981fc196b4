"""Ranked search, held against counting the terms of every text."""

import re
from collections import Counter
from math import floor, log

from screenwise.llm import scan_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def ranked(docs, items, keep):
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [counts.total() for _, counts in docs]
    total, length, holding = sum(map(bool, sizes)), sum(sizes), Counter(term for _, counts in docs for term in counts)
    found = []
    for item in dict.fromkeys(item for item, _ in items):
        scores = []
        for (doc_id, counts), size in zip(docs, sizes):
            spread, score = 10 + 90 * size * total // length, 0
            for term in {term for other, text in items if other == item for term in terms(text)} & set(counts):
                weight = floor(1000 * log((2 * total + 2) / (2 * holding[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * spread))
            scores += [(-score, doc_id is None, doc_id or 0, doc_id)] if score else []
        found += [(item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scores)[:keep], 1)]
    return sorted(found, key=str)


def test_equals_counting_every_term(spark, odd_docs):
    # made-up queries: repeated ids and terms, no terms, terms that no text holds, a null id
    items = [(1, "One ONE x"), (2, "a b"), (2, "b É 漢字"), (3, None), (4, "?!"), (5, "absent"), (None, "no 12 id\x85x")]
    queries = spark.createDataFrame([(*row, "x") for row in items], "item_id long, text string, doc_id string")
    docs = [(row.doc_id, row.text) for row in odd_docs.collect()]
    for keep, block_chars in ((10, 20_000_000), (2, 8)):
        found = scan_search.search(odd_docs, queries, keep, block_chars)
        assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, items, keep)


def test_empty_tables(spark, odd_docs):
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert scan_search.search(odd_docs.limit(0), queries).count() == 0
    assert scan_search.search(odd_docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_terms_stand_alone():
    queries = scan_search.Queries.of([["a ab"]])
    size, counts = queries.count_terms("a a ab\nabc A-b")
    assert size == 6 and {queries.terms[k]: n for k, n in counts.items()} == {b"a": 3, b"ab": 1}
