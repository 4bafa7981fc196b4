"""Ranked search without an index: one scan of all texts counts the terms of all queries.

The terms of the queries are compiled into an Aho-Corasick automaton. Texts are
reduced to lower-case terms with one gap character around each, and so are the
automaton's keys, so a key is met only where a whole term stands. What the
automaton puts out is the term's number, and that leads to the queries that
hold it.

Queries that are too many for one automaton are answered in blocks of bounded
size, each with a scan of its own. Tasks return no more than the best documents
of each query.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from math import floor, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise.session import new_location, ship_package

#: ASCII letters in lower case, digits and all bytes beyond ASCII stay; the rest is a gap.
TERM_BYTES = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
COUNTS_DDL = "doc_id long, n long, terms array<int>, counts array<int>"
BEST_DDL = "query int, doc_id long, score long"
#: Documents times queries that are scored at once.
CELLS = 2_000_000


def guarded(text: str) -> bytes:
    """The terms of a text with gaps between and around them."""
    return b" %b " % text.encode().translate(TERM_BYTES)


@dataclass
class Queries:
    """The distinct terms of a block of queries, and the queries that hold each."""

    terms: list[bytes]
    holders: list[list[int]]
    count: int

    @classmethod
    def of(cls, texts: list[list[str]]) -> Queries:
        """A query is made of the terms of all its texts."""
        holders: dict[bytes, list[int]] = {}
        for number, own in enumerate(texts):
            for term in sorted(set(b"".join(map(guarded, own)).split())):
                holders.setdefault(term, []).append(number)
        return cls(list(holders), list(holders.values()), len(texts))

    @cached_property
    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", number)
        found.make_automaton()
        return found

    def count_terms(self, text: str) -> tuple[int, Counter]:
        """How many terms a text has, and how often it holds each term of the queries."""
        plain = guarded(text)
        gaps = np.frombuffer(plain, np.uint8) == 32
        found = self.automaton.iter(plain.decode("latin-1")) if self.terms else ()
        return int(np.count_nonzero(gaps[:-1] > gaps[1:])), Counter(map(itemgetter(1), found))


class Best:
    """The ``keep`` best documents of each query among those added so far."""

    def __init__(self, queries: int, keep: int):
        self._keep, self._least = keep, np.zeros(queries)
        self._rows = [np.empty(0, kind) for kind in (np.int64, np.int64, bool, np.int64)]

    def add(self, scores: np.ndarray, doc_ids: np.ndarray, missing: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each query."""
        if len(scores) >= self._keep:
            self._least = np.maximum(self._least, np.partition(scores, -self._keep, axis=0)[-self._keep])
        row, query = np.nonzero((scores >= self._least) & (scores > 0))
        new = query, scores[row, query].astype(np.int64), missing[row], doc_ids[row]
        queries, scores, missing, doc_ids = rows = [np.concatenate(pair) for pair in zip(self._rows, new)]
        order = np.lexsort((doc_ids, missing, -scores, queries))
        first = np.searchsorted(queries[order], queries[order])
        self._rows = [column[order[np.arange(len(order)) - first < self._keep]] for column in rows]

    def batch(self) -> pa.RecordBatch:
        queries, scores, missing, doc_ids = self._rows
        columns = [pa.array(queries, pa.int32()), pa.array(doc_ids, mask=missing), pa.array(scores)]
        return pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])


def _search_block(docs: DataFrame, texts: list[list[str]], keep: int) -> DataFrame:
    """``query`` (its place in ``texts``), ``doc_id`` and ``score`` of the best documents that each task found."""
    spark, queries = docs.sparkSession, Queries.of(texts)
    shared = spark.sparkContext.broadcast((queries.terms, queries.holders, queries.count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Queries(*shared.value)
        for batch in batches:
            found = [own.count_terms(text.as_py() or "") for text in batch.column(1)]
            terms, counts = ([list(part(c)) for _, c in found] for part in (Counter.keys, Counter.values))
            columns = [batch.column(0).cast(pa.int64()), pa.array([n for n, _ in found], pa.int64())]
            columns += [pa.array(x, pa.list_(pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"])

    location = new_location(spark, "term_counts")
    docs.select("doc_id", "text").mapInArrow(count, COUNTS_DDL).write.parquet(location)
    counted = spark.read.parquet(location)
    total, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most the block's terms
    weights = np.array([floor(1000 * log((2 * total + 2) / (2 * holding.get(k, 0) + 1))) for k in range(len(queries.terms))], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, holders, width = shared.value
        sizes = np.array([len(own) for own in holders])
        ends, members = np.cumsum(sizes), np.concatenate(holders)
        best, rows = Best(width, keep), max(keep, CELLS // width)
        for whole in batches:
            for batch in (whole.slice(k, rows) for k in range(0, len(whole), rows)):
                spread = np.array([8 * (100 - 90 + 90 * n * total // length) for n in batch.column(1).to_pylist()], np.int64)
                terms, counts = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
                doc = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
                parts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + spread[doc]))
                # each part goes to all queries that hold its term; sums stay exact below 2**53
                times = sizes[terms]
                place = np.arange(times.sum()) + np.repeat(ends[terms] - np.cumsum(times), times)
                cells = np.repeat(doc * width, times) + members[place]
                scores = np.bincount(cells, np.repeat(parts, times), len(batch) * width).reshape(-1, width)
                ids = batch.column(0)
                best.add(scores, ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False))
        yield best.batch()

    return counted.where("size(terms) > 0").mapInArrow(rank, BEST_DDL)


def search(docs: DataFrame, queries: DataFrame, keep: int = 10, block_chars: int = 20_000_000) -> DataFrame:
    """The ``keep`` best documents of each query: ``item_id, rank, doc_id, score``, ranks from 1.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and
    ``text``; other columns are ignored. Scores follow BM25 in integers, as the
    README states; equal ones are ranked by ``doc_id``, nulls last. Rows of
    ``docs`` that repeat are documents of their own; rows of ``queries`` with
    one ``item_id`` are one query. Null texts hold no terms, and a query that
    shares no term with any document has no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = queries.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks, found = size // block_chars + 1, []
    for number in range(blocks):
        own = queries.where(F.expr(f"text is not null and pmod(xxhash64(item_id), {blocks}) = {number}"))
        rows = own.groupBy("item_id").agg(F.collect_list("text").alias("texts")).collect()  # about block_chars
        if rows:
            ids = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(rows)], f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
            found.append(_search_block(docs, [row.texts for row in rows], keep).join(ids, "query").drop("query"))
    if not found:
        return queries.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    best = reduce(DataFrame.unionAll, found)
    # first among parts of the documents, so that the rows of a query never all meet in one task
    for by in (["item_id", F.expr("pmod(xxhash64(doc_id), 64)")], ["item_id"]):
        order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return best.select("item_id", "rank", "doc_id", "score")
