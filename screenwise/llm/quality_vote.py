"""Text quality by the votes of labelled neighbours in a latent space.

A text's terms are sequences of three character classes (letters of either
case, digits, white space, single punctuation marks) and words that repeat the
one before: they show tables, symbol noise, shouting and stuttering in any
language. Terms are weighted by how rare they are over all documents. A
singular value decomposition of a labelled sample gives the latent space, and
every document is compared with all labelled vectors, a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.llm.workers import frees_memory
from screenwise.session import ship_package

# character classes: 1 lower case and other letters, 2 upper case, 3 digits, 4 blanks, 5 line breaks, the rest by itself
CLASS_OF = np.ones(256, np.int64)
CLASS_OF[:128] = [5 if b in (10, 13) else 4 if b <= 32 or b == 127 else 3 if 48 <= b < 58 else 2 if 65 <= b < 91 else 1 if 97 <= b < 123 else 0 for b in range(128)]
CLASS_OF[np.flatnonzero(CLASS_OF == 0)] = 6 + np.arange((CLASS_OF == 0).sum())
CLASSES = int(CLASS_OF.max()) + 1
TERMS = CLASSES**3 + 1


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a text and how often each occurs; the last term is a word that repeats the one before."""
    data = CLASS_OF[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    counts = np.bincount(data[:-2] * CLASSES**2 + data[1:-1] * CLASSES + data[2:], minlength=TERMS) if len(data) > 2 else np.zeros(TERMS, np.int64)
    words = (text or "").split()
    counts[-1] = sum(map(eq, words, words[1:]))
    terms = np.flatnonzero(counts)
    return terms, counts[terms]


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, over all of them, and the number of documents."""

    @frees_memory
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[term_counts(text.as_py())[0]] += 1
                seen[-1] += 1
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen[terms])], names=["term", "n"])

    counts = docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(TERMS + 1, np.int64)
    for row in counts.toLocalIterator():  # a row per term at most
        found[row["term"]] = row["n"]
    return found[:-1], int(found[-1])


def leading_directions(rows: np.ndarray, rank: int, rounds: int = 6) -> np.ndarray:
    """The right singular vectors of the largest singular values, by subspace iteration."""
    found = np.random.default_rng(0).normal(size=(rows.shape[1], min(2 * rank, *rows.shape))).astype(rows.dtype)
    for _ in range(rounds):
        found = np.linalg.qr(rows.T @ (rows @ found))[0]
    return found @ np.linalg.svd(rows @ found, full_matrices=False)[2][:rank].T


class NeighbourVote:
    """Labelled latent vectors and the projection that texts take to them."""

    def __init__(self, rarity: np.ndarray, counted: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int, neighbours: int):
        self._rarity, self._neighbours = rarity.astype(np.float32), neighbours
        self._labels = labels.astype(np.float64)
        used = np.unique(np.concatenate([np.array([0]), *(terms for terms, _ in counted)]))
        place = np.zeros(len(rarity), np.int64)
        place[used] = np.arange(len(used))
        weights = np.zeros((len(counted), len(used)), np.float32)
        for row, (terms, counts) in enumerate(counted):
            weights[row, place[terms]] = self._weights(terms, counts)
        self._projection = np.zeros((len(rarity), min(rank, *weights.shape)), np.float32)
        self._projection[used] = leading_directions(weights, self._projection.shape[1])
        self._vectors = self._unit(weights @ self._projection[used])

    def _weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self._rarity[terms]
        return weights / max(float(np.linalg.norm(weights)), 1e-12)

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def scores(self, texts: list[str | None], block: int = 512) -> np.ndarray:
        """The share of neighbours labelled 1, weighted by similarity; the share of all labels for a text like none."""
        out = []
        for start in range(0, len(texts), block):
            counted = [term_counts(text) for text in texts[start : start + block]]
            latent = np.stack([self._weights(*found) @ self._projection[found[0]] for found in counted])
            near = self._unit(latent) @ self._vectors.T
            count = min(self._neighbours, near.shape[1])
            top = np.argpartition(-near, count - 1, axis=1)[:, :count]
            votes = np.maximum(np.take_along_axis(near, top, axis=1), 0).astype(np.float64) ** 8
            total = votes.sum(axis=1)
            out.append(np.where(total > 0, (votes * self._labels[top]).sum(axis=1) / np.maximum(total, 1e-300), self._labels.mean()))
        return np.clip(np.concatenate(out), 0, 1) if out else np.empty(0)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 4000, rank: int = 64, neighbours: int = 25) -> NeighbourVote | None:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; nulls are left out). Term
    rarity counts over all of ``docs``. None without any labelled document.
    """
    ship_package(docs.sparkSession)
    usable = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    @frees_memory
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [term_counts(text) for text in batch.column(2).to_pylist()]
            columns = [pa.array([x[k] for x in found], pa.list_(pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["doc_id", "label", "terms", "counts"])

    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", F.col("label").cast("long"), "text")
    rows = texts.mapInArrow(counted, "doc_id long, label long, terms array<long>, counts array<long>").limit(2 * sample).collect()
    if not rows:
        return None
    rows.sort(key=lambda row: row["doc_id"])
    seen, total = document_frequencies(docs)
    rarity = np.log((1 + total) / (1 + seen)) + 0.1
    return NeighbourVote(rarity, [(np.array(r["terms"], np.int64), np.array(r["counts"])) for r in rows], np.array([r["label"] for r in rows]), rank, neighbours)


def score(model: NeighbourVote | None, text: Column | str) -> Column:
    """The quality of a text from 0 to 1; 0.5 for every text without a model. Null counts as empty."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    @frees_memory
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.scores(batch.tolist()))

    return scored(text)
