"""Removal of lines and passages that other documents, or the same one, already hold.

Lines are normalised (case, white space) and hashed, and so is every run of
fifty words, wherever it starts and ends. Each digest's earliest occurrence
stays, the others are cut out, and the offsets of what was cut are kept, so the
original can be put together again from both.

Few runs of fifty words have to be hashed one by one. Each is marked by the one
of its shorter runs with the smallest hash. Neighbours with the same mark form a
stretch, which is hashed as a whole: all of a stretch that occurs again is a
copy. Only stretches that share a mark but differ are taken apart, and of equal
ones only the first.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest, xxh3_128_digest

from screenwise.llm.workers import frees_memory
from screenwise.session import new_location, ship_package

#: A line or stretch: its hash in two parts, its characters, and the words (none for lines) at which its passages start.
UNITS_DDL = "doc_id long, text_key long, mark long, digest long, start long, end long, first long, last long"
SPANS = "array<struct<start:long,end:long>>"
#: Words in the shorter runs that mark a passage.
MARK_WORDS = 12
PLACES = np.uint64((1 << 30) - 1)
#: Scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
_LISTED = "".join(f"{chr(low)}-{chr(high)}" for low, high in UNSPACED)
WORD = re.compile(rf"[{_LISTED}]|[^\s{_LISTED}]+")
SPACES = np.array([chr(code).isspace() for code in range(0x3002)])


def _length(line: str) -> int:
    """The number of words; in scripts without spaces every character counts as one."""
    return len(line.split()) if line.isascii() else len(WORD.findall(line))


def lines(text: str, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, end (past the line break) and digest of every line with at least ``min_words`` words.

    Shorter lines that follow each other without a blank one are taken together.
    """
    start = 0
    short: list[tuple[int, int, str]] = []

    def together() -> Iterator[tuple[int, int, bytes]]:
        if sum(_length(line) for _, _, line in short) >= min_words:
            yield short[0][0], short[-1][1], _digest("".join(line for _, _, line in short))
        short.clear()

    for line in re.findall(r"[^\n]*\n|[^\n]+", text):
        end, length = start + len(line), _length(line)
        if 0 < length < min_words:
            short.append((start, end, line))
        else:
            yield from together()
            if length:
                yield start, end, _digest(line)
        start = end
    yield from together()


def _digest(line: str) -> bytes:
    return xxh3_128_digest(" ".join(line.casefold().split()).encode("utf-8", "surrogatepass"))


def words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash (whatever the case) of every word, or character in scripts without spaces."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    inside = np.concatenate([[False], ~SPACES[np.minimum(codes, len(SPACES) - 1)], [False]])
    edge = inside[1:] != inside[:-1]
    if not text.isascii():
        alone = np.zeros(len(codes) + 2, bool)
        for low, high in UNSPACED:
            alone[1:-1] |= (codes >= low) & (codes <= high)
        edge |= alone[1:] | alone[:-1]
    edges = np.flatnonzero(edge)
    starts, ends = edges[inside[edges + 1]], edges[inside[edges]]
    folded, places = text.casefold(), zip(starts.tolist(), ends.tolist())
    # characters that fold into several shift the places
    parts = [folded[a:b] for a, b in places] if len(folded) == len(text) else [text[a:b].casefold() for a, b in places]
    return starts, ends, np.frombuffer(b"".join([xxh3_64_digest(part.encode("utf-8", "surrogatepass")) for part in parts]), "<u8")


def stretches(text: str, passage_words: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Mark, digest, start, end and the range of first words of neighbouring passages with the same mark."""
    starts, ends, hashes = words(text)
    if len(hashes) < passage_words:
        return
    size = min(MARK_WORDS, passage_words)
    shorter = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        shorter = shorter * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(shorter)]
    # the smallest of each passage, the first one among equals, over spans that double in width
    least, width, reach = (shorter & ~PLACES) | np.arange(len(shorter), dtype=np.uint64), 1, passage_words - size + 1
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - (reach - width)], least[reach - width :])
    at = (least & PLACES).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    last = np.append(first[1:], len(at))
    after, data = last + passage_words - 1, hashes.tobytes()
    digests = np.array([xxh3_64_intdigest(data[8 * a : 8 * b]) for a, b in zip(first.tolist(), after.tolist())], np.uint64)
    columns = shorter[at[first]].view(np.int64), digests.view(np.int64), starts[first], ends[after - 1], first, last
    yield from zip(*(column.tolist() for column in columns))


def passages(text: str, runs: list, passage_words: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """The passages that start at the words in ``runs``, as units of their own."""
    starts, ends, hashes = words(text)
    data = hashes.tobytes()
    for run in runs:
        for first in range(run["first"], run["last"]):
            after = first + passage_words
            yield *_halves(xxh3_128_digest(data[8 * first : 8 * after])), int(starts[first]), int(ends[after - 1]), 0, 0


def _halves(digest: bytes) -> tuple[int, int]:
    return int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)


def cut(text: str, spans: list) -> str:
    """The text without the given spans, which are in ascending order."""
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : span["start"]])
        at = span["end"]
    return "".join([*kept, text[at:]])


def _stored(docs: DataFrame, units: Callable[..., Iterator[tuple]], name: str) -> DataFrame:
    """The ``units`` of every row of ``docs`` (``doc_id, text_key`` and their arguments), written and read again."""

    @frees_memory
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                texts = zip(*(column.to_pylist() for column in batch.slice(at, 64).columns))
                rows = [(i, k, *unit) for i, k, *given in texts for unit in units(*given)]
                if rows:
                    columns = [pa.array(values, pa.int64()) for values in zip(*rows)]
                    yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in UNITS_DDL.split(", ")])

    location = new_location(docs.sparkSession, name)
    docs.mapInArrow(hashed, UNITS_DDL).write.parquet(location)
    return docs.sparkSession.read.parquet(location)


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` from scratch space. A join with an aggregate that isn't written can't split a frequent key."""
    location = new_location(rows.sparkSession, name)
    rows.write.parquet(location)
    return rows.sparkSession.read.parquet(location)


def _firsts(units: DataFrame) -> DataFrame:
    """The ``earliest`` place of each unit, and how often it occurs (``n``)."""
    place = F.struct("doc_id", "text_key", "start", "end", "first", "last")
    return _written(units.groupBy("mark", "digest").agg(F.min(place).alias("earliest"), F.count("*").alias("n")), "firsts")


def _later_spans(units: DataFrame, firsts: DataFrame) -> DataFrame:
    """``doc_id, text_key, start, end`` of all but the first of equal units; of one that overlaps the first, what lies behind that."""
    later = units.join(firsts.where("n > 1").drop("n"), ["mark", "digest"])
    own = F.col("doc_id").eqNullSafe(F.col("earliest.doc_id")) & (F.col("text_key") == F.col("earliest.text_key"))
    behind = F.when(own, F.greatest("start", "earliest.end")).otherwise(F.col("start"))
    return later.select("doc_id", "text_key", behind.alias("start"), "end").where("start < end")


def repeated_spans(docs: DataFrame, min_words: int = 5, passage_words: int = 50) -> DataFrame:
    """``doc_id``, ``text_key`` and the ``removed`` spans of every text with something to remove.

    ``text_key`` hashes the text, so rows that repeat an id with another text
    have spans of their own. Occurrences rank by document id, then by place;
    a null id comes first.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def units(text: str) -> Iterator[tuple[int, int, int, int, int, int]]:
        yield from ((*_halves(digest), start, end, 0, 0) for start, end, digest in lines(text, min_words))
        yield from stretches(text, passage_words)

    keyed = docs.where("text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )
    found = _stored(keyed, units, "lines")
    marks = _written(found.groupBy("mark").count().where("count > 1").select("mark"), "marks")
    repeated = _written(found.join(marks, "mark"), "repeated")
    firsts = _firsts(repeated)
    differing = firsts.where("earliest.last > 0").select("mark", "earliest.*")
    shared = _written(differing.groupBy("mark").count().where("count > 1").select("mark"), "shared")
    runs = differing.join(shared, "mark").groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_set(F.struct("first", "last")).alias("runs")
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    apart = keyed.join(runs, same).select("doc_id", "text_key", "text", "runs")
    single = _stored(apart, lambda text, runs: passages(text, runs, passage_words), "passages")
    return joined_spans(_later_spans(repeated, firsts).unionAll(_later_spans(single, _firsts(single))))


def joined_spans(spans: DataFrame) -> DataFrame:
    """The spans of each text as a sorted list, those that overlap as one."""
    order = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
    numbered = opened.withColumn("number", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = numbered.groupBy("doc_id", "text_key", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return whole.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 5, passage_words: int = 50) -> DataFrame:
    """``docs`` with repeated lines and passages cut from ``text``, and the offsets of what was cut in ``removed``.

    Offsets count characters of the original text and include the line break.
    Lines with fewer than ``min_words`` words count together with short
    neighbours. Null texts stay null; rows
    that repeat an id and its text are one document and all keep the same
    lines. Other columns pass through, but one named ``removed`` is replaced.
    """
    spans = repeated_spans(docs, min_words, passage_words).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.col("removed").alias("spans")
    )

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [text if found is None or text is None else cut(text, found) for text, found in zip(texts, spans)], dtype=object
        )

    row = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    joined = row.join(spans, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    text = without(F.col("row.text"), F.col("spans"))
    kept = [(text if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns if name != "removed"]
    return joined.select(*kept, F.coalesce("spans", F.array().cast(SPANS)).alias("removed"))
