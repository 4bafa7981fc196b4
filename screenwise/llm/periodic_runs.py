"""Stretches of text that repeat a few words over and over, found and collapsed.

A run is a stretch of words that equals itself shifted by its period. Words
that equal the word ``lag`` before them lie on the diagonal of that lag. The
words are met in order, and each continues the diagonal on which it matches an
earlier occurrence of itself; a diagonal that breaks off long enough is a run.

A common word has so many earlier occurrences that following all of them would
take time in the square of the text. So a word is met together with the words
before it, as many as the longest lag in question. Inside a run, only the last
earlier occurrence of so many words lies one period back, and so one diagonal
for each class of lags is enough: lags up to 4, to 8, to 16 and so on. No run
is lost, and the time grows with the text, not with its repetitions.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.session import ship_package

#: A run has at least so many words, and at least so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Longest lag of the first class. Shorter runs than LEAST_WORDS would escape it.
FIRST_CLASS = 4
#: Texts are searched together up to about this many bytes.
BLOCK_BYTES = 2_000_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())])
FOUND_DDL = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def earlier_occurrences(contexts: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Twice as long contexts, the positions that have an equal one before them, and how far back the last of those is.

    ``contexts`` numbers the ``shift`` words up to each position, -1 where they
    occur once only. Such positions stay -1.
    """
    at = np.flatnonzero((contexts[shift:] >= 0) & (contexts[:-shift] >= 0)) + shift
    pairs = contexts[at] * (contexts.max(initial=0) + 1) + contexts[at - shift]
    order = np.argsort(pairs, kind="stable")
    at, pairs = at[order], pairs[order]
    again = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    longer = np.full(len(contexts), -1)
    longer[at[again]] = longer[at[again - 1]] = np.searchsorted(pairs, pairs[again])
    return longer, at[again], at[again] - at[again - 1]


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run in numbered ``words``, by start and period."""
    runs, contexts, size = [np.empty((0, 3), np.int64)], words, 1
    while size * LEAST_PERIODS <= 2 * len(words) and (contexts >= 0).any():
        contexts, at, lags = earlier_occurrences(contexts, size)
        size *= 2
        if size < FIRST_CLASS:
            continue
        shortest = 1 if size == FIRST_CLASS else size // 2 + 1
        matched = (lags >= shortest) & (lags <= size)
        order = np.argsort(at[matched])
        at, lags = at[matched][order], lags[matched][order]
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(lags) != 0)) + 1
        firsts, ends = np.append(0, breaks)[: len(at)], np.append(breaks, len(at))[: len(at)]
        periods = lags[firsts]
        starts = at[firsts] - periods - size + 1
        lengths = at[ends - 1] - starts + 1
        long_enough = lengths >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
        runs.append(np.stack([starts, lengths, periods], axis=1)[long_enough])
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def search(texts: list[bytes]) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of every text, and its words without the repetitions, joined by one space."""
    split = [text.split() for text in texts]  # at ASCII white space only
    number = count()
    # A text has numbers of its own for its words, so that nothing matches across texts.
    numbered = chain.from_iterable(map(defaultdict(number.__next__).__getitem__, words) for words in split)
    ends = np.cumsum([0, *map(len, split)])
    found = find_runs(np.fromiter(numbered, np.int64, ends[-1]))
    dropped = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(dropped, found[:, 0] + found[:, 2], 1)
    np.add.at(dropped, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(dropped) == 0
    bounds = np.searchsorted(found[:, 0], ends)
    runs = [found[a:b] - [start, 0, 0] for a, b, start in zip(bounds, bounds[1:], ends)]
    collapsed = [
        b" ".join(compress(words, kept[a:b].tolist()) if len(own) else words)
        for words, own, a, b in zip(split, runs, ends, ends[1:])
    ]
    return runs, collapsed


def blocks(texts: pa.Array) -> list[pa.Array]:
    """The texts in parts of about BLOCK_BYTES, one at least in each."""
    sizes = np.cumsum([len(text.as_buffer()) if text.is_valid else 0 for text in texts]) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    return [texts[a:b] for a, b in zip(cuts, cuts[1:])]


def periodic_runs(text: Column | str) -> Column:
    """A struct of the ``runs`` in a text (``start, length, period`` in words) and the ``collapsed`` text.

    Words are separated by ASCII white space. Of a run, the collapsed text
    keeps the first period. A null text counts as empty.
    """

    @F.arrow_udf(FOUND_DDL)
    def searched(texts: pa.Array) -> pa.Array:
        runs, collapsed = [np.empty((0, 3), np.int64)], []
        for block in blocks(texts.cast(pa.binary())):
            found = search([text or b"" for text in block.to_pylist()])
            runs += found[0]
            collapsed += found[1]
        columns = [pa.array(column) for column in np.concatenate(runs).T]
        offsets = pa.array(np.cumsum(list(map(len, runs))), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(RUN)))
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], fields=list(FOUND))

    return searched(text)


def with_periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with columns ``runs`` and ``collapsed`` (replaced if there are any); see ``periodic_runs``.

    Rows stay as they are, repeated ones and null ids included.
    """
    ship_package(docs.sparkSession)
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name not in ("runs", "collapsed")]
    return docs.select(F.struct("*").alias("row"), periodic_runs("text").alias("found")).select(*kept, "found.*")
