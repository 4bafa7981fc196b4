"""Byte-level byte-pair encoding with a finite-state transducer, and streaming decoding.

Merging by rank has a local property: a row of tokens is the encoding of its
bytes exactly if every two neighbours are the encoding of theirs. So a piece of
text can be read byte by byte while a few readings stay open, each a row of
tokens plus the bytes of one begun token. The open readings are the state of a
transducer. A transition adds a byte, drops readings that no token continues,
and emits the tokens that all remaining readings share; as a begun token is no
longer than the longest of the vocabulary, tokens come out after a bounded
lookahead. A transition that ends the first open token has two outcomes, by
whether that token may follow the one emitted last. States and transitions are
made when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import gc
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.llm.pieces import PieceMemo
from screenwise.session import ship_package

#: How a text is split before merging; no token crosses a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to ranks, from lines of base64 and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Transducer:
    """Encodes the pieces of a split text by the merges that ``ranks`` defines.

    At most about ``limit`` transitions, and as many pairs of neighbours, are
    kept; then they are made anew.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = 1_000_000):
        self._ranks = ranks
        self._limit = limit
        self._begun = {token[:k] for token in ranks for k in range(1, len(token) + 1)}
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self._forget()

    def _forget(self) -> None:
        # a state: the open readings as (tokens not emitted yet, begun bytes)
        self._states: list[tuple] = [(((), b""),)]
        self._numbers = {self._states[0]: 0}
        self._steps: dict[int, tuple] = {}
        self._fits: dict[tuple[bytes, bytes], bool] = {}

    def merged(self, piece: bytes, most: int = 1) -> list[bytes]:
        """The piece's tokens by repeated merging of the neighbours with the lowest rank, until ``most`` are left."""
        parts = [piece[k : k + 1] for k in range(len(piece))]
        while len(parts) > most:
            rank, k = min((self._ranks.get(a + b, len(self._ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self._ranks):
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at one end (0 or -1) of a token while it is merged: each part, and the rank that absorbs it.

        Empty for a token that merging doesn't reach.
        """
        edge = self._edges.get((token, side))
        if edge is None:
            parts, until = self.merged(token, 2), len(self._ranks)
            if len(token) == 1:
                edge = [(token, until)]
            elif len(parts) > 2 or b"".join(parts) not in self._ranks:
                edge = []
            else:
                inner = self._edge(parts[side], side)
                edge = [*inner[:-1], (parts[side], self._ranks[token]), (token, until)] if inner else []
            self._edges[token, side] = edge
        return edge

    def _neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether no merge over the border of two tokens comes before those that make them."""
        begins = self._edge(right, 0)
        if not left or not begins:
            return bool(begins)
        rank, never = self._ranks.get, len(self._ranks)
        for a, a_until in self._edge(left, -1):
            for b, b_until in begins:
                merge = rank(a + b, never)
                if merge < a_until and merge <= b_until:
                    return False
        return True

    def _reached(self, readings: list[tuple]) -> tuple[int, tuple[bytes, ...]]:
        """The state of these readings without the tokens that all share, and those tokens."""
        shared, least = 0, min((len(tokens) for tokens, _ in readings), default=0)
        while shared < least and len({tokens[shared] for tokens, _ in readings}) == 1:
            shared += 1
        state = tuple((tokens[shared:], begun) for tokens, begun in readings)
        number = self._numbers.setdefault(state, len(self._states))
        if number == len(self._states):
            self._states.append(state)
        return number, readings[0][0][:shared] if readings else ()

    def _step(self, state: int, byte: int) -> tuple:
        """The token that must fit the one emitted last, if any, and what is reached if it does and if it doesn't."""
        grown, first = [], None
        for tokens, begun in self._states[state]:
            begun += bytes((byte,))
            if begun in self._begun:
                grown.append((tokens, begun))
                if begun in self._ranks:
                    if not tokens:
                        first = begun
                    elif self._neighbours(tokens[-1], begun):
                        grown.append(((*tokens, begun), b""))
        otherwise = self._reached(grown)
        return first, self._reached([*grown, ((first,), b"")]) if first else otherwise, otherwise

    def tokens(self, piece: bytes) -> Iterator[bytes]:
        """The piece's tokens, each as soon as no open reading differs on it."""
        if piece in self._ranks:  # a piece that is a token stays whole, even where merging wouldn't reach it
            yield piece
            return
        if max(len(self._steps), len(self._fits)) >= self._limit:
            self._forget()
        state, last, steps, fits = 0, b"", self._steps, self._fits
        for byte in piece:
            key = state << 8 | byte
            step = steps.get(key)
            if step is None:
                step = steps[key] = self._step(state, byte)
            first, fitting, reached = step
            if first is not None:
                fit = fits.get((last, first))
                if fit is None:
                    fit = fits[last, first] = self._neighbours(last, first)
                if fit:
                    reached = fitting
            state, emitted = reached
            if emitted:
                yield from emitted
                last = emitted[-1]
        yield from next(tokens for tokens, begun in self._states[state] if not begun)


class Codec:
    """Text to token ids and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._bytes = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self._split = regex.compile(pattern)
        self._transducer = Transducer(ranks)
        self._memo = PieceMemo(self._encode_pieces)

    def _encode_pieces(self, texts: list[str]) -> list[bytes]:
        encode, split = self._transducer.tokens, self._split.findall
        return [b"".join(self._bytes[t] for piece in split(text) for t in encode(piece.encode())) for text in texts]

    def encode(self, text: str) -> memoryview:
        """The ids of a whole text."""
        return memoryview(self._memo.encode(text)).cast("I")

    def decode(self, ids: Iterable[int], at_once: int = 4096) -> Iterator[str]:
        """The text of ids in parts; a character whose bytes are spread over parts comes with its last byte.

        Bytes that aren't UTF-8 become U+FFFD.
        """
        decoder, ids = codecs.getincrementaldecoder("utf-8")("replace"), list(ids)
        for k in range(0, len(ids), at_once):
            yield decoder.decode(b"".join(map(self._tokens.__getitem__, ids[k : k + at_once])))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec(ranks_file: bytes) -> Codec:
    """The codec for the content of a ranks file; a Python worker keeps it from task to task."""
    gc.set_threshold(1_000_000)  # its many small tuples hold no cycles, and searching them takes half the time
    return Codec(parse_ranks(ranks_file))


def round_trip_digests(text: str | None, ranks_file: bytes) -> tuple[int, str, str]:
    """A text's number of ids, and SHA-256 digests of its ids and of the text that they decode to."""
    own = codec(ranks_file)
    ids = own.encode(text or "")
    decoded = sha256()
    for part in own.decode(ids):
        decoded.update(part.encode())
    return len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), decoded.hexdigest()


def round_trips(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row of ``docs`` (``doc_id``, ``text``).

    ``ranks_file`` is the content of a file of token ranks. Ids are hashed as
    decimal numbers joined by commas; a null text counts as empty.
    """
    ship_package(docs.sparkSession)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(round_trip_digests(text.as_py(), ranks_file) for text in batch.column(1)))
            columns = [pa.array(x) for x in found] or [pa.array([], kind) for kind in (pa.int64(), pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return own.mapInArrow(digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
