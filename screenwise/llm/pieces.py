"""Tokenizing long texts piece by piece, remembering what pieces encode to.

Byte-pair tokenizers split a text before they merge, and none of the splits
used here lets a token run over the start of " x", a space before something
that isn't white space, or from a word or number into a mark other than an
apostrophe. A text can therefore be cut at those places, and most pieces (words
without the marks after them) come up again and again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CUT = re.compile(r" (?=\S)")
#: Characters of a text that are cut into pieces at a time.
SEGMENT = 1_000_000
#: Characters of whole texts that are cut and looked up together.
TOGETHER = 2_000_000
#: Characters of remembered pieces after which older ones may go; twice as many are held at most, in some 200 MB.
LIMIT = 4_500_000
#: Longer pieces are hardly met again and aren't remembered.
LONGEST = 1000
#: What a character is to the cuts. Apostrophes, accents of their own and other scripts are of the last kind, which no word is cut off from.
LETTER, DIGIT, MARK, WHITE, OTHER = range(5)


def _kind(char: str) -> int:
    if char.isspace():
        return WHITE
    # Latin, Greek and Cyrillic, but not "\u0130", which ends in an accent of its own once it is lower-cased
    if char < "\u0530" and char.isalpha() and char.lower().isalpha():
        return LETTER
    if not char.isascii() or char == "'":
        return OTHER
    return DIGIT if char.isdigit() else MARK


#: Kinds by code point, up to the last white space; all above are like the last entry.
KINDS = np.array([_kind(chr(code)) for code in range(0x3002)], np.uint8)


def segments(text: str, size: int = SEGMENT) -> Iterator[str]:
    """The text in parts of about ``size`` characters, each after the first starting at a cut."""
    start = 0
    while len(text) - start > size:
        cut = CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def cut_together(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """The pieces of all texts, and the number of each text's first piece, with that of all pieces at the end."""
    bounds = np.cumsum([0, *map(len, texts)])
    whole = "".join(texts)
    if not whole:
        return pa.array([], pa.string()), bounds
    codes, data = np.frombuffer(whole.encode("utf-32-le"), "<u4"), whole.encode()
    kinds = KINDS.take(codes, mode="clip")
    following = np.append(kinds[1:], np.uint8(WHITE))
    following[bounds[1:] - 1] = WHITE  # a text's last space is no cut, whatever the next text begins with
    starts = np.zeros(len(codes) + 1, bool)
    starts[1:] = (kinds <= DIGIT) & (following <= WHITE) & (following != kinds)
    starts[:-1] |= (codes == ord(" ")) & (following != WHITE)
    starts[bounds] = True
    offsets = np.flatnonzero(starts)
    firsts = np.searchsorted(offsets, bounds)
    if len(data) > len(codes):
        lead = np.frombuffer(data, np.int8) >= -64  # the first byte of a character
        offsets = np.append(np.flatnonzero(lead), len(data))[offsets]
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers), firsts


class PieceMemo:
    """Encodes texts with ``encode_many``, which maps pieces to bytes of one kind.

    Once pieces of ``limit`` characters are remembered, only those met again
    before as many others come up stay, so a worker's memory doesn't grow with
    the corpus, nor with texts that hold no spaces.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], limit: int = LIMIT):
        self._encode_many = encode_many
        self._limit = limit
        self.forget()

    def forget(self) -> None:
        """Frees the memory of all pieces."""
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._held = 0

    def encode(self, text: str) -> bytes:
        """The encodings of the text's pieces, one after the other."""
        return b"".join(self._group([part])[0] for part in segments(text))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The encodings of many texts, in their order.

        Short texts are cut and looked up together, in Arrow's memory, which takes
        less time than one after the other.
        """
        group, size = [], 0
        for text in texts:
            if group and size + len(text) > TOGETHER:
                yield from self._group(group)
                group, size = [], 0
            if len(text) > TOGETHER:
                yield self.encode(text)
            else:
                group.append(text)
                size += len(text)
        if group:
            yield from self._group(group)

    def _group(self, texts: list[str]) -> list[bytes]:
        cut, firsts = cut_together(texts)
        words = cut.dictionary_encode()
        ids = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        _, ends, data = pa.array(ids, pa.large_binary()).take(words.indices).buffers()
        data = memoryview(data or b"")
        ends = np.frombuffer(ends, np.int64)[firsts].tolist() if len(cut) else [0] * len(firsts)
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """The encodings of different pieces."""
        if self._held > self._limit:
            self._older, self._known, self._held = self._known, {}, 0
        found = [*map(self._known.get, pieces)]
        missing = [k for k, ids in enumerate(found) if ids is None]
        new = []
        for k in missing:
            found[k] = self._older.get(pieces[k])
            if found[k] is None:
                new.append(k)
        for k, ids in zip(new, self._encode_many([pieces[k] for k in new])):
            found[k] = ids
        learned = {pieces[k]: found[k] for k in missing if len(pieces[k]) <= LONGEST}
        self._known.update(learned)
        self._held += sum(map(len, learned))
        return found


def _joined_encoder(tokenizer, mark: str = "|", together: int = 64) -> Callable[[list[str]], list[bytes]]:
    """Encodes pieces to little-endian unsigned 32-bit ids, many pieces to a call.

    The pieces of a call are joined by ``mark``, which has an id of its own;
    pieces that hold it, or could run into it, are encoded alone.
    """
    (mark_id,) = tokenizer.encode(f" {mark}", add_special_tokens=False).ids

    def ids(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype="<u4") for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(pieces: list[str]) -> list[bytes]:
        out = dict.fromkeys(pieces, b"")
        plain = [piece for piece in out if mark not in piece and piece[0] == " "]
        alone = [piece for piece in out if mark in piece or piece[0] != " "]
        out.update(zip(alone, (found.tobytes() for found in ids(alone))))
        groups = [plain[i : i + together] for i in range(0, len(plain), together)]
        for group, found in zip(groups, ids([f" {mark}".join([*group, ""]) for group in groups])):
            data, start = found.tobytes(), 0
            for piece, end in zip(group, np.flatnonzero(found == mark_id).tolist()):
                out[piece] = data[4 * start : 4 * end]
                start = end + 1
        return [out[piece] for piece in pieces]

    return encode


@lru_cache(maxsize=2)
def tokenizer_memo(definition: bytes, limit: int = LIMIT) -> PieceMemo:
    """The memo over a tokenizer given as the content of its JSON file; a Python worker keeps it from task to task.

    Strings of special tokens in a text are encoded as ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    return PieceMemo(_joined_encoder(tokenizer), limit)
