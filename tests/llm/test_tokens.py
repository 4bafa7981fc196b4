"""Tokenizing, packing and storing ids, held against the tokenizer libraries."""

import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from screenwise.llm import bpe_transducer, packing, pieces, token_store

PARTS = ["a", "the", "ing", " ", "  ", "\n", "'s", "é", "漢", "🙂", "1", "99", "!", "?!", " ", "\t", " x", "zz", "\x1c", "\x85", "|", "<|endoftext|>"]


def made_up_texts(count):
    chosen = random.Random(1)
    return ["".join(chosen.choices(PARTS, k=chosen.randint(0, 40))) for _ in range(count)]


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe_transducer.codec(vocabulary("byte_bpe_multi_50k.tiktoken"))


def test_transducer_encodes_as_merging_does(codec, vocabulary):
    ranks = bpe_transducer.parse_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("made up", pat_str=bpe_transducer.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in made_up_texts(1500):
        assert codec.encode(text).tolist() == library.encode_ordinary(text)


def test_streaming_decode_holds_back_unfinished_characters(codec):
    text = "漢字 🙂 é" * 3
    parts = list(codec.decode(codec.encode(text), at_once=1))
    assert "".join(parts) == text and "�" not in "".join(parts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_memo_encodes_as_the_tokenizer_does(vocabulary, monkeypatch, name):
    tokenizer = Tokenizer.from_buffer(vocabulary(name))
    tokenizer.encode_special_tokens = True
    memo = pieces.PieceMemo(pieces.tokenizer_memo(vocabulary(name))._encode_many, limit=5)
    monkeypatch.setattr(pieces.segments, "__defaults__", (7,))
    for text in made_up_texts(800):
        assert np.frombuffer(memo.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("together", [1, 60, 10**6])
def test_texts_encoded_together_keep_their_ids(vocabulary, monkeypatch, together):
    memo = pieces.PieceMemo(pieces.tokenizer_memo(vocabulary("byte_bpe_50k.json"))._encode_many, limit=50)
    monkeypatch.setattr(pieces, "TOGETHER", together)
    # made-up texts; one kind has single spaces only
    plain = ["one two  one"[: 3 + k % 5] + " two" * (k % 4) for k in range(40)]
    for texts in (made_up_texts(800), plain, [f"a{space}b c" for space in ("\x0b", " \x1c", " \x85", " \u2003", " \xa0", " \x1f")], ["", ""], []):
        assert list(memo.encode_all(texts)) == [memo.encode(text) for text in texts]


def test_a_word_is_encoded_once_for_many_texts():
    calls = []
    memo = pieces.PieceMemo(lambda found: calls.append(found) or [piece.encode() for piece in found])
    texts = [f"a word {k % 3}" for k in range(100)]
    assert list(memo.encode_all(texts)) == [text.encode() for text in texts]
    assert [sorted(found) for found in calls] == [[" 0", " 1", " 2", " word", "a"]]


def test_a_word_is_encoded_once_whatever_follows_it():
    calls = []
    memo = pieces.PieceMemo(lambda found: calls.append(found) or [piece.encode() for piece in found])
    texts = ["a word", "a word, a word.", "a word\n", "a wörd) wörd2 it's"]
    assert list(memo.encode_all(texts)) == [text.encode() for text in texts]
    assert [sorted(found) for found in calls] == [["\n", " a", " it's", " word", " wörd", ")", ",", ".", "2", "a"]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cuts_after_words_keep_accents_and_apostrophes(vocabulary, name):
    tokenizer = Tokenizer.from_buffer(vocabulary(name))
    # made-up texts; the marks after some letters change once these are composed or lower-cased
    words = ["\u0130", "e\u0301", "I\u0307", "a\u0338", "ß", "Σ", "ж", "漢", "½", "7", "it's", "x'"]
    texts = [f"{word}{after}" for word in words for after in (".", "=\u0338", "1", "b", "\n\nb", "'s.", "\u2019.", " \n", "\xa0 c", "")]
    found = pieces.tokenizer_memo(vocabulary(name)).encode_all(["", *texts, ""])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in ["", *texts, ""]]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected


def test_best_fit_takes_the_tightest_open_sequence():
    placed, count = packing.best_fit([5, 6, 4, 3, 2], 10)
    assert (placed, count) == ([(1, 0), (0, 0), (0, 6), (1, 5), (1, 8)], 2)
    assert packing.best_fit([], 10) == ([], 0)


def test_best_fit_equals_a_plain_search():
    chosen = random.Random(2)
    for _ in range(50):
        lengths, rooms = [chosen.randint(1, 64) for _ in range(60)], []
        for length in sorted(lengths, reverse=True):
            fitting = [k for k, room in enumerate(rooms) if room >= length]
            if fitting:
                rooms[min(fitting, key=rooms.__getitem__)] -= length
            else:
                rooms.append(64 - length)
        assert packing.best_fit(lengths, 64)[1] == len(rooms)


@pytest.mark.parametrize("block_tokens", [50, 10**6])
def test_pieces_hold_every_id_once(spark, odd_docs, vocabulary, block_tokens):
    rows = packing.pack(odd_docs, vocabulary("word_bpe_49k.json"), 2, 64, block_tokens).collect()
    assert sum(row.length for row in rows if row.start == 0 or row.length) == sum(r.doc_tokens for r in rows if r.start == 0)
    sequences = {}
    for row in rows:
        assert len(row.ids) == 4 * row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for placed in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(placed)])]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 64
    assert [row.doc_tokens for row in rows if row.doc_id == 1] == [1]


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 50_000, 1000).astype("<u4").tobytes()
    assert token_store.from_planes(token_store.to_planes(ids, 300)) == ids
    assert token_store.from_planes(token_store.to_planes(b"")) == b""


def test_store_keeps_order_and_ids(spark, odd_docs, vocabulary, tmp_path):
    definition = vocabulary("byte_bpe_50k.json")
    token_store.write_tokens(odd_docs, f"{tmp_path}/store", definition, 0, chunk_ids=10)
    rows = token_store.read_tokens(spark, f"{tmp_path}/store").orderBy("start").collect()
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    texts = sorted(odd_docs.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0))
    expected = [tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0] for row in texts]
    assert [zlib.crc32(row.ids) for row in rows] == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected]
    assert [row.start for row in rows] == [0, *np.cumsum([len(ids) for ids in expected])[:-1]]


def test_empty_tables(spark, odd_docs, vocabulary, tmp_path):
    none = odd_docs.limit(0)
    assert packing.pack(none, vocabulary("word_bpe_49k.json"), 2).count() == 0
    assert bpe_transducer.round_trips(none, vocabulary("byte_bpe_multi_50k.tiktoken")).count() == 0
    token_store.write_tokens(none, f"{tmp_path}/store", vocabulary("byte_bpe_50k.json"), 0)
    assert token_store.read_tokens(spark, f"{tmp_path}/store").count() == 0
