"""Fingerprints, near-duplicates and vector search, held against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from screenwise.llm import hamming_search, order_minhash, simhash
from screenwise.llm.components import components


def brute_components(bits, ids, distance):
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= distance
    found = np.array(ids)
    while True:
        lower = np.array([found[row].min() for row in near])
        if (lower == found).all():
            return lower.tolist()
        found = lower


@pytest.mark.parametrize("cell_rows", [50_000, 3])
def test_links_join_what_is_near(spark, cell_rows):
    random = np.random.default_rng(3)
    bits = random.integers(0, 2**63, 40, dtype=np.uint64)
    for _ in range(4):  # chains of copies that differ in a few bits more each time
        flips = np.array([np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, 3, dtype=np.uint64)) for _ in bits[-40:]])
        bits = np.concatenate([bits, bits[-40:] ^ flips])
    bits = np.unique(bits)
    nodes = spark.createDataFrame([(int(x),) for x in bits.view(np.int64)], "fingerprint long")
    found = dict(components(simhash.links(nodes, 4, cell_rows)).collect())
    roots = [found.get(int(x), int(x)) for x in bits.view(np.int64)]
    expected = brute_components(bits, range(len(bits)), 4)
    assert len(set(zip(roots, expected))) == len(set(roots)) == len(set(expected))


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(row) for row in components(chain).collect()} == {(k, 0) for k in range(1, 61)}


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == 11
    by_id = {row.doc_id: row for row in rows}
    assert {by_id[k].component_id for k in (0, 1, 2)} == {0} and by_id[0].fingerprint == 0
    assert by_id[4].component_id == 3
    assert by_id[None].component_id is None
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # made-up texts
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (7, text("c")), (7, text("c")), (7, text("d")), (None, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=lambda row: row[1]) == [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d"))]


def test_fingerprints_follow_order(spark):
    words = [f"w{k}" for k in range(300)]
    texts = [words, words[:200] + [f"v{k}" for k in range(100)], words[150:] + words[:150], [f"u{k}" for k in range(300)]]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    prints = docs.select("doc_id", order_minhash.fingerprint(F.col("text")).alias("p")).crossJoin(
        docs.where("doc_id = 0").select(order_minhash.fingerprint(F.col("text")).alias("q"))
    )
    near = dict(prints.select("doc_id", order_minhash.likeness(F.col("p"), F.col("q"))).collect())
    assert near[0] == 1 and 0.1 < near[1] < 0.8 and near[2] < 0.75 and near[3] == 0


def test_a_word_that_repeats_leaves_room_for_the_others(spark):
    # made-up stuttering texts: whichever pair has the smallest hash, the other words differ
    stutter = lambda word, name: " ".join([f"{word} " * 400, *(f"{name}{k}" for k in range(400))])
    rows = [(f"w{k}", stutter(f"w{k}", "a"), stutter(f"w{k}", "b")) for k in range(12)]
    docs = spark.createDataFrame(rows, "word string, one string, other string")
    prints = [order_minhash.fingerprint(F.col(name)) for name in ("one", "other")]
    assert all(row[0] < 0.7 for row in docs.select(order_minhash.likeness(*prints)).collect())


def test_every_text_meets_the_next_one(spark, odd_docs):
    numbered = spark.range(50).select((F.col("id") * 7).alias("doc_id"), F.concat(F.lit("t"), F.col("id")).alias("text"))
    rows = order_minhash.compare_edits(numbered).orderBy(F.desc("doc_id")).collect()
    texts = [row.text for row in rows]
    assert [row.edited_text for row in rows] == [
        text[: len(text) - len(text) // 3] + after[: len(text) // 3] for text, after in zip(texts, [*texts[1:], texts[0]])
    ]
    odd = order_minhash.compare_edits(odd_docs).collect()
    assert len(odd) == 11 and len({tuple(row.fingerprint) for row in odd if row.text == "one"}) == 1
    assert order_minhash.compare_edits(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 4000])
def test_successors_whatever_the_number_of_ranges(spark, parts):
    docs = spark.range(9000).selectExpr("id * 3 AS doc_id", "string(id) AS text", "array('x') AS fingerprint")
    rows = order_minhash.with_next(docs, parts).select("text", "next.text").collect()
    assert sorted((int(a), int(b)) for a, b in rows) == [(k, (k - 1) % 9000) for k in range(9000)]


def test_search_finds_most_of_the_nearest(spark):
    random = np.random.default_rng(4)
    made = random.normal(size=(600, 64))
    made[10:20] = made[9]
    rows = [(k, x.tolist()) for k, x in enumerate(made)]
    odd = [(900, None), (901, [0.0] * 64), (902, [float("nan")] * 64), (903, [None] * 64), (3, rows[3][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    queries = vectors.where("vec_id % 50 = 0 or vec_id in (9, 901)").select("vec_id")
    found = hamming_search.nearest_neighbours(vectors, queries, block_rows=1).collect()
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    hits = 0
    for query in {row.query_id for row in found}:
        cosines = unit @ unit[query]
        cosines[query] = -2
        got = sorted((row.rank, row.vec_id) for row in found if row.query_id == query)
        hits += len({vec_id for _, vec_id in got} & set(np.argsort(-cosines, kind="stable")[:5].tolist()))
        assert [rank for rank, _ in got] == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * 13 and len(found) == 65
    assert sorted(row.vec_id for row in found if row.query_id == 9) == [10, 11, 12, 13, 14]


def test_search_without_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    assert hamming_search.nearest_neighbours(none, none.select("vec_id")).count() == 0
