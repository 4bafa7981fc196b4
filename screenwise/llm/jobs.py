"""Ready-made corpus jobs: each takes a session and the folder that holds ``<table>.parquet`` files."""

from __future__ import annotations

import os
import warnings
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm import (
    bpe_transducer,
    hamming_search,
    licenses,
    order_minhash,
    packing,
    pseudonyms,
    quality_vote,
    repacking,
    repeated_lines,
    scan_search,
    simhash,
    token_store,
)
from screenwise.session import new_location

#: The key for pseudonyms comes from this environment variable; without it, a public one is used, with a warning.
KEY_VARIABLE = "PSEUDONYM_KEY"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text`` and columns that describe it."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def vocabulary(name: str) -> bytes:
    """The content of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def pseudonym_key() -> str:
    """The key that pseudonyms depend on."""
    if KEY_VARIABLE not in os.environ:
        warnings.warn(f"{KEY_VARIABLE} isn't set: anybody can turn these pseudonyms back", stacklevel=2)
    return os.environ.get(KEY_VARIABLE, "not a secret")


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of all texts, compared with an edited text and the next document."""
    compared = order_minhash.compare_edits(documents(spark, tables_dir))
    return compared.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        F.array_join("fingerprint", "").alias("fingerprint"),
        F.array_join("edited_fingerprint", "").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def private_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms of the same format."""
    replaced = pseudonyms.replace_private(documents(spark, tables_dir), pseudonym_key())
    return replaced.select("doc_id", "text", "found")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return hamming_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0").select("vec_id"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every text's token ids and of what they decode to."""
    return bpe_transducer.round_trips(documents(spark, tables_dir), vocabulary("byte_bpe_multi_50k.tiktoken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, a row for each piece."""
    pieces = packing.pack(documents(spark, tables_dir), vocabulary("word_bpe_49k.json"), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def fewest_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 4,096 tokens as possible, a row for each piece."""
    pieces = repacking.pack(documents(spark, tables_dir), vocabulary("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", F.col("piece").cast("int").alias("piece"), "start", "length",
        F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset",
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return scan_search.search(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier one holds, and the offsets of what was cut."""
    return repeated_lines.remove_repeated_lines(documents(spark, tables_dir)).select("doc_id", "text", "removed")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as compressed token ids and read back."""
    location = new_location(spark, "tokens")
    token_store.write_tokens(documents(spark, tables_dir), location, vocabulary("byte_bpe_50k.json"), end_id=0)
    stored = token_store.read_tokens(spark, location)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for judging the classifier."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_model(docs: DataFrame, tables_dir: str) -> quality_vote.NeighbourVote | None:
    """The classifier learned from the labels that aren't held out."""
    labels = docs.sparkSession.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return quality_vote.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every text, by the votes of labelled neighbours."""
    docs = documents(spark, tables_dir)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_vote.score(quality_model(docs, tables_dir), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known licence that each document is, and those that its lines name."""
    return licenses.scan(documents(spark, tables_dir), licenses.known_licenses(spark))
