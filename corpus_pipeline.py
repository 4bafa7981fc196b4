"""From raw documents to packed training sequences, one written stage after the other.

Low-quality texts go, one document of each group of near-duplicates stays,
lines and passages that an earlier document holds are cut out, personal data is replaced by
pseudonyms, and what is left is tokenized and packed. Every stage but the last
returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.llm import jobs, packing, pseudonyms, quality_vote, repeated_lines, simhash
from screenwise.session import new_location, ship_package


def _plain(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with the other columns named by their place, so that none is taken for an operator's."""
    return docs.select(*[F.col(f"`{name}`").alias(_names(docs)[name]) for name in docs.columns])


def _names(docs: DataFrame) -> dict[str, str]:
    return {name: name if name in ("doc_id", "text") else f"column_{place}" for place, name in enumerate(docs.columns)}


def _restored(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``changed``, which come from ``_plain``, with the columns of ``docs`` and the length of their texts."""
    length = F.char_length("text").cast("long")
    return changed.select(*[(length if name == "n_chars" else F.col(new)).alias(name) for name, new in _names(docs).items()])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that labelled neighbours vote for."""
    ship_package(spark)
    return docs.where(quality_vote.score(jobs.quality_model(docs, sf_dir), F.col("text")) >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, null ids last.

    Rows that share an id, or have none, are documents of their own.
    """
    location = new_location(spark, "keyed")
    _plain(docs).withColumn("_row", F.monotonically_increasing_id()).write.parquet(location)  # written, so that the keys stay
    keyed = spark.read.parquet(location)
    firsts = simhash.near_duplicates(keyed, row_key="_row").where("_row = component_key").select("_row")
    return _restored(keyed.join(firsts, "_row", "left_semi"), docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines and passages that an earlier document holds; documents with nothing left go."""
    left = repeated_lines.remove_repeated_lines(_plain(docs)).where("removed = array() or trim(text) <> ''")
    return _restored(left, docs)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with pseudonyms for personal numbers, dates and addresses."""
    return _restored(pseudonyms.replace_private(_plain(docs), jobs.pseudonym_key()), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their ids and their place in training sequences."""
    return packing.pack(docs, jobs.vocabulary("word_bpe_49k.json"), end_id=2, keep_memory=False)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("repeated_lines", without_repeated_lines),
    ("private_data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each is written to shared scratch space and read by the next."""
    docs, location = jobs.documents(spark, sf_dir), new_location(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{location}/{name}")
        docs = spark.read.parquet(f"{location}/{name}")
    return docs
