"""All stages of the corpus pipeline on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_whatever_their_names(spark, odd_docs, data_root):
    names = ["doc_id", "text", "removed", "found", "_row", "n_chars"]
    docs = odd_docs.select("doc_id", "text", "score", "digest", F.lit("kept").alias("_row"), F.char_length("text").cast("long")).toDF(*names)
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        changed = stage(spark, docs, f"{data_root}/sf0.001")
        assert changed.dtypes == docs.dtypes, name
        rows = changed.collect()
        assert rows and all(row._row == "kept" and row.removed in "xyz" and row.n_chars == (None if row.text is None else len(row.text)) for row in rows)
        assert stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0
    assert corpus_pipeline.packed(spark, docs, "").count() >= 11
