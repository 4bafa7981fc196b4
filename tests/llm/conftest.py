import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: null, empty, repeated, with odd white space and characters, very long, and a null id."""
    texts = ["", None, " ", "one", "one", "a  b \n\n  c\t'll 12 ?!", "漢字 🙂 é\x85x\x1cy", "x " * 20_000, "<|endoftext|> | a|b |"]
    rows = [(k, text, "x", "x") for k, text in enumerate(texts)] + [(3, "one", "y", "y"), (None, "no id", "z", "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, digest string")
