import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null and empty texts, equal rows, a null id, a long text and a column that operators add."""
    long = " ".join(f"word{i % 997} and{i % 31}" for i in range(20_000))
    rows = [(1, "The cat sat on the mat.", 9), (2, None, 9), (3, "", 9), (None, "No id here, 中文 🤔\ttabs\n\nlines", 9),
            (5, long, 9), (6, "same row", 9), (6, "same row", 9), (7, " \n ", 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int")
