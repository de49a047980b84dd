"""Small documents with odd rows: nulls, empty and long texts, ties, repeats and clashing column names."""

import os

import pytest

PROSE = " ".join(f"word{i % 97} thing{i % 89} of{i % 83}" for i in range(60))
OTHER = " ".join(f"river{i % 71} stone{i % 67} by{i % 61}" for i in range(60))


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(1, PROSE, "b"), (2, PROSE + "\n", "a"), (3, PROSE.replace("word5 ", "changed "), None), (4, None, "a"),
            (5, "", "a"), (6, " \t\n", "b"), (7, OTHER, "b"), (7, OTHER, "b"), (8, "Grüße\x0bÉté 😀 x", "c"),
            (None, "short text", "c"), (9, "line one of the page here\n" * 40, "c"), (10, "x" * 300_000 + " end", "a")]
    # The last columns carry names that the operators use themselves.
    return spark.createDataFrame([(*r, 0, "n", True) for r in rows],
                                 "doc_id long, text string, source string, size long, node string, kept boolean")
