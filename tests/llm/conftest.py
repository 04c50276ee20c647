"""Small invented tables for the text operators, with the odd rows that real corpora have."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, root string, length string"


def documents(spark, texts, first_id=1):
    """A documents table of the given texts, with extra columns whose names the operators use, too."""
    rows = [(first_id + k, t, "en", "src0", None if t is None else len(t), 0.5, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, a very long one, exact copies, a repeated row and a row without an id."""
    long = " ".join(f"word{k % 977} and more" for k in range(60_000))
    plain = "The quick brown fox jumps over the lazy dog while nobody is looking at all."
    docs = documents(spark, [None, "", " \n\t ", plain, plain, long, "é" * 50, "a", "tab\tand\x00zero \U0001F600"])
    return docs.union(docs.filter("doc_id = 4")).union(docs.filter("doc_id = 7").selectExpr(
        "cast(null as long)", *docs.columns[1:]))


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
