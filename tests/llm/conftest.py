"""Rows that every corpus operator has to cope with."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, n int, row string, key string, `found.hit` string, lines string"
PROSE = ("The river was low that summer and the boats lay on their sides in the mud. "
         "Nobody went to the harbour for weeks, and the nets dried in the sun on the wall. ")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented texts: missing ids and texts, repeated rows, ties, blank and very long
    texts, and columns named like those that the operators add."""
    texts = [(1, PROSE * 2), (2, PROSE * 2), (2, PROSE * 2), (None, PROSE), (None, None), (3, None), (4, ""),
             (5, " \n\n \t"), (6, "word"), (7, "x" * 300_000), (8, "tall ships sail " * 20_000), (9, "a\nb\nc\nd"),
             (10, "z\na\nb\nc\n\nend"), (11, "日本語 🙂 é ▁ <|endoftext|>")]
    return spark.createDataFrame([(i, t, 1, "r", "k", "h", "l") for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark, odd_docs):
    return odd_docs.limit(0)
