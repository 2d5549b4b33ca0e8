"""Scores text quality by weak supervision.

Each rule looks at one trait of a text and votes good (1), bad (0) or abstains
(-1). Expectation maximisation over the votes of all documents estimates how
often each rule is right, and a document is kept if its posterior probability of
being good is high enough, instead of having to pass every rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.label_model import LabelModel, fit_labels
from lotwise.llm.texts import column, settled, whole_row

TRAITS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, "
          "n_distinct_words long, n_upper long, n_marked_words long, n_bare_marks long, n_function_words long")
N_RULES = 9
SPACE, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    b"the be to of and that have with in is it for was on are der die und das ist von mit den zu nicht ein eine im "
    b"le la les de des et est un une que dans qui pas en el los las y por con para del se no su".split())


def text_traits(text: str | None) -> tuple[int, ...]:
    """The traits of one text in the order of ``TRAITS``; a missing text is empty.

    Words are split at ASCII white space. ``n_dup_lines`` counts lines with a word
    that equal an earlier line, ``n_repeat_words`` the words inside windows of five
    words that occur twice or more in the text.
    """
    data = text.encode() if text else b""
    words = data.split()
    n = len(words)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    number = dict(zip(words, range(n)))
    repeated = 0
    if n > 5 and len(number) < n:
        ids = np.fromiter(map(number.__getitem__, words), np.int64, n)
        window = ids[:-4]
        for k in range(1, 5):  # windows as numbers: each step ranks the pairs seen so far
            window = window * n + ids[k:n - 4 + k]
            if k < 4:
                window = np.unique(window, return_inverse=True)[1]
        _, at, count = np.unique(window, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(count[at] > 1)
        covered = np.zeros(n + 5, np.int64)
        covered[starts] += 1
        covered[starts + 5] -= 1
        repeated = int(np.count_nonzero(np.cumsum(covered)))
    spaces = len(data) - len(data.translate(None, SPACE))
    upper = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (n, len(text or "") - spaces, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated, len(lines), len(number), upper, *marked_words(words), len(FUNCTION_WORDS.intersection(number)))


def marked_words(words: list[bytes]) -> tuple[int, int]:
    """Words that end with a doubled mark, such as ``!!`` or ``***``, and marks that stand alone."""
    joined = b" " + b" ".join([*words, b""])
    return (sum(joined.count(mark * 2 + b" ") for mark in (b"!", b"?", b"*", b"#", b"$", b"%", b"&")),
            sum(map(words.count, (b"|", b"*", b"-", b"#", b">"))))


def _traits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in TRAITS.split(", ")]
    for texts in batches:
        yield pd.DataFrame([text_traits(t) for t in texts], columns=names, dtype=np.int64)


def traits(text: Column) -> Column:
    """:func:`text_traits` of a text column as a struct, worked out once per row."""
    return F.pandas_udf(_traits, TRAITS).asNondeterministic()(text)


def votes(t: Column) -> list[Column]:
    """The rules over a struct of traits; each gives 1, 0 or -1."""
    words, lines = F.greatest(t["n_words"], F.lit(1)), F.greatest(t["n_lines"], F.lit(1))

    def rule(share: Column, good: float, bad: float) -> Column:
        """Good up to one share, bad from another on."""
        return F.when(share <= good, 1).when(share >= bad, 0).otherwise(-1)

    long = t["word_chars"] / words
    return [
        F.when(t["n_words"] >= 10, 1).otherwise(0),
        F.when(long.between(3, 10), 1).when((long < 2) | (long > 15), 0).otherwise(-1),
        rule(t["n_symbols"] / words, 0.05, 0.2),
        rule(t["n_dup_lines"] / lines, 0.1, 0.3),
        rule(t["n_repeat_words"] / words, 0.05, 0.2),
        rule(t["n_upper"] / F.greatest(t["word_chars"], F.lit(1)), 0.15, 0.4),
        rule(t["n_marked_words"] / words, 0.02, 0.2),
        rule(t["n_bare_marks"] / words, 0.02, 0.2),
        # Short texts have few function words; from 50 words on, five are usual.
        F.when(t["n_function_words"] * 10 >= F.least(t["n_words"], F.lit(50)), 1).when((t["n_function_words"] <= 1) & (t["n_words"] >= 50), 0).otherwise(-1),
    ]


def fit(rated: DataFrame) -> LabelModel:
    """Estimate the rules' accuracies from the ``traits`` of all documents that pass the base rule."""
    return fit_labels(rated.where(~base_failed(F.col("traits"))).select(F.array(*votes(F.col("traits"))).alias("votes")), N_RULES)


def base_failed(t: Column) -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (t["n_words"] < 10) | (100 * t["n_repeat_words"] > 20 * t["n_words"])


def rated_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``traits``, ``base_failed``, the posterior
    ``chance`` of being good, and ``kept``.

    Missing, empty and very short texts fail the base rule.
    """
    rated = settled(docs.select(column(id_column).alias("doc_id"), traits(column(text_column)).alias("traits")))
    failed, chance = base_failed(F.col("traits")), fit(rated).probability(votes(F.col("traits")))
    return rated.select("doc_id", "traits", failed.alias("base_failed"), chance.alias("chance"),
                        (~failed & (chance >= threshold)).alias("kept"))


def good_documents(docs: DataFrame, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text passes the base rule and is more likely good
    than ``threshold``. Missing, empty and very short texts go."""
    rated = docs.select(whole_row(docs).alias("row"), traits(column(text_column)).alias("traits"))
    chance = fit(rated).probability(votes(F.col("traits")))
    return rated.where(~base_failed(F.col("traits")) & (chance >= threshold)).select("row.*")
