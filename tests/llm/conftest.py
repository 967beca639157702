"""Small document tables made up for these tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    """Made-up prose without a repeated phrase."""
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, empty and very long texts, repeated rows and repeated keys."""
    rng = random.Random(3)
    long = prose(rng, 60_000)
    rows = [
        (1, prose(rng, 80), "en", "a", 5), (1, prose(rng, 80), "en", "a", 5), (2, None, None, None, None), (3, "", "en", "b", 0),
        (None, prose(rng, 30), "en", None, 7), (4, long, "fr", "a", 1), (5, "one", "fr", "a", 1), (6, " \n\t ", "fr", "a", 1), (7, "ÉTÉ… 中文   x'll ***", "fr", "b", 9),
    ]
    return rows + [rows[0], rows[0]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
