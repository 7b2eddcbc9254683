"""Small documents made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def prose(seed: int, words: int = 80) -> str:
    """Made-up prose: short words in random order."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ne", "ru", "ta"], rng.integers(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, an empty, a blank and a long text, equal texts, and a column whose name
    operators use themselves."""
    rows = [
        (1, prose(1), "en", "a", 1, "x"), (2, prose(1), "en", "a", 1, "x"), (3, None, None, None, None, None),
        (4, "", "en", "b", 0, ""), (5, " \n\t", "en", None, 3, "y"), (6, prose(6, 30_000), None, "b", 9, "z"),
        (None, prose(7), "de", "b", 2, "z"), (8, "one", "de", "b", 3, "z"), (9, "née 😀 " * 40, "fr", "a", 5, None),
    ]
    return spark.createDataFrame(rows, DOCS)
