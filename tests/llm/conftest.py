import numpy as np
import pytest

WORDS = "river stone garden market window letter summer winter bridge mountain coffee paper silver yellow morning evening station castle forest island".split()


@pytest.fixture
def prose():
    """A maker of invented sentences: prose(words, seed)."""

    def make(n, seed=0):
        draw = np.random.default_rng(seed)
        return " ".join(f"{WORDS[a]}{b}" for a, b in zip(draw.integers(0, len(WORDS), n), draw.integers(0, 1000, n), strict=True))

    return make


@pytest.fixture
def documents(spark):
    """Documents from (doc_id, text) rows, with further columns whose names could clash."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", "src", None, 1, 2, "x") for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, score int, key int, n_lines string").repartition(3)

    return make
