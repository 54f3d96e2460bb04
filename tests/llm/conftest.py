import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score double, size string"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text, source), with columns whose names clash with results."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, s, None, 0.5, "clash") for i, t, s in rows], DOCUMENT)
    return build


@pytest.fixture
def words():
    """Builds reproducible texts of made-up words."""
    def build(n, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))
    return build
