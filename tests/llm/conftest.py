import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "digest string, node long, component long, size long, key long")


@pytest.fixture
def documents(spark):
    """Builds documents from texts; the last columns clash with names that operators use."""
    def build(texts, first_id=0):
        rows = [(first_id + i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", 1, 1, 1, 1)
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return build


@pytest.fixture
def words():
    """Draws made-up text of a given number of words."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghinorst", k=draw.randint(2, 9))) for _ in range(3000)]
    return lambda n: " ".join(draw.choices(vocabulary, k=n))
