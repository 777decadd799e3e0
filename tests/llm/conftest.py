"""A small documents table with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def prose(rng: random.Random, n: int, syllables: str = "ka to mi re su no ha li pe du") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 5))) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, ties, nulls, empty and long texts, repeated rows."""
    rng = random.Random(4)
    base, passage = prose(rng, 120), prose(rng, 30)
    texts = [prose(rng, rng.randrange(1, 90)) for _ in range(25)]
    texts += [base, base, base.upper(), base.replace("ka", "ko", 2), base + " " + prose(rng, 20), base + " " + prose(rng, 60)]
    texts += [f"{prose(rng, 15)}\n{passage}. {prose(rng, 15)}" for _ in range(4)]
    texts += [None, "", " \n\t ", "eins zwei", "Eins  ZWEI", "!!! ???", "é" * 200, "=" * 900, "ab" * 300, prose(rng, 9000)]
    found = [(i, t, ("xx", "yy", None)[i % 3], ("a", "b", "", None)[i % 4], None, 0.5) for i, t in enumerate(texts)]
    return found


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as a table with a column whose name results use too."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
