"""Small made-up documents with the odd rows that every operator must bear."""

from __future__ import annotations

import random

import pytest

from watchlens.llm.runs import share_package

# Names that the operators use themselves.
CLASHING = "row name size key node words doc of _size _key copy score rejected group"


@pytest.fixture(scope="session", autouse=True)
def importable(spark):
    share_package(spark)


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, lang, source): nulls, empty and long texts, copies, a repeated row."""
    rng = random.Random(3)
    texts = [sentence(rng, 80) for _ in range(12)]
    rows = [(i, text, "en", f"s{i % 3}") for i, text in enumerate(texts)]
    rows += [(20, None, "en", "s0"), (21, "", None, None), (22, " \n ", "en", None), (23, "!?", "en", "s1"),
             (24, "one", "en", "s1"), (25, sentence(rng, 30_000), "en", "s2"), (26, "x" * 50_000, "en", "s2"),
             (30, texts[0].replace(" ", "\n  "), "en", "s0"), (31, texts[0], "en", "s1"),
             (40, texts[1], "en", "s1"), (40, texts[1], "en", "s1"), (None, texts[2], "en", "s1")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with extra columns whose names clash with those of the operators."""
    from pyspark.sql import functions as F

    frame = spark.createDataFrame(odd_rows, "doc_id long, text string, lang string, source string")
    return frame.withColumns({name: F.lit("extra") for name in CLASHING.split()})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
