"""Small tables of documents for the tests. All text is made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

ODD = [None, "", " ", "\n\t ", "word", "é\x1c x  y　", "It's 12,5% \U0001f600 don't", "ΟΔΟΣ İstanbul ﬁn", "a.b,c!! ...", "x" * 5000]


def sentence(seed: int, words: int = 60) -> str:
    """Random words that no other seed repeats in this order."""
    rng = random.Random(seed)
    return " ".join(rng.choice("ba ko ri tu ne sol mir dan pel vos gri".split()) + rng.choice("lo na ti ser mu".split()) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """``doc_id`` and ``text``, and columns with names that operators use themselves."""
    rows = [(first + i, text, "clash", 1, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, block int, score double")
