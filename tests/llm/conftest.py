"""Small document tables with odd rows: NULLs, empty and long texts, repeats and clashing names."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_texts(seed: int, count: int) -> list[str]:
    """Made-up texts that share words, lines and passages."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 9))) for _ in range(150)]
    common = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 12))) + "." for _ in range(12)]

    def line() -> str:
        if rng.random() < 0.3:
            text = rng.choice(common)
            return rng.choice([text, text.upper() if text.isascii() else text, f"\t {text} \r", text])
        return " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))

    return ["\n".join(line() for _ in range(rng.randint(1, 15))) for _ in range(count)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    texts: list[str | None] = list(invented_texts(3, 60))
    texts += [None, "", " ", "\n", "\n\n", "a", "A b\x0bc\td", "x" * 50_000, "word " * 20_000, "é\u2028ß\u00a0ü #*$%&|<>", texts[0], texts[0], texts[1]]
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"host{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing_documents(odd_documents):
    """The odd documents twice over, some without an id, with columns named as results are."""
    from pyspark.sql import functions as F

    clash = ["n_lines", "n_words", "shard", "slot", "size", "kept", "score", "component_id", "host", "_id", "_text", "start", "key"]
    twice = odd_documents.unionAll(odd_documents).withColumn("doc_id", F.when(F.col("doc_id") % 9 != 4, F.col("doc_id")))
    return twice.select("*", *[F.lit("x").alias(c) for c in clash])
