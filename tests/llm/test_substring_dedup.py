import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwright.llm import substring_dedup
from tripwright.llm.substring_dedup import remove_repeats


def expected(rows, width=13):
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    order = [float("inf") if i is None else i for i, _ in texts]
    first = {}
    for o, (_, words) in zip(order, texts):
        for k in range(len(words) - width + 1):
            window = tuple(words[k : k + width])
            first[window] = min(o, first.get(window, o))
    out = []
    for o, (i, words) in zip(order, texts):
        gone = set()
        for k in range(len(words) - width + 1):
            if first[tuple(words[k : k + width])] < o:
                gone.update(range(k, k + width))
        out.append((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(out, key=repr)


def returned(docs, **kwargs):
    return sorted(map(tuple, remove_repeats(docs, **kwargs).collect()), key=repr)


@pytest.fixture(scope="module")
def sharing(spark):
    """Made-up texts that share passages of 5 to 60 words at all offsets."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    passages = [rng.choices(words, k=n) for n in (5, 12, 13, 14, 19, 20, 26, 60)]
    rows = []
    for i in range(400):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += rng.choices(words, k=rng.randint(0, 30))
            passage = rng.choice(passages)
            cut = rng.randint(0, 6)
            text += passage[cut:] if rng.random() < 0.5 else passage[: len(passage) - cut]
        rows.append((i * 3 % 400, rng.choice([" ", "\n", "\t "]).join(text)))
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("width", [2, 5, 13, 14])
def test_shared_passages_equal_a_plain_search(sharing, width):
    rows = [tuple(r) for r in sharing.collect()]
    got = returned(sharing, width=width)
    assert got == expected(rows, width)
    assert sum(r[3] for r in got) > 1000


def test_many_buckets_and_partitions(sharing, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 500)
    assert returned(sharing.repartition(40)) == expected([tuple(r) for r in sharing.collect()])


def test_odd_rows(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert returned(odd_documents) == expected(rows)


def test_repeated_and_missing_ids_and_clashing_columns(clashing_documents):
    docs = clashing_documents.select("*", *[F.lit("x").alias(c) for c in ("id", "place", "version", "spots")])
    assert returned(docs) == expected([(r.doc_id, r.text) for r in clashing_documents.collect()])


def test_empty_table(no_documents):
    assert remove_repeats(no_documents).columns == ["doc_id", "text", "n_words", "n_removed"]
    assert remove_repeats(no_documents).count() == 0


def test_numbers_survive_packing():
    numbers = np.array([0, 3, 70_000, 1, 2**31])
    assert substring_dedup._unpacked(substring_dedup._packed(numbers)).tolist() == numbers.tolist()
