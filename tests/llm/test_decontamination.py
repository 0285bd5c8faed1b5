import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripwright.llm.decontamination import SHORTEST, ItemIndex, drop_leaks, find_leaks


def spaced(text):
    return "".join(w + " " for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")).lower().encode()


def least_edits(item, text):
    """The fewest edits between ``item`` and any stretch of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, byte in enumerate(item):
        diagonal, row[0] = row[0], i + 1
        for j, other in enumerate(text):
            diagonal, row[j + 1] = row[j + 1], min(diagonal + (byte != other), row[j + 1] + 1, row[j] + 1)
    return min(row)


def expected(texts, items):
    found = {}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            wanted, held = spaced(item)[:-1], spaced(text)
            if not wanted:
                continue
            if len(wanted) < SHORTEST:
                if b" " + wanted + b" " in b" " + held:
                    found[i, k] = 0
            elif (edits := least_edits(wanted, held)) <= int(len(wanted) * 0.08):
                found[i, k] = edits
    return found


@pytest.fixture(scope="module")
def planted():
    """Made-up items of all lengths, and texts that hold them whole, edited, cut at either end or split between texts."""
    rng = random.Random(8)
    words = ["".join(rng.choices("aeilnrstu", k=rng.randint(2, 8))) for _ in range(300)]
    items = [" ".join(rng.choices(words, k=n)) for n in (1, 2, 2, 3, 3, 4, 5, 7, 9, 12, 16, 20, 25)] + ["", None]
    texts = [None, "", " "]
    for _ in range(90):
        item = list(rng.choice(items[:-2]))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            item[rng.randrange(len(item))] = rng.choice(["", "q", "zz"])
        item, kind = "".join(item), rng.randrange(5)
        before, after = (" ".join(rng.choices(words, k=rng.randint(0, 15))) for _ in range(2))
        half = len(item) // 2
        texts += [[f"{before} {item} {after}"], [item + " " + after], [before + "\n" + item], [before + " " + item[:half], item[half:] + " " + after], [item[2:] + " x"]][kind]
    return texts, items


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_items_found_equal_a_plain_alignment_in_any_batch(planted, size):
    texts, items = planted
    index, got = ItemIndex(list(range(len(items))), items), {}
    for k in range(0, len(texts), size):
        got |= {(k + text, item): edits for text, item, _, _, edits in index.find(pa.array(texts[k : k + size], pa.string()))}
    assert got == expected(texts, items)
    assert len(got) > 40


def test_places_point_at_the_item(planted):
    texts, items = planted
    for text, item, start, length, edits in ItemIndex(list(range(len(items))), items).find(pa.array(texts, pa.string())):
        if edits == 0:
            assert spaced(texts[text])[start : start + length] == spaced(items[item])[:-1]


def test_tables_with_clashing_columns(spark, planted, clashing_documents):
    texts, items = planted
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("*", *[F.lit("x").alias(c) for c in ("id", "item_id", "start", "edits")])
    wanted = expected(texts, items)
    assert {(r.doc_id, r.item_id): r.edits for r in find_leaks(docs, bench).collect()} == wanted
    kept = drop_leaks(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(range(len(texts))) - {text for text, _ in wanted})
    assert drop_leaks(clashing_documents, bench.limit(0)).count() == clashing_documents.count()
