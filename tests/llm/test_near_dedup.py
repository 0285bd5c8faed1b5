import random
import re

from tripwright.llm.components import components
from tripwright.llm.near_dedup import drop_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORD.findall((text or "").translate(FOLD))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def groups(rows):
    """The smallest id that links of all pairs lead to."""
    sets = [(doc, shingles(text)) for doc, text in rows]
    root = {doc: doc for doc, _ in rows}
    changed = True
    pairs = [(a, b) for i, (a, x) in enumerate(sets) for b, y in sets[i + 1 :] if x and y and 100 * len(x & y) >= 75 * len(x | y)]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {doc: (len(s), root[doc]) for doc, s in sets}


def test_matches_comparing_all_pairs(spark, odd_documents):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    for base in range(12):
        text = rng.choices(words, k=rng.choice([4, 12, 90, 250]))
        for copy in range(15):
            edited = list(text)
            for _ in range(rng.randint(0, max(len(text) // 40, 1))):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            rows.append((1000 + 100 * base + copy, " ".join(edited)))
    rng.shuffle(rows)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_copies_linked_only_through_one_original_stay_together(spark):
    rng = random.Random(5)
    original = [f"w{i}" for i in range(204)]
    rows = [(10_000, " ".join(original))]
    for copy in range(6000):
        edited = list(original)
        for at in rng.sample(range(4, 200, 5), 5):
            edited[at] = f"edit{copy}x{at}"
        rows.append((copy, " ".join(edited)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert [r.component_id for r in got.select("component_id").distinct().collect()] == [0]


def test_odd_tables(clashing_documents, no_documents):
    assert near_duplicates(clashing_documents).count() == clashing_documents.count()
    left = drop_near_duplicates(clashing_documents)
    assert left.columns == clashing_documents.columns and 0 < left.count() < clashing_documents.count()
    assert near_duplicates(no_documents).count() == 0


def test_a_long_chain_is_one_component(spark):
    order = list(range(1500))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (5000, 5001), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {n: 0 for n in range(1, 1500)} | {5001: 5000}
