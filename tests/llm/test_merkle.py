import hashlib

import pytest
from pyspark.sql import functions as F

from tripwright.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in merkle.COLUMNS])


def root_and_siblings(nodes):
    """The root of a plain tree over ``nodes`` and, for each, the hashes beside its way up."""
    siblings, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for k in members[i]:
                siblings[k].append(nodes[i + 1])
            for k in members[i + 1]:
                siblings[k].append(nodes[i])
        members = [sum(members[i : i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def expected(rows):
    """Leaf, root of its tree, root of all and siblings of every row."""
    trees = {}
    for row in rows:
        trees.setdefault(row["lang"], []).append(((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row)), row))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    folded = {lang: root_and_siblings([x[0][2] for x in sorted(trees[lang], key=lambda x: x[0])]) for lang in order}
    root, above = root_and_siblings([folded[lang][0] for lang in order])
    out = []
    for lang, upper in zip(order, above):
        for (key, row), own in zip(sorted(trees[lang], key=lambda x: x[0]), folded[lang][1]):
            out.append((row["doc_id"], key[2], folded[lang][0], root, h(*own, *upper)))
    return sorted(out, key=repr)


def returned(proofs):
    rows = proofs.select("doc_id", "leaf", "subroot", "root", merkle.witness_hash(F.col("left"), F.col("right")).alias("w"))
    return sorted(map(tuple, rows.collect()), key=repr)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 13, 31])
def test_a_growing_tree_equals_a_plain_one(size):
    nodes = [h(str(i)) for i in range(size)]
    tree = merkle.GrowingTree(size)
    for node in nodes:
        tree.append(node)
    root, siblings = root_and_siblings(nodes)
    assert tree.close()[0] == root
    assert [[a + b for a, b in zip(x, y) if a + b] for x, y in zip(tree.left, tree.right)] == siblings


def test_manifest_of_odd_rows(odd_documents):
    assert returned(merkle.manifest(odd_documents)) == expected(odd_documents.collect())


def test_repeated_and_missing_ids_and_clashing_columns(clashing_documents):
    docs = clashing_documents.select("*", *[F.lit("x").alias(c) for c in ("tree", "pos", "node", "root", "leaf", "left", "id", "of")])
    assert returned(merkle.manifest(docs)) == expected(clashing_documents.collect())


def test_small_blocks_make_the_same_tree(odd_documents):
    assert returned(merkle.manifest(odd_documents, levels=2)) == expected(odd_documents.collect())


def test_changed_rows_are_found(odd_documents):
    proofs = merkle.manifest(odd_documents)
    changed = odd_documents.withColumn("n_chars", F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    rows = merkle.verify(changed, proofs).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.verified == (r.doc_id % 5 != 0) == (r.folded_root == r.root) for r in rows)


def test_unknown_and_repeated_ids_are_not_verified(odd_documents):
    twice = merkle.manifest(odd_documents.unionAll(odd_documents.where("doc_id = 3")))
    extra = odd_documents.unionAll(odd_documents.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))
    rows = merkle.verify(extra, twice).collect()
    assert sorted((r.doc_id for r in rows if not r.verified), key=repr) == [3, None]


def test_empty_table(no_documents):
    proofs = merkle.manifest(no_documents)
    assert proofs.columns == ["doc_id", "leaf", "left", "right", "subroot", "root"]
    assert merkle.verify(no_documents, proofs).count() == 0
