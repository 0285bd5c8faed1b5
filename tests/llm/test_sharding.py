import zlib
from collections import Counter, defaultdict

from tripwright.llm.sharding import interleave_sources


def check(docs, shards=16):
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    rows = interleave_sources(docs, shards).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == texts
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows


def test_shards_are_equal_and_gapless(odd_documents, clashing_documents, no_documents):
    check(odd_documents)
    check(odd_documents, 7)
    check(clashing_documents)
    assert check(no_documents) == []


def test_every_shard_has_the_mixture_of_the_whole(spark):
    rows = [(i, f"text {i}", "big" if i % 3 else f"s{i % 5}") for i in range(6000)] + [(10_000 + i, "one", f"rare{i}") for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    source = {r[0]: r[2] for r in rows}
    mix = defaultdict(Counter)
    for r in check(docs):
        mix[r.shard][source[r.doc_id]] += 1
    for name, total in Counter(source.values()).items():
        if total > 100:
            assert all(abs(m[name] - total / 16) <= 12 for m in mix.values())  # 160 sources of one row fall at random
    rare = [sum(n for s, n in m.items() if s.startswith("rare")) for m in mix.values()]
    assert 0 < min(rare) and max(rare) < 30  # sources of one row don't pile up in one shard


def test_the_seed_decides_the_order(odd_documents):
    def order(seed):
        return [(r.doc_id, r.shard, r.slot) for r in interleave_sources(odd_documents, seed=seed).orderBy("shard", "slot").collect()]

    assert order(1) == order(1) != order(2)
