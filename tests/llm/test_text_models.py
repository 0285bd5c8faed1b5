import math
import random
from collections import Counter

import numpy as np
import pytest

from tripwright.llm.decontamination import drop_leaks, find_leaks
from tripwright.llm.lm_scoring import score_documents
from tripwright.llm.toxicity import drop_toxic, fit, score_texts
from tripwright.llm.training_order import document_places, read_training_order, training_places, write_training_order


def prose(rng, n):
    """Made-up words in random order."""
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(n))


def test_toxic_texts_with_unseen_spellings_score_high(spark, clashing_documents, no_documents):
    rng = random.Random(1)
    rows = []  # the insult is made up for the test
    for i in range(600):
        toxic = i % 4 == 0
        insult = rng.choice(["blorgwit", "blorgwits", "blorgwitty"]) if i < 500 else "xblorgwit!"
        words = prose(rng, 60).split() + [insult] * (2 * toxic)
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(table.select("doc_id", "text"), table.where("doc_id < 500").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score_texts(table, model).collect()}
    right = [(scores[i] >= 0.3) == (i % 4 == 0) for i in range(500, 600)]
    assert sum(right) >= 95
    assert score_texts(clashing_documents, model).where("score BETWEEN 0 AND 1").count() == clashing_documents.count()
    kept = drop_toxic(table, model)
    assert kept.columns == table.columns and 420 <= kept.count() <= 480
    one_label = fit(table.select("doc_id", "text"), table.where("toxic = 0").select("doc_id", "toxic"))
    assert score_texts(table, one_label).select("score").distinct().count() == 1
    assert score_texts(no_documents, fit(no_documents, table.limit(0).select("doc_id", "toxic"))).count() == 0


def test_benchmark_items_are_found_despite_small_edits(spark, odd_documents, no_documents):
    rng = random.Random(2)
    items = [(i, prose(rng, rng.randint(12, 50))) for i in range(30)] + [(90, None), (91, ""), (92, "short")]
    rows, wanted = [], set()
    for doc in range(200):
        text, extra = prose(rng, 200), ""
        if doc % 2:
            item, passage = items[rng.randrange(30)]
            letters = list(passage)
            for _ in range(int(len(letters) * 0.05) if doc % 4 == 1 else 0):
                at = rng.randrange(len(letters))
                letters[at] = rng.choice(["", "q", letters[at] + "z"])
            extra = " \n " + "".join(letters).upper() + " "
            wanted.add((doc, item))
        rows.append((doc, text + extra + text))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == wanted
    assert {r.doc_id for r in drop_leaks(docs, bench).collect()} == set(range(0, 200, 2))
    assert find_leaks(odd_documents, bench).count() == find_leaks(no_documents, bench).count() == 0
    assert drop_leaks(odd_documents, bench.limit(0)).count() == odd_documents.count()


def test_scores_match_counting_pairs(spark, clashing_documents, no_documents):
    rng = random.Random(3)
    texts = {i: " ".join(rng.choices("the cat sat on a mat".split(), k=rng.randint(0, 12))) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    own = {i: Counter(zip(["<s>", *t.split()], t.split())) for i, t in texts.items()}
    pairs = sum(own.values(), Counter())
    singles = Counter(w for t in texts.values() for w in t.split())
    total = sum(singles.values())
    starts = sum(n for (a, _), n in pairs.items() if a == "<s>")
    for r in score_documents(docs).collect():
        logs = [
            n * (math.log((pairs[a, b] - n) / (starts if a == "<s>" else singles[a])) if pairs[a, b] > n else math.log(0.4 * singles[b] / total))
            for (a, b), n in own[r.doc_id].items()
        ]
        assert r.n_words == len(texts[r.doc_id].split())
        assert r.score == (pytest.approx(sum(logs) / r.n_words) if logs else None)
    assert score_documents(clashing_documents).count() == clashing_documents.select("doc_id").distinct().count()
    assert score_documents(no_documents).count() == 0


def test_rare_words_are_counted_and_unseen_ones_score_low(spark):
    rng = random.Random(4)
    names = [f"name{i}" for i in range(400)]
    texts = {i: " ".join(f"the {names[i]} {names[i + 1]} own{i}a own{i}b own{i}c" for _ in range(3)) for i in range(399)}
    texts[1000] = " ".join(f"never{k}" for k in range(100))
    texts[1001] = " ".join(["again"] * 100)
    # the words of two texts, each far below a millionth of a large corpus, in their usual order
    texts[1002] = texts[1003] = " ".join(rng.sample([f"rare{k}" for k in range(100)], 100))
    score = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    total = sum(len(t.split()) for t in texts.values())
    assert score[1000] == pytest.approx(math.log(0.4 * 0.4 / total))
    assert score[1001] == pytest.approx(score[1000])
    assert all(s > score[1000] + 1 for i, s in score.items() if i not in (1000, 1001))
    assert score[1002] == score[1003] == pytest.approx((99 * math.log(1 / 2) + math.log(1 / len(texts))) / 100)


def test_places_are_a_permutation():
    for total in (1, 2, 3, 17, 1000, 4097):
        places = training_places(np.arange(total), total, key=5)
        assert sorted(places.tolist()) == list(range(total))
    assert training_places(np.arange(1000), 1000, 5).tolist() != training_places(np.arange(1000), 1000, 6).tolist()


def test_records_hold_every_id_of_their_documents(spark, odd_documents, tmp_path):
    from tokenizers import Tokenizer

    from tripwright.llm.tokens import tokenizer_path

    stored, path = str(tmp_path / "docs"), str(tmp_path / "order")
    odd_documents.write.parquet(stored)
    docs = spark.read.parquet(stored)
    total = write_training_order(docs, path, length=64, per_shard=100)
    rows = {r.place: r for r in read_training_order(spark, path).collect()}
    assert sorted(rows) == list(range(total))
    assert all(r.shard == r.place // 100 for r in rows.values())
    plain = Tokenizer.from_file(tokenizer_path())
    ids = {r.doc_id: [*plain.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    assert sum(len(r.ids) // 2 for r in rows.values()) == sum(map(len, ids.values()))

    expected, covered = {place: [] for place in rows}, {d: [] for d in ids}
    for p in document_places(spark, path).orderBy("place", "offset").collect():
        assert p.offset == len(expected[p.place])
        if p.offset == 0:
            assert (rows[p.place].doc_id, rows[p.place].start) == (p.doc_id, p.start)
        expected[p.place] += ids[p.doc_id][p.start : p.start + p.length]
        covered[p.doc_id].append((p.start, p.start + p.length))
    assert {place: np.frombuffer(r.ids, "<u2").tolist() for place, r in rows.items()} == expected
    for doc, spans in covered.items():
        spans.sort()
        assert [0, *(b for _, b in spans)] == [*(a for a, _ in spans), len(ids[doc])]


def test_reading_goes_on_from_any_place(spark, odd_documents, tmp_path):
    stored, path = str(tmp_path / "docs"), str(tmp_path / "order")
    odd_documents.write.parquet(stored)
    total = write_training_order(spark.read.parquet(stored), path, length=64, per_shard=100)
    everything = read_training_order(spark, path).orderBy("place").collect()
    for start, stop in ((0, None), (1, None), (99, None), (100, 101), (150, 350), (total - 1, None), (total, None), (total + 500, None), (7, 7)):
        assert read_training_order(spark, path, start, stop).orderBy("place").collect() == everything[start:stop]
    with pytest.raises(ValueError):
        read_training_order(spark, path, -1)


def test_training_order_of_odd_tables(spark, no_documents, clashing_documents, tmp_path):
    assert write_training_order(no_documents, str(tmp_path / "none")) == 0
    assert read_training_order(spark, str(tmp_path / "none")).count() == 0
    assert document_places(spark, str(tmp_path / "none")).count() == 0
    stored = str(tmp_path / "docs")
    clashing_documents.write.parquet(stored)
    docs = spark.read.parquet(stored)
    write_training_order(docs, str(tmp_path / "clash"), length=64)
    found = document_places(spark, str(tmp_path / "clash")).where("start = 0").groupBy("doc_id").count()
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, docs.groupBy("doc_id").count().collect()), key=str)
