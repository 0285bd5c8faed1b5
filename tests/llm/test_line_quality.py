import re
from collections import Counter

from tripwright.llm.line_quality import host_boilerplate, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    earlier, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in earlier
            earlier.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def test_counts_match_a_plain_loop(odd_documents):
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    rows = judge_quality(odd_documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_overlapping_and_adjacent_repeats(spark):
    unit = [f"w{i}" for i in range(8)]
    texts = [
        " ".join(unit * 2),
        " ".join(unit + ["x"] + unit),
        " ".join(["same"] * 9),
        " ".join(["same"] * 8),
        " ".join(unit[:7] * 2),
        " ".join([*unit, "a", "b", *unit, "c", *unit[1:], "d"]),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'h' AS source")
    got = {r.doc_id: r.n_repeat_words for r in judge_quality(docs).collect()}
    assert got == {i: counts(t)[4] for i, t in enumerate(texts)}


def test_documents_made_of_host_boilerplate_are_rejected(spark):
    notice = "Please accept all of the cookies on this site before you go on reading it"
    own = [" ".join(f"word{i}x{k}" for k in range(40)) for i in range(40)]
    rows = [(i, f"{notice}\n{own[i]}", "a") for i in range(30)]
    rows += [(100, f"{notice}\nonly these eight words are of its own", "a")]
    rows += [(200, f"{notice}\nonly these eight words are of its own", "b")]
    rows += [(300 + i, own[39], "c") for i in range(50)]  # every copy of a page is a document
    rows += [(400 + i, own[38], "d") for i in range(10)]
    got = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {d for d, kept in got.items() if not kept} == {100, *range(300, 350)}


def test_boilerplate_of_few_documents_is_found_on_a_large_host(spark):
    notice = "Please accept all of the cookies on this site before you go on reading it"
    clean = [(i, " ".join(f"word{i}x{k}" for k in range(40)), "a") for i in range(1000)]
    mostly_notice = [(2000 + i, f"{notice}\nonly these few words are page {i}", "a") for i in range(11)]
    partly_notice = [(3000 + i, f"{notice}\n{clean[i][1]}", "a") for i in range(5)]
    docs = spark.createDataFrame(clean + mostly_notice + partly_notice, "doc_id long, text string, source string")
    assert {r.doc_id for r in judge_quality(docs).where("NOT kept").collect()} == set(range(2000, 2011))


def test_repeated_ids_missing_hosts_and_clashing_columns(clashing_documents, no_documents):
    assert judge_quality(clashing_documents).count() == clashing_documents.count()
    assert judge_quality(no_documents).count() == 0
    assert host_boilerplate(no_documents).count() == 0
