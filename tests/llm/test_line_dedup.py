from collections import defaultdict

from tripwright.llm.line_dedup import dedup_lines

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip("\t\n\x0b\x0c\r ").translate(FOLD)


def expected(rows, min_chars=20, min_docs=3):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        keep = []
        for line in lines:
            docs = holders[key(line)]
            last = max((d for d in docs if d is not None), default=None)
            if len(key(line)) < min_chars or len(docs) < min_docs or doc == last:
                keep.append(line)
        out.append((doc, "\n".join(keep), len(lines), len(lines) - len(keep)))
    return out


def by_text(rows):
    return sorted(map(tuple, rows), key=repr)


def test_matches_a_plain_loop_over_all_lines(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    got = by_text(dedup_lines(odd_documents).collect())
    assert got == by_text(expected(rows))
    assert sum(r[3] for r in got) > 10


def test_repeated_ids_missing_ids_and_clashing_columns(clashing_documents):
    rows = [(r.doc_id, r.text) for r in clashing_documents.collect()]
    assert by_text(dedup_lines(clashing_documents).collect()) == by_text(expected(rows))


def test_empty_table(no_documents):
    assert dedup_lines(no_documents).columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert dedup_lines(no_documents).count() == 0


def test_the_largest_id_keeps_all_its_copies(spark):
    line = "This line is longer than twenty characters"
    docs = spark.createDataFrame([(1, line), (2, "a\n" + line), (9, f"{line}\nb\n  {line.upper()}")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in dedup_lines(docs).collect()}
    assert got == {1: ("", 1, 1), 2: ("a", 2, 1), 9: (f"{line}\nb\n  {line.upper()}", 3, 0)}
