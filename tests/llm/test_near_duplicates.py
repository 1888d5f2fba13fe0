import re

from factsift.llm import near_duplicates


def brute_force(rows, each, percent):
    """The class of every document, by comparing all pairs."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        sets[doc] = {tuple(words[i : i + each]) for i in range(len(words) - each + 1)} or ({tuple(words)} if words else set())
    label = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {doc: (len(sets[doc]), label[doc]) for doc in sets}


def text(start, size=60, change=()):
    return " ".join("other" if n in change else f"word{start * 100 + n}" for n in range(size))


# Texts made up for the test: copies, near copies, a chain of edits, and texts without words.
ROWS = [
    (1, text(1)),
    (2, text(1)),
    (3, text(1, change=[0])),
    (4, text(1, change=[0, 59])),
    (5, text(1, change=[10, 20, 30])),
    (6, text(2).upper()),
    (7, text(2)),
    (8, None),
    (9, ""),
    (10, " \n "),
    (11, "two words"),
    (12, "Two  words"),
    (13, text(3, 5000)),
    (14, text(3, 5000, change=[7])),
]


def test_classes_match_all_pairs(spark, monkeypatch):
    docs = spark.createDataFrame([(d, t, "x") for d, t in ROWS], "doc_id bigint, text string, component string")
    for each, percent in ((3, 85), (5, 80)):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.classes(docs, each, percent).collect()}
        assert got == brute_force(ROWS, each, percent)
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.classes(docs, 3, 85).collect()}
    assert got == brute_force(ROWS, 3, 85)


def test_first_of_each_class_stays(spark):
    docs = spark.createDataFrame([(d, t, "x") for d, t in ROWS], "doc_id bigint, text string, component string")
    kept = near_duplicates.without_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, (_, c) in brute_force(ROWS, 5, 80).items() if d == c}
    assert near_duplicates.without_copies(docs.limit(0)).count() == 0


def test_one_row_of_each_class_stays_whatever_its_doc_id(spark):
    rows = [(1, text(1), "x"), (1, text(1), "x"), (2, text(2), "x"), (2, text(3), "x"), (None, text(2), "x"), (None, text(4), "x"), (None, text(4), "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    kept = near_duplicates.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["text"]) for r in kept.collect()) == sorted(map(str, [text(1), text(2), text(3), text(4), None]))
    found = near_duplicates.classes(docs).collect()
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == 5
    assert sorted((r["doc_id"], r["component_id"]) for r in found if r["doc_id"]) == [(1, 1), (1, 1), (2, 2), (2, 2)]
