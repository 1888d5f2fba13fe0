import re

import numpy as np
import pytest

from factsift.llm import repeated_bytes, repeated_passages, repeats

PASSAGE = "a passage of some words that several documents of this made-up corpus hold in common"
ROWS = [
    (1, f"first text begins {PASSAGE} and ends"),
    (2, f"{PASSAGE} opens the second"),
    (3, f"third has it twice {PASSAGE} then {PASSAGE}"),
    (4, "nothing in common here, just words"),
    (5, None),
    (6, ""),
    (7, "short"),
    (8, "la la la la la la la la la la la la la la"),
    (9, f"ünïcode {PASSAGE} ünïcode"),
    (10, f"first text begins {PASSAGE} and ends"),
]


def kept_bytes(rows, length):
    texts = {d: (t or "").encode() for d, t in rows}
    seen = {}
    for b in texts.values():
        for i in range(len(b) - length + 1):
            seen[b[i : i + length]] = seen.get(b[i : i + length], 0) + 1
    out = {}
    for d, b in texts.items():
        gone = {j for i in range(len(b) - length + 1) if seen[b[i : i + length]] > 1 for j in range(i, i + length)}
        out[d] = (len(b), bytes(x for j, x in enumerate(b) if j not in gone))
    return out


def kept_words(rows, length):
    seen, out = set(), {}
    for d, t in sorted(rows):
        words, gone = re.findall(r"[^\x20\x09-\x0d]+", t or ""), set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            gone |= set(range(i, i + length)) if window in seen else set()
            seen.add(window)
        out[d] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    return out


@pytest.mark.parametrize(("block", "frequent"), [(4096, 1000), (2, 1000), (4096, 2), (2, 1)])
def test_repeats_match_brute_force(spark, monkeypatch, block, frequent):
    monkeypatch.setattr(repeats, "BLOCK_RUNS", block)
    monkeypatch.setattr(repeats, "FREQUENT_RUNS", frequent)
    docs = spark.createDataFrame([(d, t, 0) for d, t in ROWS], "doc_id bigint, text string, start int")
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"])) for r in repeated_bytes.removed_bytes(docs, 40).collect()}
    assert got == kept_bytes(ROWS, 40)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in repeated_passages.without_repeats(docs, 6).collect()}
    assert got == kept_words(ROWS, 6)


@pytest.mark.parametrize("length", [1, 5, 8, 30])
def test_suffixes_are_sorted_by_their_bytes(length):
    numbers = np.random.default_rng(length)
    piece = numbers.integers(97, 99, 60)
    data = np.concatenate([piece, numbers.integers(97, 100, 300), piece, piece[:45], np.full(70, 97)]).astype(np.uint8)
    starts = np.arange(len(data) - length + 1)
    order, same = repeated_bytes.sorted_suffixes(data, starts, length)
    heads = [data[s : s + length].tobytes() for s in starts]
    assert order.tolist() == sorted(range(len(starts)), key=lambda n: heads[n])
    assert same.tolist() == [n > 0 and heads[order[n]] == heads[order[n - 1]] for n in range(len(order))]


def test_equal_hashes_of_different_bytes_repeat_nothing(monkeypatch):
    # With all byte values alike, every string of one length has the same hash.
    monkeypatch.setattr(repeated_bytes, "prefix_sums", lambda data: np.zeros(len(data) + 1, np.uint64))
    data = np.frombuffer(b"same start, one end; same start, two end", np.uint8)
    _, same = repeated_bytes.sorted_suffixes(data, np.array([0, 21]), 19)
    assert not same.any()


def test_rows_that_share_a_doc_id_or_have_none(spark):
    # The phrase has several continuations, so its runs are compared and not settled as wholes.
    rows = [*ROWS, (1, ROWS[0][1]), (2, ROWS[1][1]), (2, f"another text of this id has {PASSAGE} too"), (None, f"no id {PASSAGE} here"), (None, ROWS[3][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    # The same texts, with the further rows of an id and those without one behind all others.
    apart = [(d if n < len(ROWS) else 100 + n, t) for n, (d, t) in enumerate(rows)]
    texts = {n: d for (n, _), (d, _) in zip(apart, rows, strict=True)}
    got = [(r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in repeated_bytes.removed_bytes(docs, 40).collect()]
    assert sorted(got, key=str) == sorted([(texts[n], *k) for n, k in kept_bytes(apart, 40).items()], key=str)
    kept = [(r["doc_id"], r["kept"]) for r in repeated_passages.without_repeats(docs, 6).collect()]
    assert len(kept) == len(rows) and sum(text.count(PASSAGE) for _, text in kept) == 1
    assert sum("nothing in common here" in text for _, text in kept) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_bytes.removed_bytes(docs).count() == 0
    assert repeated_passages.without_repeats(docs).count() == 0
