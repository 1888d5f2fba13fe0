import itertools
import random
import re

from factsift.llm import filter_audit


def fails(rows):
    """The filters that each row fails, by their definitions."""
    out = []
    for doc, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        out.append(
            {
                name
                for name, failed in {
                    "A": len(words) < 200,
                    "B": 100 * len(set(words)) < 50 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                    "D": bool(re.search("[#$%&*|]", text)),
                    "E": any(t is not None and (other or "") == text and (doc is None or t < doc) for t, other, _ in rows),
                }.items()
                if failed
            }
        )
    return out


def audited(rows, labels):
    """Every order, filtered step by step."""
    failed, want = fails(rows), {}
    for part in {s or "" for _, _, s in rows}:
        own = [(d, f) for (d, _, s), f in zip(rows, failed, strict=True) if (s or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                marks = [sum(any(m[k] == 1 for m in labels if m[0] == d) for d, _ in gone if d is not None) for k in (1, 2)]
                want[part, "".join(order), step] = (len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own), *marks)
    shapley = {}
    for (part, order, step), row in want.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + row[1]
    return {(*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


def test_every_order_matches_filtering_step_by_step(spark):
    rng = random.Random(9)
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\x0b ", None), (None, "", "a"), (4, "\x85 nbsp\xa0word", "b"), (5, "word " * 400, "b"), (5, "word " * 400, "b"), (None, "word " * 400, "b")]
    for n in range(6, 90):
        words = [f"w{rng.randrange(1 if n % 7 == 0 else 900)}" for _ in range(rng.choice([5, 199, 200, 350]))]
        text = " ".join(words) + rng.choice(["", "", " 5 %", " AND" * 8, "ÄÖÜ" * 9])
        rows.append((n, rows[rng.randrange(len(rows))][1] if n % 5 == 0 else text, rng.choice(["a", "a", "a", "b", None])))
    labels = [(n, n % 2, n % 3 % 2) for n in range(1, 80)] + [(7, 0, 1), (7, None, None), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "x", True) for r in rows], "doc_id bigint, text string, source string, part string, A boolean").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")

    def audit(table):
        return filter_audit.interactions(filter_audit.labelled(filter_audit.text_failures(table), marks), "source", "ABCDE", ["good", "toxic"])

    got = audit(docs)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = got.collect()
    assert len(got) == 3 * 600 and set(map(tuple, got)) == audited(rows, labels)
    assert audit(docs.limit(0)).count() == 0
