import datetime as dt
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factsift.llm import decontamination, pseudonyms, quality, queries, toxicity
from factsift.llm.training_sample import labelled_sample


def plain(rng, size=60):
    return " ".join(rng.choice("lorem ipsum dolor sit amet tempor magna aliqua erat diam".split()) + rng.choice("aeiou") for _ in range(size))


def test_toxicity_separates_held_out_texts(spark):
    # Texts made up for the test; "vilewort" stands for an insult.
    rng = random.Random(1)
    rows = [(n, plain(rng) + (" vilewort" + rng.choice(["", "s", "ish"]) if n % 4 == 0 else ""), "en", int(n % 4 == 0)) for n in range(600)]
    model = toxicity.fit([r[1] for r in rows[:500]], [r[3] for r in rows[:500]], [r[2] for r in rows[:500]])
    held = toxicity.scores(model, pa.array([r[1] for r in rows[500:]]))
    assert sum((s >= 0.5) == bool(r[3]) for s, r in zip(held, rows[500:], strict=True)) >= 95
    odd = spark.createDataFrame([(1, None, None, "x"), (2, "", "en", None), (3, "vilewort " * 30000, "en", "x")], "doc_id bigint, text string, lang string, score string")
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_texts(odd, model).collect()}
    assert scored[1] == scored[2] < scored[3] <= 1
    assert [r["doc_id"] for r in toxicity.without_toxic(odd, model).collect()] == [1, 2]
    assert toxicity.without_toxic(odd.limit(0), model).columns == odd.columns
    with pytest.raises(ValueError):
        toxicity.fit(["a", "b"], [0, 0], ["en", "en"])


def test_toxicity_learns_from_every_labelled_text(spark):
    # Texts made up for the test; "vilewort" and "foulmoss" stand for insults.  The second one
    # occurs only in the texts whose hashed doc_id is largest.
    rng = random.Random(3)
    ids = [r["id"] for r in spark.range(12000).orderBy(F.xxhash64("id")).collect()]
    insult = {d: ("vilewort" if n < 9000 else "foulmoss") if n % 4 == 0 else "" for n, d in enumerate(ids)}
    docs = spark.createDataFrame([(d, f"{plain(rng, 9)} {insult[d]} {plain(rng, 3)}", "en") for d in ids], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(d, int(insult[d] != "")) for d in ids], "doc_id bigint, toxic int")
    model = toxicity.fit_on(docs, labels)
    clean, *toxic = toxicity.scores(model, pa.array([plain(rng, 12), f"{plain(rng, 9)} vilewort", f"{plain(rng, 9)} foulmoss"]))
    assert clean < 0.1 and min(toxic) > 0.9
    assert clean < model.by_language["en"] < min(toxic)


def test_toxicity_training_moves_labelled_tokens_only(spark, monkeypatch, capsys):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.lit("en").alias("lang"))
    labels = docs.where("doc_id % 8 = 0").select(F.col("doc_id").cast("int").alias("doc_id"), (F.col("doc_id") % 16 / 8).alias("toxic"))
    monkeypatch.setattr(toxicity, "kept", lambda df: df)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = toxicity._tokenised(docs, labels)
        assert rows.groupBy("toxic").count().orderBy("toxic").collect() == [(0, 250), (1, 250)]
        rows.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len(moved) == 2 and not any(re.search(r"\btext#", columns) for columns in moved)
    marks = toxicity._marks(labels.select(F.col("doc_id").cast("bigint").alias("doc_id")), 500)
    places = docs.select("doc_id", F.xxhash64("doc_id").alias("place")).toArrow().combine_chunks().to_batches()[0]
    found = toxicity._marked(places, marks).column("doc_id").to_pylist()
    assert set(range(0, 4000, 8)) <= set(found) and len(found) < 900


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(plain(rng) if n % 3 else plain(rng).replace(" ", "$$ ").upper(), n % 3 > 0) for n in range(400)]
    model = quality.fit([r[0] for r in rows[:300]], [len(r[0]) for r in rows[:300]], [int(r[1]) for r in rows[:300]])
    docs = spark.createDataFrame([(n, t, None) for n, (t, _) in enumerate(rows[300:])] + [(100, None, 5), (101, "", -1)], "doc_id bigint, text string, n_chars bigint")
    scored = {r["doc_id"]: r["score"] for r in quality.score_texts(docs, model).collect()}
    assert sum((scored[n] >= 0.5) == good for n, (_, good) in enumerate(rows[300:])) >= 97
    assert len(scored) == 102 and all(0 <= s <= 1 for s in scored.values())


def test_training_sample_is_bounded_and_steady(spark):
    docs = spark.createDataFrame([(n, f"text {n}", "x") for n in range(50)] + [(7, "text 7", "x"), (None, "none", "x")], "doc_id bigint, text string, toxic string").select("doc_id", "text")
    labels = spark.createDataFrame([(n, None if n == 3 else n % 2) for n in range(1, 90)], "doc_id bigint, toxic int")
    whole = labelled_sample(docs, labels, "toxic", 1000)
    assert sorted(whole["doc_id"]) == sorted([n for n in range(1, 50) if n != 3] + [7])
    assert all(r.toxic == r.doc_id % 2 and r.text == f"text {r.doc_id}" for r in whole.itertuples())
    part = labelled_sample(docs.repartition(5), labels, "toxic", 10)
    assert list(part["doc_id"]) == list(whole["doc_id"][:10])
    assert len(labelled_sample(docs.limit(0), labels, "toxic", 10)) == 0


def test_interactions_equal_the_sum_over_all_pairs():
    model = quality.fit(["good text here", "BAD $$$ 1", "fine words", "## !!"], [1, 2, 3, 4], [1, 0, 1, 0])
    f = quality.features(pa.array(["good $$$ words"]), quality.np.array([3.0]))
    x = list(quality.np.full(len(f.rows), f.value[0])) + list(quality.standardised(f.statistics[0], model.centre, model.spread))
    at = [*f.rows, *range(quality.WORD_BUCKETS, quality.WORD_BUCKETS + quality.STATISTICS)]
    pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * x[i] * x[j] for i in range(len(x)) for j in range(i))
    slow = model.bias + sum(model.weights[a] * v for a, v in zip(at, x, strict=True)) + pairs
    assert abs(quality.raw_scores(model, f)[0] - slow) < 1e-8


def test_benchmark_passages_are_found_despite_edits(spark):
    rng = random.Random(4)
    item = "".join(rng.choice("abcdefghij ") for _ in range(200))
    edited = item[:50] + "#" + item[51:120] + item[121:]
    far = "".join("z" if n % 6 == 0 else c for n, c in enumerate(item))
    docs = [(1, plain(rng) + item.upper() + plain(rng)), (2, plain(rng) + edited), (3, far), (4, None), (5, ""), (6, plain(rng, 30000) + item[40:150]), (7, plain(rng))]
    docs = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame([(7, item), (8, item), (9, "short"), (10, None), (11, "")], "item_id int, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.matches(docs, benchmark).collect()}
    assert got == {(d, i) for d in (1, 2, 6) for i in (7, 8)}
    assert {r["doc_id"] for r in decontamination.without_matches(docs, benchmark).collect()} == {3, 4, 5, 7}
    assert decontamination.without_matches(docs, benchmark.limit(0)).count() == 7
    assert decontamination.matches(docs.limit(0), benchmark).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Personal values made up for the test.
    texts = [
        "card 4041894974608795, again 4041-8949-7460-8795; not one: 4041894974608796",
        "on 2023-02-28 and 28.02.2023, never 2023-02-30",
        "from 43.203.110.141 not 999.1.1.1",
        "ann.lee7@mail5.example.com or +1 (988) 555-2485",
        "plain",
        "",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "m int, text string")
    out = [r["text"] for r in pseudonyms.pseudonymised(docs, "secret").orderBy("m").collect()]
    cards = re.findall(r"[\d-]{16,}", out[0])
    assert cards[0] == cards[1].replace("-", "") != "4041894974608795" and cards[2] == "4041894974608796"
    assert spark.range(1).select(F.expr(f"luhn_check('{cards[0]}')")).first()[0]
    a, b = re.findall(r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}", out[1])[:2]
    assert dt.date.fromisoformat(a) == dt.datetime.strptime(b, "%d.%m.%Y").date() != dt.date(2023, 2, 28)
    assert out[1].endswith("2023-02-30") and out[2].endswith("999.1.1.1") and "43.203.110.141" not in out[2]
    assert re.fullmatch(r"[a-z]{3}\.[a-z]{3}\d@[a-z]{4}\d\.[a-z]{7}\.com or \+1 \(\d{3}\) \d{3}-\d{4}", out[3]) and "555-2485" not in out[3]
    assert out[4:] == ["plain", "", None]


def test_adjacent_values_are_replaced_one_by_one(spark):
    # Personal values made up for the test.
    card, spaced, amex = "4111111111111111", "4111 1111 1111 1111", "3782 822463 10005"
    phone, abroad, ip = "+1 (826) 555-4081", "+44 20 7946 0958", "190.137.223.204"
    values = [card, spaced, amex, phone, abroad, "+4512345678", "+49 30 123 456 7890", "+49 30 123 456 5678", ip, "826-555-4081", "123-45-6789", "2023-02-28", "28.02.2023", "9b@mail.example.com"]
    plain = ["12/27", "123", "1234", "27"]
    pairs = [(a, b) for a in values for b in values] + [(c, x) for c in (card, spaced, amex, phone) for x in plain] + [(x, c) for x in plain for c in (card, spaced, amex, phone)]
    alone = spark.createDataFrame([(v,) for v in values + plain], "v string").withColumn("text", F.col("v"))
    alone = {r["v"]: r["text"] for r in pseudonyms.pseudonymised(alone, "secret").collect()}
    assert all((alone[v] == v) == (v in plain) for v in alone)
    docs = spark.createDataFrame([(a, b, f"{a} {b}") for a, b in pairs], "a string, b string, text string")
    got = {(r["a"], r["b"]): r["text"] for r in pseudonyms.pseudonymised(docs, "secret").collect()}
    assert got == {(a, b): f"{alone[a]} {alone[b]}" for a, b in pairs}


def test_long_odd_texts_pass(spark):
    # Texts made up for the test.
    many = 100_000
    card, phone = "4111 1111 1111 1111", "+1 (826) 555-4081"
    texts = ["x@" + "a." * many + "com", "1234 " * many + card, "1." * many + phone, "." * many, "7" * many, "+49 30 " * 300 + card, "a." * many + "@b.com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    got = [r["text"] for r in pseudonyms.pseudonymised(docs, "secret").orderBy("n").collect()]
    assert [len(t) for t in got] == [len(t) for t in texts]
    assert got[3] == texts[3] and got[4] != texts[4] and not any(t.endswith((card, phone)) for t in got)


def test_dates_are_permuted_one_to_one(spark):
    days = spark.range(2000).select(F.date_format(F.date_add(F.lit("1999-01-01"), F.col("id").cast("int")), "yyyy-MM-dd").alias("text"))
    assert pseudonyms.pseudonymised(days, "k").distinct().count() == 2000


def test_scores_without_usable_labels(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", "en", 10), (2, None, None, None)], "doc_id bigint, text string, lang string, n_chars bigint")
    labels = spark.createDataFrame([(n, 1, 1) for n in range(9)], "doc_id bigint, quality int, toxic int")
    for name, d, known in (("one kind", docs, labels), ("none", docs, labels.limit(0)), ("empty", docs.limit(0), labels)):
        d.write.parquet(str(tmp_path / name / "documents.parquet"))
        known.write.parquet(str(tmp_path / name / "labels.parquet"))
        for query in (queries.toxicity_scores, queries.quality_scores):
            assert [r["score"] for r in query(spark, str(tmp_path / name)).collect()] == [0.5] * d.count()
