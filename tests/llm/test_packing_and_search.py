import os
import random
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factsift.llm import packing, vector_search


def test_pieces_hold_every_token_once(spark):
    rng = random.Random(5)
    texts = [None, "", "x" * 3000, "a <|endoftext|> b", "naïve café\n\n  two", *(" ".join(rng.choice("one two three four".split()) for _ in range(rng.randrange(1, 3000))) for _ in range(60))]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id bigint, text string, length int").repartition(3)
    rows = packing.pack(docs, packing.read_vocabulary()).orderBy("doc_id", "start").collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["start"] == len(tokens.setdefault(r["doc_id"], []))
        tokens[r["doc_id"]] += ids
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert tokens == {n: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for n, t in enumerate(texts)}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 1024
    assert len(sequences) <= 1.02 * sum(map(len, tokens.values())) / 1024 + 2
    assert packing.pack(docs.limit(0), packing.read_vocabulary()).count() == 0


def test_best_vectors_match_all_scores(spark):
    rng = np.random.default_rng(6)
    vectors = [(n, [float(x) for x in rng.normal(size=9)]) for n in range(300)]
    vectors += [(300, vectors[7][1]), (301, None), (302, [None] * 9), (303, [float("nan")] * 9), (304, [float("inf")] * 9), (305, []), (306, [1.0, 2.0])]
    table = spark.createDataFrame([(*v, 0) for v in vectors], "vec_id bigint, embedding array<float>, score int")
    got = sorted(tuple(r) for r in vector_search.top_k(table, F.col("vec_id") % 50 == 0, k=5).collect())
    whole = {n: np.floor(256 * np.float32(v).astype(float)).astype(int) for n, v in vectors[:301]}
    want = []
    for q in range(0, 301, 50):
        best = sorted((-int(whole[q] @ v), n) for n, v in whole.items() if n != q)[:5]
        want += [(q, rank + 1, n, -s) for rank, (s, n) in enumerate(best)]
    assert got == want
    assert vector_search.top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_rows_that_share_a_vec_id_or_have_none(spark):
    rows = [(n, [float(n % 7), 1.0]) for n in range(20)]
    plain = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    odd = spark.createDataFrame([*rows, *rows[:9], (None, [9.0, 9.0])], "vec_id bigint, embedding array<float>")
    best = [sorted(map(tuple, vector_search.top_k(t, F.col("vec_id") % 5 == 0, k=3).collect())) for t in (plain, odd)]
    assert best[0] == best[1] and len(best[0]) == 12


def test_a_plan_is_made_in_a_process_that_has_forked():
    # Threads of numpy's libraries do not survive a fork, such as starting Spark takes.
    script = """
import os, numpy as np
from factsift.llm import packing
a = np.ones((300, 300)); a @ a
if os.fork() == 0:
    os._exit(0)
os.wait()
rng = np.random.default_rng(0)
plan = packing.make_plan({size: int(rng.integers(1, 900)) for size in range(1, 1024)})
assert plan.sequences
"""
    subprocess.run([sys.executable, "-c", script], check=True, timeout=120)
