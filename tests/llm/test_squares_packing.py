import os
import random

import numpy as np
from tokenizers import Tokenizer

from factsift.llm import packing, squares_packing


def test_whole_documents_fill_sequences(spark):
    rng = random.Random(5)
    texts = [None, "", "x" * 9000, "a <|endoftext|> b", "naïve café\n\n  two", *(" ".join(rng.choice("one two three four".split()) for _ in range(int(rng.expovariate(1 / 500)) + 1)) for _ in range(150))]
    texts += ["one " * 2046, "one " * 4094 + "one"]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id bigint, text string, length int").repartition(3)
    rows = squares_packing.pack_whole(docs, packing.read_vocabulary()).orderBy("doc_id", "start").collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens, sequences, sizes = {}, {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        sizes.setdefault(r["doc_id"], []).append(r["length"])
        assert len(ids) == r["length"] and r["piece"] == len(sizes[r["doc_id"]]) - 1
        assert r["start"] == len(tokens.setdefault(r["doc_id"], []))
        tokens[r["doc_id"]] += ids
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert tokens == {n: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for n, t in enumerate(texts)}
    assert all(n == 2048 for own in sizes.values() for n in own[1:])
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 2048
    assert len(sequences) <= 1.05 * sum(map(len, tokens.values())) / 2048 + 2
    assert squares_packing.pack_whole(docs.limit(0), packing.read_vocabulary()).count() == 0


def test_bundles_place_every_document_once():
    rng = np.random.default_rng(3)
    # With many small documents, sequences can be filled almost completely.
    histogram = {int(s): int(n) for s, n in zip(rng.permutation(60)[:40] + 1, rng.integers(1, 3000, 40), strict=True)}
    for bundles in (1000, 1 << 16):
        plan = squares_packing.squares_plan(histogram, 100, bundles)
        filled = np.zeros((plan.sequences, 100), np.int64)
        for size, count in histogram.items():
            sequence, offset = packing.place_tails(plan, np.full(count, size), np.arange(count))
            for k in range(size):
                np.add.at(filled, (sequence, offset + k), 1)
        # No token lies on another, and none behind a gap.
        assert filled.max() == 1 and (np.diff(filled, axis=1) <= 0).all() and filled[:, 0].all()
        assert plan.sequences <= 1.02 * sum(s * n for s, n in histogram.items()) / 100 + 2


def test_each_document_goes_where_squares_are_smallest():
    rng = np.random.default_rng(4)
    opened = squares_packing.OpenSequences(20)
    for size in rng.integers(1, 20, 400).tolist():
        choices = {}
        for gap in [20, *(g for g in range(size, 20) if opened.counts[g])]:
            after = opened.counts.copy()
            after[gap] -= gap < 20
            after[gap - size] += gap > size
            choices[gap] = int((after**2).sum())
        opened.place(size, 1)
        assert int((opened.counts**2).sum()) == min(choices.values())
