import base64
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from factsift.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def all_ends(tokens):
    return list(np.cumsum([len(t) for t in tokens]).tolist())


def brute_force(texts):
    """Every text's counts and groups, by comparing all pairs of its tokens."""
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as f:
        names_a = {int(n): base64.b64decode(t) for t, n in map(bytes.split, f)}
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    rows, documents = [], {}
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_a = [names_a[n] for n in a]
        bytes_b = [bytes([int(p[3:-1], 16)]) if pieces.is_byte(n) else p.replace("▁", " ").encode() for n, p in ((n, pieces.id_to_piece(n)) for n in b)]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = all_ends(bytes_a), all_ends(bytes_b)
        links = [
            (x, y)
            for x, end_x, size_x in zip(a, ends_a, map(len, bytes_a))
            for y, end_y, size_y in zip(b, ends_b, map(len, bytes_b))
            if end_x - size_x < end_y and end_y - size_y < end_x
        ]
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            own = [",".join(str(n) for n, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(own))
            start = end
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
        for link in set(links):
            documents[link] = documents.get(link, 0) + 1
    best = {}
    for (x, _), n in documents.items():
        best[x] = max(best.get(x, 0), n)
    return [
        (n_a, n_b, n_groups, len(links), sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links), groups)
        for n_a, n_b, n_groups, links, groups in rows
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_alignment_matches_all_pairs(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 0)
    monkeypatch.setattr(token_alignment, "GATHERED_PAIRS", 50)
    rng = random.Random(8)
    words = "the tokenizer cuts unbelievable Straßenbahn naïve 12345 \n\n   \t ### 日本語 🙂".split(" ")
    texts = [None, "", " ", "a", "a <|endoftext|> <s> b", "marked▁word", "same text", "same text", "x" * 700, "\x00\x01", *(" ".join(rng.choice(words) for _ in range(rng.randrange(1, 120))) for _ in range(30))]
    docs = spark.createDataFrame([(n % 38 or None, t, n) for n, t in enumerate(texts)], "doc_id bigint, text string, row int").repartition(3)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    got = token_alignment.align(docs, token_alignment.read_vocabularies())
    assert got.columns == ["doc_id", *columns]
    want = [(n % 38 or None, *row) for n, row in enumerate(brute_force(texts))]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert token_alignment.align(docs.limit(0), token_alignment.read_vocabularies()).count() == 0


@pytest.mark.parametrize("piece", [1, 3, 128])
def test_pieces_of_a_merge_fit_together(piece):
    rng = np.random.default_rng(piece)
    for size in (1, 2, 50, 400):
        a, b = (np.append(np.sort(rng.choice(size, rng.integers(0, size), replace=False)), size) for _ in range(2))
        link_a, link_b, last_a, last_b = token_alignment.merged_ends(a, b, piece)
        start_a, start_b = np.insert(a, 0, -1), np.insert(b, 0, -1)
        want = [(i, j) for i in range(len(a)) for j in range(len(b)) if start_a[i] < b[j] and start_b[j] < a[i]]
        assert sorted(zip(link_a.tolist(), link_b.tolist(), strict=True)) == want
        assert a[last_a].tolist() == b[last_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
