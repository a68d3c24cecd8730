"""Token alignment against a walk over each text's token ends. All texts are made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regionflow.llm.token_alignment import Csr, aligned, row_products, with_link_support

TEXTS = ["The quick brown fox jumps over the lazy dog.", "naïve café — 中文字 текст 🎉\n\n\tindented   text", None, "", " ",
         "x", " leading", "trailing ", "a  b \n c\u3000 d \x1c e \u00a0f", "it's 's  's", "<|endoftext|> and <s> are plain text here</s>", "ﬁ ligature and ①", "the sign a▁b reads as a space",
         "word " * 3000, " " * 30_000 + "end", "The quick brown fox jumps over the lazy dog.", "unbelievably internationalization 1234567"]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def walked(text):
    """Groups of both tokenizers' ids by decoding the bytes of growing token runs."""
    full, model = Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    full.encode_special_tokens = True
    if not text:
        return []
    raw = (" " + text).encode()
    a = full.encode(" " + text, add_special_tokens=False)
    # A token has one letter for each of its bytes.
    a_sizes = [len(full.id_to_token(i)) for i in a.ids]
    b_ids, b_bytes = model.encode(text), []
    for i in b_ids:
        piece = model.id_to_piece(i)
        b_bytes.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    if b"".join(b_bytes) != raw or sum(a_sizes) != len(raw):
        return []
    a_ends, b_ends = np.cumsum(a_sizes).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, m = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        groups.append((a.ids[i:k], b_ids[j:m]))
        i, j = k, m
    return groups


def test_groups_and_supports_equal_a_walk_over_token_ends(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    found = aligned(docs.withColumn("other", F.lit("kept")), *files(), batch_chars=20_000).checkpoint()
    rows = {r.doc_id: r for r in with_link_support(found.withColumn("link_list", F.col("links"))).collect()}
    groups = {i: walked(t) for i, t in enumerate(TEXTS)}
    links = {i: [(a[-1], b[-1]) for a, b in g] for i, g in groups.items()}
    counts = Counter(x for found in links.values() for x in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    for i, g in groups.items():
        r = rows[i]
        assert r.other == "kept" and r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g))
        assert [(x >> 32, x & 0xFFFFFFFF) for x in r.link_list] == links[i] and r.n_shared == sum(len(a) * len(b) for a, b in g)
        assert r.n_best == sum(counts[x] == best[x[1]] for x in links[i]) and r.count_sum == sum(counts[x] for x in links[i])
    assert sorted(i for i, r in rows.items() if not r.n_a) == [i for i, t in enumerate(TEXTS) if not t or "▁" in t]


def test_empty_table(spark):
    found = aligned(spark.createDataFrame([], "doc_id long, text string"), *files())
    assert with_link_support(found).collect() == []


def test_row_products_equal_dense_products():
    pick = np.random.default_rng(3)
    for most in (1, 10, 10_000):
        a, b = (pick.integers(0, 3, (9, 7)) * (pick.random((9, 7)) < 0.4) for _ in (0, 1))

        def sparse(x):
            return Csr(np.append(0, np.cumsum((x > 0).sum(1))), np.nonzero(x)[1], x[np.nonzero(x)])

        out = np.zeros((9, 9), int)
        for i, j, value in row_products(sparse(a), sparse(b.T), most):
            out[i, j] += value
        assert (out == a @ b.T).all()
