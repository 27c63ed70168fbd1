"""Packing into windows: every id in one piece, sequences without gaps and with little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lexigraph.llm import packing, tokens


def test_combinations_fill_the_window():
    lengths = np.array([1, 3, 4, 6, 7, 9])
    want = {tuple(sorted([a] * k + ([b] if b else []))) for a in lengths for k in range(1, 13) for b in (0, *lengths) if a * k + b == 12}
    found = [tuple(sorted([a] * k + ([b] if b else []))) for a, k, b in packing.combinations(lengths, 12).tolist()]
    assert set(found) == want and len(found) == len(want)


def test_least_squares_reaches_a_histogram_that_patterns_make():
    draw = np.random.default_rng(1)
    patterns = packing.combinations(np.arange(1, 64), 64)
    one, times, other = patterns.T
    x = draw.integers(0, 50, len(patterns)) * (draw.random(len(patterns)) < 0.2)
    counts = np.bincount(one, times * x, 64) + np.bincount(other, x, 64)
    counts[0] = 0
    got = packing.least_squares(patterns, counts)
    left = np.bincount(one, times * got, 64) + np.bincount(other, got, 64) - counts
    assert got.min() >= 0 and np.abs(left[1:]).sum() < 0.02 * counts.sum()


@pytest.mark.parametrize("kind", ["spread", "one length", "few", "none"])
def test_a_plan_places_every_piece_once(kind):
    draw = np.random.default_rng(2)
    counts = {"spread": draw.poisson(30, 256), "one length": np.eye(256, dtype=int)[77] * 5000, "few": np.eye(256, dtype=int)[9] * 2, "none": np.zeros(256, int)}[kind]
    plan, found = packing.make_plan(counts, 256), defaultdict(list)
    cut = 0
    for length in range(1, 256):
        for place in range(counts[length]):
            pieces = list(plan.pieces(length, place))
            assert sum(p[2] for p in pieces) == length
            cut += len(pieces) > 1
            for sequence, offset, n in pieces:
                found[sequence].append((offset, n))
    for spans in found.values():
        end = 0
        for offset, n in sorted(spans):
            assert offset == end
            end += n
        assert end == 256 or end & end - 1 == 0
    assert len(found) == plan.sequences
    if kind == "spread":
        assert cut < 0.1 * counts[1:].sum()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of public tokenizers")
def test_packed_documents(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as f:
        spec = f.read()
    draw = random.Random(4)
    words = ["the", "Don't", "naïve", "漢字", "x1y2", "😀!", " a b", "<|endoftext|>", "é", "ΟΔΟΣ", "'s", "..."]
    texts = [" \n\t".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(150)] + [None, "", " ", "y" * 3000, texts_long(draw, words)] * 2
    rows = [(i if i != 3 else None, t, "clash", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string, length long").repartition(4)
    got = packing.pack_documents(df, spec, end=2, window=128).toPandas()
    plain = Tokenizer.from_file(path)
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    got["doc_id"] = got.doc_id.fillna(3).astype(int)
    for i, pieces in got.sort_values("start").groupby("doc_id"):
        assert np.concatenate([np.frombuffer(p, "<u4") for p in pieces.ids]).tolist() == want[i]
        assert pieces.start.tolist() == (pieces.length.cumsum() - pieces.length).tolist() and set(pieces.doc_tokens) == {len(want[i])}
    assert set(got.doc_id) == set(want)
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == (pieces.length.cumsum() - pieces.length).tolist()
        assert (n := pieces.length.sum()) == 128 or n & n - 1 == 0
    assert packing.pack_documents(df.limit(0), spec, end=2).count() == 0


def texts_long(draw: random.Random, words: list[str]) -> str:
    return " ".join(draw.choices(words, k=20_000))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of public tokenizers")
def test_memory_of_words_may_be_emptied(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_WORDS", 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        tool = tokens.WordTokenizer(f.read())
    column = pa.array(["a b c d", None, "a d"])
    assert [x.tolist() for x in tool.encode(column)] == [tool.tool.encode(t, add_special_tokens=False).ids for t in ("a b c d", "", "a d")]
