"""The hidden Markov model against sums over all paths, and its gain on texts held out."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm.markov import HiddenMarkov, expected_counts, log_likelihood, score_texts


def small_model() -> HiddenMarkov:
    rng = np.random.default_rng(3)
    part = lambda *shape: rng.uniform(0.1, 1, shape)
    first, move, emit = part(3), part(3, 3), part(4, 3)
    return HiddenMarkov(first / first.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def test_sums_over_all_paths():
    model, rows = small_model(), [[0, 1, 2, 3, 1], [2], [3, 3, 0], [1, 0]]
    symbols, sizes = np.concatenate(rows), np.array([len(r) for r in rows])
    first, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for row, found in zip(rows, log_likelihood(model, symbols, sizes)):
        paths = {}
        for path in itertools.product(range(3), repeat=len(row)):
            p = model.first[path[0]] * math.prod(model.move[a, b] for a, b in zip(path, path[1:]))
            paths[path] = p * math.prod(model.emit[s, k] for s, k in zip(row, path))
        total = sum(paths.values())
        assert found == pytest.approx(math.log(total))
        for path, p in paths.items():
            first[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / total
            for s, k in zip(row, path):
                emitted[s, k] += p / total
    for ours, plain in zip(expected_counts(model, symbols, sizes), (first, moves, emitted)):
        assert np.allclose(ours, plain)


def test_scores_of_texts_held_out(spark):
    draw = random.Random(8)
    tongues = [[f"{c}{i}" for i in range(60)] for c in "xyz"]
    texts = [" ".join(draw.choices(tongues[i % 3], k=draw.randint(5, 60))) for i in range(600)]
    texts += [None, "", " \t\n", "Unseen WORDS x1 X1", "y1 " * 20_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(5)
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 != 1, rounds=8).collect()}
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    counts = Counter(w for i, row in enumerate(tokens) if i % 5 != 1 for w in row)
    n, v = counts.total(), len(counts)
    for i, row in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in row)
        assert rows[i].base_score == pytest.approx(base) and rows[i].train_tokens == n
        assert (rows[i].n_tokens, rows[i].n_known) == (len(row), sum(counts[w] > 0 for w in row))
    held = [rows[i] for i in range(600) if i % 5 == 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.3 * sum(r.n_tokens for r in held)
    assert all(math.isfinite(r.score) for r in rows.values())


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    assert {r.train_tokens for r in score_texts(docs, F.lit(False), rounds=1).collect()} == {0}
    assert score_texts(docs.limit(0), F.lit(True), rounds=1).collect() == []
