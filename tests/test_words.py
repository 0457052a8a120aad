"""Tokenisation, word counts and heavy hitters on hand-written text."""

import os
from collections import Counter

from landfall.plans.corpus import heavy_hitters, word_count_casefold, word_counts


def test_casefold_strips_edges_only(spark):
    # Made-up line mixing case, edge punctuation and an inner hyphen.
    lines = spark.createDataFrame([("p", 1, "The the, THE well-known ... ¿Qué?",)], "path string, line_no long, line_text string")
    got = dict(tuple(r) for r in word_count_casefold(lines).collect())
    assert got == {"the": 3, "well-known": 1, "qué": 1}


def test_heavy_hitters_bounds(spark):
    import random

    # Made-up Zipf-like corpus from a seeded generator.
    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(3000)]
    text = [" ".join(rnd.choices(vocab, weights, k=50)) for _ in range(2000)]
    lines = spark.createDataFrame([("p", i, t) for i, t in enumerate(text)], "path string, line_no long, line_text string")
    exact = Counter(w for t in text for w in t.split())
    n = sum(exact.values())
    got = dict(tuple(r) for r in heavy_hitters(lines.repartition(4)).collect())
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0001 * n
    assert dict(tuple(r) for r in word_counts(lines).collect()) == dict(exact)
