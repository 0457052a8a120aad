import itertools
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from landfall.llm import language_model as lm
from landfall.llm.hidden_markov import Model, expected_counts, log_likelihoods, pieces

COLUMNS = "doc_id long, text string, extra string"


def _model(states=3, symbols=5):
    rng = np.random.default_rng(4)
    return Model(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states), rng.dirichlet(np.ones(symbols), states).T)


def _paths(model, codes):
    """Every way through the states and its probability together with these symbols."""
    for path in itertools.product(range(len(model.start)), repeat=len(codes)):
        chance = model.start[path[0]] * model.symbols[codes[0], path[0]]
        for before, state, symbol in zip(path, path[1:], codes[1:]):
            chance *= model.moves[before, state] * model.symbols[symbol, state]
        yield path, chance


def test_likelihood_is_the_sum_over_all_state_paths():
    model, sizes = _model(), np.array([4, 1, 7, 6])
    codes = np.random.default_rng(1).integers(0, 5, sizes.sum())
    ends = np.cumsum(sizes)
    expected = [math.log(sum(p for _, p in _paths(model, codes[e - n:e]))) for e, n in zip(ends, sizes)]
    for stretch in (2, 3, 100):  # cutting a sequence doesn't change its value
        assert np.allclose(log_likelihoods(model, codes, sizes, stretch), expected, atol=1e-12)


def test_expected_counts_weigh_each_path_by_its_probability():
    model, sizes = _model(), np.array([3, 5])
    codes = np.array([0, 4, 2, 1, 1, 3, 0, 2])
    start, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for part in (codes[:3], codes[3:]):
        found = list(_paths(model, part))
        total = sum(p for _, p in found)
        for path, chance in found:
            start[path[0]] += chance / total
            np.add.at(moves, (path[:-1], path[1:]), chance / total)
            np.add.at(emitted, (part, path), chance / total)
    for got, expected in zip(expected_counts(model, codes, sizes), (start, moves, emitted)):
        assert np.allclose(got, expected, atol=1e-5)


def test_pieces_keep_every_symbol():
    assert pieces(np.array([5, 2, 4]), 2).tolist() == [2, 2, 1, 2, 2, 2]


def _scored(docs, train):
    known = lm.vocabulary(train)
    texts = lm.as_symbols(docs, known)
    return known, lm.score(texts, known, lm.train(lm.as_symbols(train, known), known))


def test_counts_and_base_score_follow_their_formula(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = [(None, None, None), (-1, "", None), (-2, " \t\n ", None), (-3, "Of the\x0bthe of " * 30_000, None), (-3, "Ünïcode ÉT É the", None),
           (-3, "Ünïcode ÉT É the", None)]
    docs = docs.withColumn("extra", F.lit("x")).unionByName(spark.createDataFrame(odd, COLUMNS)).repartition(3)
    train = docs.where("doc_id % 3 <> 0")
    _, scored = _scored(docs, train)

    def tokens(text):
        small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", small), None]

    counts = {}
    for row in train.collect():
        for token in tokens(row.text):
            counts[token] = counts.get(token, 0) + 1
    total = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    expected = []
    for row in docs.collect():
        own = tokens(row.text)
        expected.append((row.doc_id or 0, len(own), sum(t in counts for t in own),
                         sum(math.log10(counts.get(t, 0) + 0.5) - total for t in own)))
    rows = scored.collect()
    got = [(r.doc_id or 0, r.n_tokens, r.n_known, r.base_score) for r in rows]
    assert np.allclose(sorted(got), sorted(expected), rtol=1e-9)
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)


def test_states_predict_unseen_documents_better_than_counts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    _, scored = _scored(docs.where(lm.held_out()), docs.where(~lm.held_out()))
    score, base, tokens = scored.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert score - base > 0.2 * tokens


def test_words_seen_once_have_no_symbol_and_chances_add_up(spark):
    train = spark.createDataFrame([(k, t, None) for k, t in enumerate(["a a b c", "b a", "a d d", "e f"])], COLUMNS)
    known = lm.vocabulary(train)
    assert sorted(known.frequent.to_pylist()) == ["a", "b", "d"] and (known.tokens, known.types) == (15, 7)
    model = lm.train(lm.as_symbols(train, known), known, states=2)
    assert np.allclose(model.symbols.sum(axis=0), 1) and np.allclose(model.moves.sum(axis=1), 1)


def test_empty_training_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "never seen", None), (2, None, None)], COLUMNS)
    _, scored = _scored(docs, docs.limit(0))
    assert [(r.n_tokens, r.n_known, r.base_score) for r in scored.orderBy("doc_id").collect()] == [(3, 0, 0.0), (1, 0, 0.0)]
    assert _scored(docs.limit(0), docs)[1].collect() == []


def test_words_are_split_at_ascii_white_space_only():
    words, owner = lm.split_words(pa.array([" A\x0bb C ", "", "É\n"], pa.large_string()))
    assert words.to_pylist() == ["a", "b c", "É"] and owner.tolist() == [0, 0, 2]
