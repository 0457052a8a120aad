"""Sharding, line removal, mixing, neighbours and the quality classifier on small made-up rows."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import line_dedup, mixing, neighbours, quality, sharding
from landfall.llm.frames import about_tokens

SCHEMA = "doc_id long, text string, source string, key string, row string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "k", "r") for r in rows], SCHEMA)


def test_shards_are_balanced_and_gapless(spark):
    rng = random.Random(1)
    rows = [(i, "copy of a hot text" if i % 3 == 0 else "w " * rng.randint(1, 300), "s") for i in range(3000)]
    rows += [(None, None, None), (5, "", "s"), (5, "", "s")]
    got = sharding.assign_shards(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    size, slots = Counter(), defaultdict(list)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(size) == 16 and max(size.values()) < 1.03 * min(size.values())
    assert max(map(len, slots.values())) < 1.1 * min(map(len, slots.values()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    text = {i: t or "" for i, t, _ in rows}
    assert all(r.size == len(text[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode()) for r in got if r.doc_id != 5)
    assert sharding.assign_shards(frame(spark, []).limit(0)).count() == 0


def test_copies_share_a_shard_if_they_fit(spark):
    rows = [(i, f"copied text {i % 40}" if i < 2000 else f"text {i}", "s") for i in range(6000)]
    shards, size = defaultdict(set), Counter()
    for r in sharding.assign_shards(frame(spark, rows)).collect():
        shards[rows[r.doc_id][1]].add(r.shard)
        size[r.shard] += r.size
    assert all(len(s) == 1 for s in shards.values())
    assert max(size.values()) < 1.03 * min(size.values())


def plain_removal(rows, min_sites, min_chars):
    sites, first = defaultdict(set), {}
    for i, text, source in rows:
        for n, line in enumerate((text or "").split("\n")):
            bare = line.strip(" \t\r")
            if len(bare) >= min_chars:
                sites[bare] |= {source} - {None}
                first[bare] = min(first.get(bare, (float("inf"), 0)), (i, n))
    keep = lambda i, n, line: len(sites[line.strip(" \t\r")]) < min_sites or first[line.strip(" \t\r")] == (i, n)
    return {i: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if keep(i, n, x)) for i, t, _ in rows}


def test_shared_lines_are_removed_once(spark):
    rng = random.Random(3)
    lines = [f"line number {k} of many" for k in range(40)] + ["short", "", "  padded line of text  ", "padded line of text"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 6))), rng.choice(["a", "b", "c", "d", None])) for i in range(120)]
    rows += [(500, None, "a"), (501, "accept all cookies\naccept all cookies", "a"), (502, "accept all cookies", "b"), (503, "x\naccept all cookies", "c")]
    docs = frame(spark, rows)
    got = line_dedup.remove_boilerplate(docs, min_sites=3)
    assert got.columns == docs.columns
    expected = plain_removal(rows, 3, line_dedup.MIN_CHARS)
    assert {r.doc_id: r.text for r in got.collect()} == expected
    assert expected[501] == "accept all cookies" and expected[503] == "x"
    assert line_dedup.remove_boilerplate(docs.limit(0)).count() == 0


def test_short_shared_lines_are_removed_too(spark):
    docs = frame(spark, [(i, f"own text {i}\n\nMenu", site) for i, site in enumerate("abc")])
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(docs, min_sites=3).collect()}
    assert got == {0: "own text 0\n\nMenu", 1: "own text 1\n", 2: "own text 2\n"}


@pytest.mark.parametrize("goal", [{"max_passes": 2.0}, {"max_passes": None, "entropy": 0.95}])
def test_mix_keeps_all_documents_and_reaches_its_goal(spark, goal):
    rows = [(i, "w " * 9, "big" if i % 4 else f"small{i % 3}") for i in range(1200)] + [(None, None, None), (1, "w " * 9, "big")]
    docs = frame(spark, rows)
    plan = mixing.mix(docs, block_tokens=1000, **goal).collect()
    times = Counter((r.doc_id, r.source) for r in plan)
    assert set(times) == {(i, s) for i, _, s in rows}
    tokens, weight, blocks = Counter(), {}, defaultdict(list)
    for r in plan:
        tokens[r.source] += r.tokens
        weight[r.source] = r.weight
        blocks[r.block].append(r.position)
    assert sum(weight.values()) == pytest.approx(1)
    assert all(sorted(p) == list(range(len(p))) for p in blocks.values())
    if goal.get("max_passes"):
        assert max(times.values()) <= 2
    else:
        w = np.array(list(weight.values()))
        assert -(w * np.log(w)).sum() / np.log(len(w)) == pytest.approx(0.95, abs=1e-3)
    total = sum(tokens.values())
    assert all(tokens[s] / total == pytest.approx(weight[s], abs=0.02) for s in tokens)
    again = mixing.realise(docs, mixing.mix(docs, block_tokens=1000, **goal))
    assert again.columns == docs.columns and again.count() >= len(plan)
    assert mixing.mix(docs.limit(0), **goal).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((900, 16)) * rng.uniform(0.5, 2, (900, 1))
    x[40:60] = x[40]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] + [1.0] * 15), (2003, [float("inf")] * 16),
           (2004, [1.0, 2.0]), (None, [1.0] * 16), (2005, [None] + [1.0] * 15)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5, block_vectors=400, block_queries=20).collect()
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        assert r.score == pytest.approx(x[r.query_id] @ x[r.vec_id])
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 900, 20):
        score = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:5]
        assert len(found[q]) == 5
        hits += len({*best} & {*found[q]})
    assert hits >= 0.9 * 5 * 45 and set(found) == set(range(0, 900, 20))
    few = vectors.where("vec_id < 3 or vec_id = 2004")
    assert neighbours.nearest(few, few).count() == 6
    assert neighbours.nearest(few.limit(0), few.limit(0)).count() == 0


def test_classifier_learns_words_and_repeats(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ten"]) for _ in range(3))
    good = lambda: " ".join(word() for _ in range(60))
    bad = lambda: rng.choice([lambda: " ".join(word() + "$$" for _ in range(60)), lambda: " ".join(w for _ in range(6) for w in [word()] * 10)])()
    rows = [(i, good() if i % 2 else bad(), "s") for i in range(600)] + [(900, None, "s"), (901, "", "s"), (None, good(), "s")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(901, None)], "doc_id long, quality int")
    docs = frame(spark, rows)
    odds = quality.train_on(docs, labels, usable=~quality.held_out())
    got = {r.row.doc_id: r.score for r in quality.score(docs, odds).collect()}
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([(got[i] >= 0.5) == i % 2 for i in held]) > 0.95
    assert got[900] == got[901] == 0.5 and len(got) == len(rows)
    assert not quality.train_on(docs.limit(0), labels).any()
    assert quality.score(docs.limit(0), odds).count() == 0


def test_classifier_sample_holds_one_readable_text_for_each_id(spark):
    # Made-up rows: one id with many texts, and long texts that must not use up the sample.
    rows = [(0, f"good words {i}", "s") for i in range(500)] + [(i, "long " * 50, "s") for i in range(1, 40)]
    rows += [(i, "bad junk" if i % 2 else "good words", "s") for i in range(40, 80)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] * 2, "doc_id long, quality int")
    learned = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "train", lambda texts, known: learned.append((texts.to_pylist(), known.tolist())))
        quality.train_on(frame(spark, rows), labels, per_class=30, max_chars=100)
    assert learned == [(["good words 0"] + ["good words", "bad junk"] * 20, [1] + [1, 0] * 20)]


def test_scores_equal_those_of_the_features():
    texts = pa.array(["a bc bc bc d", "", "é ñandú", "x" * 300], pa.large_string())
    odds = np.random.default_rng(1).standard_normal(1 << quality.LG_BUCKETS)
    plain = [1 / (1 + np.exp(-(odds[b] * p).sum())) for b, p in quality.features(texts)]
    assert quality.score_texts(texts, odds) == pytest.approx(np.array(plain))


def test_measure_of_tokens_grows_with_every_text(spark):
    texts = spark.createDataFrame([(None,), ("",), ("two words",), ("文" * 800,), ("a" * 80,)], "text string")
    assert [r[0] for r in texts.select(about_tokens()).collect()] == [1, 1, 2, 300, 10]
