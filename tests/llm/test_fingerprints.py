"""SimHash components and SpotSigs fingerprints against brute force."""

import hashlib
import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from landfall.llm.simhash import at_anchors, links, near_duplicates, simhash
from landfall.llm import spotsigs

# Made-up rows: nulls, no words, repeated ids and texts, a column that clashes.
ROWS = [(3, "The cat sat on the mat and slept", "x"), (1, "the  CAT sat\ton the mat and slept", "x"), (9, None, "x"), (8, " \n", "x"),
        (7, "", None), (5, "one two", "x"), (5, "one two", "x"), (None, "one two", "x"), (6, "no common words, none", "x"),
        (4, "Élan vital de la vie et du monde", "x"), (10, "the of the", "x")]
SCHEMA = "doc_id long, text string, fp string"


def plain_simhash(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).replace("\n", " ").replace("\t", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps, bits=3):
    root = list(range(len(fps)))
    for i, j in itertools.combinations(range(len(fps)), 2):
        if (fps[i] ^ fps[j]).bit_count() <= bits:
            a, b = root[i], root[j]
            root = [a if r == b else r for r in root]
    return root


def test_simhash_equals_its_definition():
    rng = random.Random(2)
    for n in (0, 1, 2, 3, 4, 50):
        text = " ".join(rng.choice(["the", "Cat", "é", "x,"]) for _ in range(n))
        assert simhash(text) == plain_simhash(text)


def test_near_duplicates(spark):
    got = near_duplicates(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert len(got) == len(ROWS)
    fps = [plain_simhash(t or "") for _, t, _ in ROWS]
    root = components(fps)
    for r in got:
        i = next(k for k, row in enumerate(ROWS) if row[0] == r.doc_id)
        assert int(r.fingerprint, 16) == fps[i] and len(r.fingerprint) == 16
        assert r.component_id == min(ROWS[k][0] for k in range(len(ROWS)) if root[k] == root[i] and ROWS[k][0] is not None)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("block", [7, 4096])
def test_anchors_miss_no_link(spark, block):
    rng = np.random.default_rng(5)
    fps = {int(x) for x in rng.integers(0, 1 << 63, 60)}
    for base in list(fps)[:20]:
        for _ in range(12):
            base ^= sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False))
            fps.add(base)
    fps = sorted(fps)
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    frame = spark.createDataFrame([(f,) for f in signed], "fp long")
    assert at_anchors(frame).groupBy("fp").count().agg(F.max("count")).first()[0] <= 34
    found = [(r.node, r.key) for r in links(frame, block=block).collect()]
    root = {f: f for f in signed}
    for a, b in found:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
        x, y = root[a], root[b]
        root = {k: x if v == y else v for k, v in root.items()}
    expected = components(fps)
    assert len(set(root.values())) == len(set(expected))


def test_fingerprints_of_edited_texts(spark):
    got = spotsigs.fingerprint_stability(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert len(got) == len(ROWS)
    rows = sorted({(i, t or "") for i, t, _ in ROWS if i is not None}, key=lambda r: r[0])
    by_id = {r.doc_id: r for r in got}
    for k, (i, text) in enumerate(rows):
        following = rows[k + 1][1] if k + 1 < len(rows) else "one two"  # the null id comes first
        n = len(text) // 4
        edited = text[:len(text) - n] + following[:n]
        r = by_id[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        cut = lambda s: {s[a:a + 8] for a in range(0, len(s), 8)}
        a, b = cut(r.fingerprint), cut(r.edited_fingerprint)
        assert r.near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert (r.fingerprint == "") == (text == "")
    assert spotsigs.fingerprint_stability(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_fingerprints_are_found(spark):
    rng = random.Random(4)
    sets = [sorted(rng.sample(range(40), rng.randint(0, 12))) for _ in range(60)]
    sets += [sorted({*s[1:], 99}) for s in sets[:30]] + sets[:5]
    got = spotsigs.near_duplicates(spark.createDataFrame(list(enumerate(sets)), "key int, fp array<int>"), 0.7).collect()
    first = {tuple(s): k for k, s in reversed(list(enumerate(sets))) if s}
    expected = {frozenset((first[a], first[b])) for a, b in itertools.combinations(first, 2)
                if len({*a} & {*b}) / len({*a} | {*b}) >= 0.7}
    assert expected and {frozenset((r.a, r.b)) for r in got} == expected and len(got) == len(expected)
