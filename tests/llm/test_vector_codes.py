import math

import numpy as np
import pytest

from landfall.llm.vector_codes import compress, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def _brute_force(rows, parts, entries, rounds):
    """Codes, errors and books of (id, vector) pairs by comparing each part with every entry."""
    rows = sorted(rows)
    whole = [[math.floor(256 * x) for x in v] for _, v in rows]
    wide = len(whole[0]) // parts
    cut = [[v[k * wide:(k + 1) * wide] for k in range(parts)] for v in whole]
    books = [[v[k] for v in cut[:entries]] for k in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut:
                members[nearest(v[k], book)[1]].append(v[k])
            books[k] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, book)]
    found = [[nearest(v[k], books[k]) for k in range(parts)] for v in cut]
    return [("".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for f in found], books


@pytest.mark.parametrize("values", [3, 200])  # few values give many ties
def test_search_finds_the_first_nearest_entry(values):
    rng = np.random.default_rng(values)
    points, book = rng.integers(-values, values, (500, 4)), rng.integers(-values, values, (64, 4))
    distance = ((points[:, None] - book) ** 2).sum(axis=2)
    found, best = nearest_entries(points, book)
    assert found.tolist() == distance.argmin(axis=1).tolist() and best.tolist() == distance.min(axis=1).tolist()


@pytest.mark.parametrize("count", [7, 300])
def test_equals_brute_force_on_odd_rows(spark, count):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.standard_normal((count, 32)), 1).astype(np.float32).tolist()
    vectors[3] = vectors[1]
    rows = [(k, v, k % 3 or None, "x") for k, v in enumerate(vectors)]
    odd = [(-1, None, 1, "x"), (-2, [None] * 32, 1, "x"), (-3, [float("nan")] * 32, 1, "x"), (-4, [float("inf")] * 32, 1, "x"), (900, [], 1, "x"),
           (901, [1.0] * 16, 1, "x")]
    coded, books = compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), entries=20)
    codes, expected = _brute_force([(r[0], r[1]) for r in rows], 16, 20, 2)
    assert books.tolist() == expected
    assert [(r.id, r.label, r.code, r.error) for r in coded.orderBy("id").collect()] == [
        (k, k % 3 or None, code, error) for k, (code, error) in enumerate(codes)]


def test_empty_table(spark):
    coded, books = compress(spark.createDataFrame([], SCHEMA))
    assert coded.collect() == [] and books.size == 0
