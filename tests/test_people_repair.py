"""Filled gaps and drifting exports against row-by-row computations."""

import random
from collections import Counter, defaultdict

import pytest

from landfall.plans.people_repair import VALUES, export_age_drift_query, fill_gaps, people_gap_fill_query
from tests import brute_records as brute


def filled(rows):
    """``rows`` (id, order, name, age, gender) in order, with gaps filled and counted."""
    last, out = defaultdict(lambda: [None] * 3), []
    for key, at, *values in sorted(rows, key=lambda r: r[:2]):
        new = [old if v is None else v for v, old in zip(values, last[key])]
        last[key] = new
        out.append((key, at, *new, sum(a is None and b is not None for a, b in zip(values, new))))
    return out


def test_one_person_with_most_rows(spark):
    rng = random.Random(4)
    maybe = lambda v: v if rng.random() < 0.02 else None
    rows = [(7 if i % 3 else rng.randint(1, 50), i, maybe(f"n{i}"), maybe(i % 90), maybe("f")) for i in range(6000)]
    frame = spark.createDataFrame(rows, "id int, at long, name string, age int, gender string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = fill_gaps(frame, order=["at"])
        assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == filled(rows)
        assert fill_gaps(got.drop("filled"), order=["at"]).where("filled > 0").count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert fill_gaps(frame.limit(0), order=["at"]).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_people(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    uploaded, rows = {o[0]: o[3] for o in brute.load(tables)[0]}, []
    for oid, no, _, _, _, raw in brute.by_name(tables):
        v = {c: None if x in brute.NULLS else x for c, x in raw.items()}
        if brute.digits_in(v["id"], 1, 2147483647):
            age = int(v["age"]) if brute.digits_in(v["age"], 0, 130) else None
            rows.append((int(v["id"]), (uploaded[oid], oid, no), v["name"], age, v["gender"]))
    want = {(at[1], at[2]): (key, *rest) for key, at, *rest in filled(rows)}
    got = people_gap_fill_query(spark, tables).collect()
    assert len(got) == len(want)
    assert {(r.object_id, r.record_no): (r.id, *(r[c] for c in VALUES), r.filled) for r in got} == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_age_drift(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    ages = defaultdict(Counter)
    for _, _, age, _, _, oid, _ in brute.valid_people(tables):
        ages[oid][age] += 1
    share = lambda c, a: sum(n for x, n in c.items() if x <= a) / c.total()
    before, want = defaultdict(Counter), {}
    for oid, bucket, *_ in sorted(brute.load(tables)[0], key=lambda o: (o[3], o[0])):
        own, base = ages[oid], before[bucket]
        if own and base:
            want[oid] = (bucket, own.total(), base.total(), pytest.approx(max(abs(share(own, a) - share(base, a)) for a in range(131)), abs=1e-12))
        before[bucket] = base + own
    got = export_age_drift_query(spark, tables).collect()
    assert {r.object_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
