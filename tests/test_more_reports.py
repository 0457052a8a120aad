"""More reports against brute-force expectations and their stated error bounds."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from landfall.plans import corpus, records
from tests import brute_records as br

SCALES = ["odd", "sf0.01"]
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INT = re.compile(r"^[+-]?[0-9]+")


def _infer(vals):
    vals = [v for v in vals if v is not None]
    if not vals:
        return "STRING"
    if all(INT.fullmatch(v) and -(2 ** 63) <= int(v) < 2 ** 63 for v in vals):
        return "BIGINT"
    if all(DEC.fullmatch(v) for v in vals):
        return "DOUBLE"
    if all(v.lower() in ("true", "false") for v in vals):
        return "BOOLEAN"
    return "STRING"


@pytest.mark.parametrize("scale", SCALES)
def test_infer_schema(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    objs, recs = br.load(t)
    per = defaultdict(list)
    for oid, no, text in recs:
        if text != "":
            per[oid].append(br.fields(text))
    exp = set()
    for oid, _, _, _, header in objs:
        names = br.fields(header[1:] if header.startswith(br.BOM) else header)
        for i, n in enumerate(names):
            vals = [(f[i] if i < len(f) else None) for f in per[oid]]
            exp.add((oid, i + 1, n, _infer([None if v is None or v in br.NULLS else v for v in vals])))
    got = {tuple(r) for r in records.csv_infer_schema_query(spark, t).collect()}
    assert got == exp


def _current(objs):
    best = {}
    for oid, b, k, up, _ in objs:
        if (b, k) not in best or (up, oid) > best[(b, k)][:2]:
            best[(b, k)] = (up, oid)
    return {v[1]: k for k, v in best.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_all(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    objs, _ = br.load(t)
    cur = _current(objs)
    exp = Counter()
    for oid, at, found in br.file_rows(t):
        if oid in cur:
            vals = [found[at[c] - 1] if c in at and at[c] <= len(found) else None for c in br.PEOPLE]
            exp[(*cur[oid], *[None if v in br.NULLS else v for v in vals])] += 1
    got = Counter(tuple(r) for r in records.ingest_all_landed_objects_query(spark, t).collect())
    assert got == exp


@pytest.mark.parametrize("scale", [*SCALES, "sf0.1"])
def test_age_reports_count_what_the_files_show(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    cur = _current(br.load(t)[0])
    ages, bands, genders = Counter(), Counter(), defaultdict(list)
    for oid, _, found in br.file_rows(t):
        age = found[2] if len(found) > 2 and re.fullmatch("[+-]?[0-9]+", found[2]) else None
        if age is None or not -2 ** 31 <= int(age) < 2 ** 31:
            continue
        ages[int(age)] += 1
        if oid in cur:
            gender = (found[3] if len(found) > 3 else "").lower().strip(" \t") or None
            genders[gender].append(int(age))
            if int(age) >= 25:
                bands[(cur[oid][0], "young" if int(age) < 35 else "middle-aged" if int(age) < 50 else "senior")] += 1
    assert {r.age: r.n for r in records.age_histogram_query(spark, t).collect()} == ages
    assert {(r.bucket, r.age_band): r.n for r in records.people_per_bucket_query(spark, t).collect()} == bands
    got = {r.gender: (r.n, r.min_age, r.max_age, r.mean_age) for r in records.age_statistics_by_gender_query(spark, t).collect()}
    assert got == {g: (len(a), min(a), max(a), pytest.approx(sum(a) / len(a))) for g, a in genders.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_version_diff(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    objs, recs = br.load(t)
    texts = defaultdict(Counter)
    for oid, no, text in recs:
        texts[oid][text] += 1
    keys = defaultdict(list)
    for oid, b, k, up, _ in objs:
        keys[(b, k)].append((up, oid))
    exp = set()
    for (b, k), vs in keys.items():
        if len(vs) < 2:
            continue
        vs.sort()
        new, old = texts[vs[-1][1]], texts[vs[-2][1]]
        for txt in set(new) | set(old):
            d = new[txt] - old[txt]
            if d > 0:
                exp.add((b, k, txt, "added", d))
            elif d < 0:
                exp.add((b, k, txt, "removed", -d))
    got = {tuple(r) for r in records.object_version_diff_query(spark, t).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", SCALES)
def test_approximations(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    con = duckdb.connect()
    exact_words = con.execute(f"""SELECT count(DISTINCT w) FROM (SELECT unnest(list_filter(
        regexp_split_to_array(line_text, '[ \\t\\n\\r\\f]+'), lambda x: x <> '')) AS w
        FROM read_parquet('{t}/corpus_lines.parquet'))""").fetchone()[0]
    est = corpus.approx_distinct_words_query(spark, t).first().distinct_words
    assert abs(est - exact_words) <= 0.02 * exact_words

    typed = []
    for oid, no, text in br.load(t)[1]:
        if text == "":
            continue
        f = (br.fields(text) + [None] * 4)[:4]
        a = f[2]
        typed.append(int(a) if a is not None and INT.fullmatch(a) and -(2 ** 31) <= int(a) < 2 ** 31 else None)
    ages = sorted(a for a in typed if a is not None)
    n = len(ages)
    for r in records.approx_age_quantiles_query(spark, t).collect():
        lo = ages.index(r.age) + 1
        hi = n - ages[::-1].index(r.age)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_sample_is_seeded_bernoulli(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    a = sorted(tuple(r) for r in records.sample_records_query(spark, t).collect())
    b = sorted(tuple(r) for r in records.sample_records_query(spark, t).collect())
    assert a == b and len(set(a)) == len(a)
    n = len(br.load(t)[1])
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


@pytest.mark.parametrize("scale", SCALES)
def test_identity_clusters_are_components(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    nodes = []
    for oid, no, text, n, h, vals in br.by_name(t):
        if text == "":
            continue
        keys = []
        idv = vals["id"]
        if idv is not None and idv not in br.NULLS and br.digits_in(idv, 1, 2147483647):
            keys.append(("id", int(idv)))
        nm = vals["name"]
        if nm is not None and nm not in br.NULLS:
            nm = re.sub(r"\s+", " ", nm).strip(" ").lower()
            if nm:
                keys.append(("name", nm))
        if keys:
            nodes.append((oid, no))
            for k in keys:
                parent[find(("r", oid, no))] = find(k)
    groups = defaultdict(set)
    for oid, no in nodes:
        groups[find(("r", oid, no))].add((oid, no))
    exp = {frozenset(g) for g in groups.values()}
    got_groups = defaultdict(set)
    for r in records.person_identity_clusters_query(spark, t).collect():
        got_groups[r.cluster_id].add((r.object_id, r.record_no))
    assert {frozenset(g) for g in got_groups.values()} == exp


@pytest.mark.parametrize("scale", SCALES)
def test_inverted_index_and_casefold(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    lines = duckdb.connect().execute(
        f"SELECT path, line_no, line_text FROM read_parquet('{t}/corpus_lines.parquet')").fetchall()
    split = re.compile(r"[ \t\n\r\f]+")
    idx = defaultdict(lambda: [set(), 0])
    fold = Counter()
    for path, no, text in lines:
        for w in split.split(text):
            if not w:
                continue
            e = idx[(w, path)]
            e[0].add(no)
            e[1] += 1
            low = w.lower()
            i, j = 0, len(low)
            while i < j and unicodedata.category(low[i])[0] not in "LN":
                i += 1
            while j > i and unicodedata.category(low[j - 1])[0] not in "LN":
                j -= 1
            if low[i:j]:
                fold[low[i:j]] += 1
    got = {(r.word, r.path): (tuple(r.line_nos), r.occurrences)
           for r in corpus.inverted_index_query(spark, t).collect()}
    assert got == {k: (tuple(sorted(v[0])), v[1]) for k, v in idx.items()}
    assert dict(tuple(r) for r in corpus.word_count_casefold_query(spark, t).collect()) == dict(fold)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_person_ids_within_two_percent(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    objs, recs = br.load(t)
    bucket = {o[0]: o[1] for o in objs}
    ids = defaultdict(set)
    for oid, no, text in recs:
        if text == "":
            continue
        v = (br.fields(text) + [None])[0]
        if v is not None and INT.fullmatch(v) and -(2 ** 31) <= int(v) < 2 ** 31:
            ids[bucket[oid]].add(int(v))
    got = {r.bucket: r.distinct_ids for r in records.approx_distinct_person_ids_query(spark, t).collect()}
    assert set(got) == set(ids)
    for b, s in ids.items():
        assert abs(got[b] - len(s)) <= 0.02 * len(s)
