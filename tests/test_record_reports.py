"""Record-level reports against brute-force csv-module expectations."""

from collections import Counter
from datetime import timezone

import pytest

from landfall.plans import records
from tests import brute_records as brute

SCALES = ["odd", "sf0.01"]


def _ts(v):
    if v is None:
        return None
    return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v


@pytest.mark.parametrize("scale", SCALES)
def test_validation_statuses(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    got = {(r.object_id, r.record_no): r.status for r in records.record_validation_quarantine_query(spark, t).collect()}
    assert got == brute.statuses(t)


@pytest.mark.parametrize("scale", SCALES)
def test_null_token_profile(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    got = Counter({(r.column_name, r.token): r.n for r in records.null_token_profile_query(spark, t).collect()})
    assert got == brute.null_profile(t)


@pytest.mark.parametrize("scale", SCALES)
def test_gender_spellings(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    rows = records.gender_spelling_report_query(spark, t).collect()
    assert Counter({r.raw_gender: r.n for r in rows}) == brute.gender_spellings(t)
    for r in rows:
        assert r.normalized == (r.raw_gender.lower() if r.raw_gender is not None else None) or r.raw_gender is None \
            or any(ord(ch) > 127 for ch in r.raw_gender)


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_by_id(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    got = {tuple(r) for r in records.people_upsert_by_id_query(spark, t).collect()}
    assert got == brute.upsert(t)


@pytest.mark.parametrize("scale", SCALES)
def test_scd2(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    got = {(r.id, r.version_no, r.name, r.age, r.gender, _ts(r.valid_from), _ts(r.valid_to), r.is_current)
           for r in records.people_history_scd2_query(spark, t).collect()}
    exp = {(a, b, c, d, e, _ts(f), _ts(g), h) for a, b, c, d, e, f, g, h in brute.scd2(t)}
    assert got == exp


@pytest.mark.parametrize("scale", SCALES)
def test_conflicts(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    got = {tuple(r) for r in records.conflicting_person_records_query(spark, t).collect()}
    assert got == brute.conflicts(t)


@pytest.mark.parametrize("scale", SCALES)
def test_quality_report_sums(spark, data_root, scale):
    t = f"{data_root}/{scale}"
    rows = records.object_quality_report_query(spark, t).collect()
    st = Counter(oid for (oid, _), _s in brute.statuses(t).items())
    for r in rows:
        assert r.records == r.valid + r.blank + r.field_count + r.bad_id + r.bad_age
        assert r.records == st.get(r.object_id, 0)
