"""The table that gains a column when a header brings one, against a row-by-row version and by small cases."""

import csv
from datetime import datetime

import pytest

from landfall.plans.growing_table import KEYS, load_by_header, people_table_new_columns_query, stored_values
from tests.brute_records import BOM, NULLS, fields, load

OBJECTS = "object_id long, uploaded_at timestamp, header_line string"
RECORDS = "object_id long, record_no long, record_text string"


def _expected(tables):
    objects, records = load(tables)
    columns, headers = [], {}
    for oid, _, _, _, header in sorted(objects, key=lambda o: (o[3], o[0])):
        headers[oid] = [n.strip(" ").lower() for n in fields(header.removeprefix(BOM))]
        columns += [n for n in dict.fromkeys(headers[oid]) if n and n not in columns]
    out = set()
    for oid, no, text in records:
        seen = set()
        for name, value in zip(headers[oid], fields(text)):
            if name and name not in seen and value not in NULLS:
                out.add((oid, no, name, columns.index(name) + 1, value))
            seen.add(name)
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_all_objects(spark, data_root, scale):
    rows = people_table_new_columns_query(spark, f"{data_root}/{scale}").collect()
    got = {tuple(r) for r in rows}
    assert len(got) == len(rows)
    after_quote = {r[:3] for r in got ^ _expected(f"{data_root}/{scale}")}  # text after a closing quote: no value is right
    texts = {(o, n): t for o, n, t in load(f"{data_root}/{scale}")[1]}
    assert all(_has_text_after_quote(texts[o, n]) for o, n, _ in after_quote)


def _has_text_after_quote(text):
    try:
        list(csv.reader([text], strict=True))
    except csv.Error as e:
        return "expected after" in str(e)
    return False


@pytest.fixture
def table(spark, work):
    spark.sql(f"CREATE TABLE default.growing ({KEYS[0]} BIGINT, {KEYS[1]} BIGINT) USING parquet LOCATION '{work}/growing'")
    yield "default.growing"
    spark.sql("DROP TABLE default.growing")


def test_columns_keep_their_places(spark, table):
    day = [datetime(2026, 1, d) for d in range(1, 5)]
    first = spark.createDataFrame([(2, day[1], "b,a,,b"), (1, day[0], BOM + "id, A"), (3, day[1], "")], OBJECTS)
    later = spark.createDataFrame([(5, day[2], "x.y,id,`q`"), (4, day[3], "object_id,\"c,d\"")], OBJECTS)
    records = spark.createDataFrame([
        (1, 1, "7, x "), (1, 2, ""), (1, 3, 'NA,"open, to the end'), (2, 1, "B,A,none,again,more"), (3, 1, "lost"),
        (4, 1, '9,"say ""hi"""'), (5, 1, "dot"), (6, 1, "of no object")], RECORDS)
    assert load_by_header(spark, table, first, records) == ["id", "a", "b"]
    assert load_by_header(spark, table, later, records) == ["x.y", "`q`", "object_id", "c,d"]
    assert load_by_header(spark, table, first.unionByName(later), records) == []
    assert sorted(map(tuple, stored_values(spark.table(table)).collect())) == [
        (1, 1, "a", 2, " x "), (1, 1, "id", 1, "7"), (1, 3, "a", 2, "open, to the end"), (2, 1, "a", 2, "A"), (2, 1, "b", 3, "B"),
        (4, 1, "c,d", 7, 'say "hi"'), (4, 1, "object_id", 6, "9"), (5, 1, "x.y", 4, "dot")]


def test_nothing_loaded(spark, table):
    load_by_header(spark, table, spark.createDataFrame([], OBJECTS), spark.createDataFrame([], RECORDS))
    assert stored_values(spark.table(table)).isEmpty()
