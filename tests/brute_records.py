"""Brute-force record semantics with Python's csv module, for comparison."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter, defaultdict

import duckdb

NULLS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
         "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
BOM = "﻿"
PEOPLE = ("id", "name", "age", "gender")


def load(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    objs = con.execute(
        f"SELECT object_id, bucket, object_key, uploaded_at, header_line FROM read_parquet('{tables}/landed_objects.parquet')"
    ).fetchall()
    recs = con.execute(
        f"SELECT object_id, record_no, record_text FROM read_parquet('{tables}/object_records.parquet')"
    ).fetchall()
    return objs, recs


def fields(text):
    if text == "":
        return []
    rows = list(csv.reader(io.StringIO(text, newline="")))
    out = []
    for r in rows:
        out.extend(r) if not out else out.__setitem__(len(out) - 1, out[-1] + "\n" + r[0]) or out.extend(r[1:])
    return out


def header_positions(header_line):
    h = header_line[1:] if header_line.startswith(BOM) else header_line
    names = [n.strip(" ").lower() for n in fields(h)]
    return {c: names.index(c) + 1 for c in PEOPLE if c in names}, len(names)


def by_name(tables):
    objs, recs = load(tables)
    layout = {o[0]: header_positions(o[4]) for o in objs}
    for oid, no, text in recs:
        pos, n_header = layout[oid]
        f = fields(text)
        vals = {c: (f[pos[c] - 1] if c in pos and pos[c] <= len(f) else None) for c in PEOPLE}
        yield oid, no, text, len(f), n_header, vals


def digits_in(v, lo, hi):
    return v is not None and re.fullmatch(r"[0-9]+", v) is not None and lo <= int(v) <= hi


def status_of(text, n_fields, n_header, vals):
    if text == "":
        return "blank"
    if n_fields != n_header:
        return "field_count"
    idv = None if vals["id"] in NULLS else vals["id"]
    if not digits_in(idv, 1, 2147483647):
        return "bad_id"
    age = None if vals["age"] in NULLS else vals["age"]
    if not digits_in(age, 0, 130):
        return "bad_age"
    return "valid"


def file_rows(tables):
    """Each object's data records as a reader of its whole file finds them: object_id, header positions, fields."""
    con = duckdb.connect()
    rows = con.execute(f"""SELECT object_id, header_line, line_break, string_agg(record_text || line_break, '' ORDER BY record_no)
        FROM read_parquet('{tables}/landed_objects.parquet') o LEFT JOIN read_parquet('{tables}/object_records.parquet') r USING (object_id)
        GROUP BY ALL""").fetchall()
    for oid, header, _, text in rows:
        for found in csv.reader(io.StringIO(text or "", newline="")):
            if found not in ([], [""]):
                yield oid, header_positions(header)[0], found


def statuses(tables):
    return {(oid, no): status_of(t, n, h, v) for oid, no, t, n, h, v in by_name(tables)}


def null_profile(tables):
    c = Counter()
    for *_, vals in by_name(tables):
        for col in PEOPLE:
            if vals[col] is not None and vals[col] in NULLS:
                c[(col, vals[col])] += 1
    return c


def gender_spellings(tables):
    c = Counter()
    for *_, vals in by_name(tables):
        g = vals["gender"]
        c[None if g == "" else g] += 1
    return c


def norm_gender(g):
    if g is None or g in NULLS:
        return None
    g = g.lower().strip(" \t")
    return g or None


def valid_people(tables):
    objs, _ = load(tables)
    up = {o[0]: o[3] for o in objs}
    out = []
    for oid, no, t, n, h, vals in by_name(tables):
        if status_of(t, n, h, vals) == "valid":
            out.append((int(vals["id"]), vals["name"], int(vals["age"]),
                        norm_gender(vals["gender"]), up[oid], oid, no))
    return out


def upsert(tables):
    best = {}
    for row in sorted(valid_people(tables), key=lambda r: (r[4], r[5], r[6])):
        best[row[0]] = row
    return {(r[0], r[1], r[2], r[3], r[5], r[6]) for r in best.values()}


def scd2(tables):
    per = defaultdict(list)
    for row in sorted(valid_people(tables), key=lambda r: (r[4], r[5], r[6])):
        per[row[0]].append(row)
    out = set()
    for pid, rows in per.items():
        versions = []
        for r in rows:
            if not versions or versions[-1][0] != (r[1], r[2], r[3]):
                versions.append(((r[1], r[2], r[3]), r[4]))
        for i, (v, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            out.add((pid, i + 1, *v, start, end, end is None))
    return out


def conflicts(tables):
    per = defaultdict(list)
    for r in valid_people(tables):
        per[r[0]].append(r)
    out = set()
    for pid, rows in per.items():
        if len(rows) < 2:
            continue
        dn = len({r[1] for r in rows if r[1] is not None})
        da = len({r[2] for r in rows if r[2] is not None})
        dg = len({r[3] for r in rows if r[3] is not None})
        if dn > 1 or da > 1 or dg > 1:
            out.add((pid, len(rows), dn, da, dg))
    return out
