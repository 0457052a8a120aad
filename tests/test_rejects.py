"""Positions of unreadable values in files, against a scan byte by byte."""

import random

import pytest

from landfall.sources.rejects import record_positions, reject_locations


def scan(data):
    """(byte, line, text) of each record: one ends at the first line feed outside quotes."""
    out, start, line, at, breaks, quoted, opens = [], 0, 1, 0, 0, False, True
    while at < len(data):
        c = data[at:at + 1]
        if quoted and c == b'"' and data[at + 1:at + 2] == b'"':
            at += 1
        elif c == b'"' and (quoted or opens):
            quoted = not quoted
        breaks += c == b"\n"
        if c == b"\n" and not quoted:
            out.append((start, line, data[start:at].removesuffix(b"\r").decode()))
            start, line, breaks = at + 1, line + breaks, 0
        opens = not quoted and c in b",\n"
        at += 1
    return out


@pytest.mark.parametrize("split", ["128m", "300"])
def test_positions(spark, work, split):
    rng = random.Random(6)
    value = lambda: rng.choice(["1", "", "NA", " 7", '"5"', '"5"x', '"a\n\n""b"', '"x,\r\ny"', "é", "99999999999", '""'])
    files = {}
    for k, (mark, end) in enumerate([("", "\n"), ("﻿", "\r\n"), ("﻿", "\n"), ("", "\r\n")]):
        rows = ["id,name,age,gender"] + [rng.choice(["", ",".join(value() for _ in range(rng.randint(1, 5)))]) for _ in range(120)]
        files[f"ü +{k}% .csv"] = (mark + end.join(rows) + end).encode()
        with open(f"{work}/ü +{k}% .csv", "wb") as f:
            f.write(files[f"ü +{k}% .csv"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = {(r.file_name, r.byte_offset, r.line_no, r.record) for r in record_positions(spark, work).collect()}
        rejected = {(r.file_name, r.byte_offset, r.column_name) for r in reject_locations(spark, work).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(name, at, line, text.removeprefix("﻿")) for name, data in files.items() for at, line, text in scan(data)}
    starts = {(name, at): text for name, data in files.items() for at, _, text in scan(data)[1:]}
    assert rejected and all(at in starts for at in {r[:2] for r in rejected})
    simple = {(n, at): t.split(",") for (n, at), t in starts.items() if t and '"' not in t}
    bad = {"NA", " 7", "é", "99999999999"}
    want = {(*at, c) for at, f in simple.items() for c, k in (("id", 0), ("age", 2)) if k < len(f) and f[k] in bad}
    assert {r for r in rejected if r[:2] in simple} == want
