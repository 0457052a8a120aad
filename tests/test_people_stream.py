"""The people stream on hand-written staging files."""

import os
import uuid

import pytest

from landfall.streaming.people import run_people_stream

# Made-up people records covering band edges, null and malformed values.
BOUNDARY_CSV = """id,name,age,gender
1,Ann,24,Female
2,Bob,25,MALE
3,Cy,34,Male
4,Di,35,FEMALE
5,Ed,49,male
6,Flo,50,Female
7,Gus,,Male
8,Hal,abc,Male
9,Ivy,30.0,Female
10,Jo,120,
11,"Kay, Jr",40,Other
x,Lee,41,MALE
13,Max,42
14,Ned,43,Male,extra
"""


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def _table():
    return f"ns_{uuid.uuid4().hex[:8]}.people"


def test_boundaries_and_malformed_rows(spark, work):
    _write(f"{work}/staging", "a.csv", BOUNDARY_CSV)
    table = _table()
    run_people_stream(spark, f"{work}/staging", f"{work}/ck", table=table,
                      namespace_location=f"{work}/db", trigger="available_now")
    got = sorted((tuple(r) for r in spark.table(table).collect()), key=str)
    assert got == sorted([
        (2, "Bob", "young", "male"), (3, "Cy", "young", "male"), (4, "Di", "middle-aged", "female"),
        (5, "Ed", "middle-aged", "male"), (6, "Flo", "senior", "female"), (10, "Jo", "senior", None),
        (11, "Kay, Jr", "middle-aged", "other"), (None, "Lee", "middle-aged", "male"),
        (13, "Max", "middle-aged", None), (14, "Ned", "middle-aged", "male"),
    ], key=str)


def test_lifecycle_restart_restage_and_new_checkpoint_guard(spark, work):
    rows = [f"{i},P{i},{30 + i},Male" for i in range(10)]
    _write(f"{work}/staging", "one.csv", "id,name,age,gender\n" + "\n".join(rows[:5]) + "\n")
    _write(f"{work}/staging", "two.csv", "id,name,age,gender\n" + "\n".join(rows[5:]) + "\n")
    table = _table()
    kw = dict(table=table, namespace_location=f"{work}/db", trigger="available_now")
    run_people_stream(spark, f"{work}/staging", f"{work}/ck", **kw)
    assert spark.table(table).count() == 10
    run_people_stream(spark, f"{work}/staging", f"{work}/ck", **kw)
    assert spark.table(table).count() == 10
    # The same rows staged again under new names are new files: delivery is once per file.
    _write(f"{work}/staging", "three.csv", "id,name,age,gender\n" + "\n".join(rows) + "\n")
    run_people_stream(spark, f"{work}/staging", f"{work}/ck", **kw)
    assert spark.table(table).count() == 20
    _write(f"{work}/other", "four.csv", "id,name,age,gender\n99,Z,40,F\n")
    with pytest.raises(RuntimeError, match="checkpoint"):
        run_people_stream(spark, f"{work}/other", f"{work}/ck-new", **kw)
    assert spark.table(table).count() == 20


def test_schema_mismatch_is_refused(spark, work):
    table = _table()
    ns = table.split(".")[0]
    spark.sql(f"CREATE DATABASE {ns} LOCATION '{work}/db'")
    spark.sql(f"CREATE TABLE {table} (id INT, name STRING, age INT, gender STRING) USING parquet")
    _write(f"{work}/staging", "a.csv", BOUNDARY_CSV)
    with pytest.raises(ValueError, match="age"):
        run_people_stream(spark, f"{work}/staging", f"{work}/ck", table=table, trigger="available_now")
    assert spark.table(table).count() == 0
