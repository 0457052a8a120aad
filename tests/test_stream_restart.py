"""Restarts of the people stream: in a new process, after a crash, and with another stream's checkpoint."""

import os
import shutil
import subprocess
import sys

import pytest

from landfall.sources.headers import header_checked_scan
from landfall.streaming.landing import read_landing_staging, run_landing_stream
from landfall.streaming.people import run_people_stream

RUN = """
import sys
from pyspark.sql import SparkSession
from landfall.streaming.people import run_people_stream
work = sys.argv[1]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", work + "/warehouse").getOrCreate())
run_people_stream(spark, work + "/staging", work + "/ck", trigger="available_now")
print("ROWS", spark.table("people_db.people").count())
"""


def _stage(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_a_new_process_goes_on_with_the_table(work):
    for n in (1, 2):
        _stage(f"{work}/staging", f"{n}.csv", "id,name,age,gender", f"{n},Made Up,40,Male")
        run = subprocess.run([sys.executable, "-c", RUN, work], capture_output=True, text=True, timeout=180)
        assert f"ROWS {n}" in run.stdout, run.stderr[-2000:]


def test_sql_job_finds_the_table_of_the_stream_job(work):
    _stage(f"{work}/staging", "1.csv", "id,name,age,gender", "1,Made Up,40,Male")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
                        "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    for job in (["stream", "staging", "ck", "--trigger", "available_now"], ["sql", "SELECT name, age FROM people_db.people"]):
        run = subprocess.run([sys.executable, "-m", "landfall", *job], cwd=work, env=env, capture_output=True, text=True, timeout=120)
        assert run.returncode == 0, run.stderr[-2000:]
    assert "|Made Up|middle-aged|" in run.stdout


def test_crash_before_the_first_commit_and_foreign_checkpoints(spark, work):
    def run(staging, checkpoint, table):
        run_people_stream(spark, f"{work}/{staging}", f"{work}/{checkpoint}", table=table,
                          namespace_location=f"{work}/{table.split('.')[0]}", trigger="available_now")
        return spark.table(table).count()

    _stage(f"{work}/a", "1.csv", "id,name,age,gender", "1,Made Up,40,Male")
    _stage(f"{work}/b", "2.csv", "id,name,age,gender", "2,Made Up,40,Male")
    assert run("a", "ck-a", "restart_a.people") == 1
    assert run("b", "ck-b", "restart_b.people") == 1
    # As after a crash: the sink has committed the batch, the checkpoint has not.
    shutil.rmtree(f"{work}/ck-a/commits")
    assert run("a", "ck-a", "restart_a.people") == 1
    with pytest.raises(RuntimeError, match="checkpoint"):
        run("b", "ck-b", "restart_a.people")
    with pytest.raises(RuntimeError, match="checkpoint"):
        run("b", "ck-b", "restart_c.people")


def test_wide_objects_and_blank_header_names(spark, work):
    wide = ",".join(f"c{i}" for i in range(40))
    _stage(f"{work}/landing", "7.csv", f"{wide},id,name,age,gender", f'{wide},1,"Made, Up",40,Male')
    run_landing_stream(spark, f"{work}/landing", f"{work}/staged", f"{work}/ck")
    assert [tuple(r) for r in read_landing_staging(spark, f"{work}/staged").collect()] == [(7, "1", "Made, Up", "40", "Male")]
    _stage(f"{work}/landing", "8.csv", "id,name,,age,gender", "1,Made Up,,40,Male")
    _stage(f"{work}/landing", "9.csv", "id,name,age,gender", "1,Made Up,40,Male")
    rows, rejected = header_checked_scan(spark, f"{work}/landing")
    assert [r.file_name for r in rows.collect()] == ["9.csv"]
    assert {r.file_name: r.header_line for r in rejected.collect()} == {
        "7.csv": f"{wide},id,name,age,gender", "8.csv": "id,name,,age,gender"}
