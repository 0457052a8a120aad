"""Records put together from the lines of files that many tasks read in parts."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from landfall.functions.csvrec import split_record
from landfall.sources.lines import file_lines, whole_records


def _made_up_file(seed: int, size: int) -> str:
    """Lines with quoted line breaks, doubled and stray quotes, long fields and blank lines, in random order."""
    rng = random.Random(seed)
    kinds = ["plain,text", "", 'a"b,c', '"x, y",2', '"two\nlines",3', '"said ""no""\n\n""yes""",4', '1,"' + "long " * 40 + '\n",5', "é,ü", '"",6']
    return "id,name\n" + "".join(rng.choice(kinds) + "\n" for _ in range(size))


def _expected(text: str) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(text, newline=""))]


def _fields(spark, path):
    rows = whole_records(file_lines(spark, path)).select("file_name", "run", "place", split_record(F.col("record")).alias("fields"))
    found = {}
    for r in rows.orderBy("run", "place").collect():
        found.setdefault(r.file_name, []).append(r.fields)
    return found


@pytest.mark.parametrize("split_bytes", [97, 1000, 1 << 20])
def test_any_split_gives_the_records_of_a_whole_read(spark, work, split_bytes):
    texts = {f"f{k}.csv": _made_up_file(k, n) for k, n in enumerate((400, 30, 0))}
    texts["open.csv"] = 'id,name\n1,a\n2,"never closed, \n3,b\n' + "4,c\n" * 50 + "5"
    texts["crlf.csv"] = 'id,name\r\n1,"a\r\nb"\r\n2,c'
    for name, text in texts.items():
        with open(f"{work}/{name}", "w", newline="") as f:
            f.write(text)
    settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        if split_bytes == 97:
            assert file_lines(spark, f"{work}/f0.csv").rdd.getNumPartitions() > 20
        assert _fields(spark, work) == {name: _expected(text) for name, text in texts.items()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
