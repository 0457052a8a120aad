"""Values that loose patterns would take for others; all inputs are made up for the tests."""

from pyspark.sql import functions as F

from landfall.functions.parse import strict_int
from landfall.plans.corpus import positions_in_output, word_counts
from landfall.plans.records import record_validation_quarantine_query, sample_records
from landfall.sources.headers import header_checked_scan
from landfall.sources.text import read_counts, read_lines, write_counts


def test_a_number_with_a_line_break_is_no_number(spark):
    texts = ["34", "34\n", "+7", "\n7", "7 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strict_int(F.col("t")).alias("n"))
    assert {r.t: r.n for r in rows.collect()} == {"34": 34, "34\n": None, "+7": 7, "\n7": None, "7 ": None}


def test_counts_of_words_with_other_line_separators(spark, work):
    lines = spark.createDataFrame([("a\u0085b a\u0085b c d x y",)], "line_text string")
    write_counts(word_counts(lines), f"{work}/counts")
    expected = {"a\u0085b": 2, "c d": 1, "x y": 1}
    assert {r.word: r["count"] for r in read_counts(spark, f"{work}/counts").collect()} == expected
    assert {r.word: r["count"] for r in positions_in_output(spark, f"{work}/counts").collect()} == expected


def test_lines_keep_their_carriage_return(spark, work, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes(b"one\r\ntwo\n\r\n")
    assert sorted(r.line for r in read_lines(spark, f"{work}/in").collect()) == ["\r", "one\r", "two"]


def test_a_blank_name_in_a_header_rejects_the_file(spark, work, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.csv").write_text("id,name,age,gender\n1,A,30,f\n")
    (tmp_path / "in" / "bad.csv").write_text("id,name,,age,gender\n2,B,x,40,f\n")
    rows, rejected = header_checked_scan(spark, f"{work}/in")
    assert [r.id for r in rows.collect()] == [1]
    assert [r.file_name for r in rejected.collect()] == ["bad.csv"]


def test_a_sample_does_not_depend_on_partitions(spark):
    records = spark.range(20000).select(F.col("id").alias("object_id"), F.lit(1).alias("record_no"), F.lit("x").alias("record_text"))
    one, many = ({r.object_id for r in sample_records(records.repartition(n)).collect()} for n in (1, 7))
    assert one == many and abs(len(one) - 200) <= 4 * (20000 * 0.01 * 0.99) ** 0.5


def test_quarantine_with_valid_records_only(spark, work):
    spark.sql("""SELECT 1L object_id, 'b' bucket, 'k' object_key, timestamp'2026-01-01' uploaded_at,
                 'id,name,age,gender' header_line, '\\n' line_break""").write.parquet(f"{work}/landed_objects.parquet")
    spark.sql("SELECT 1L object_id, 1L record_no, '1,A,30,f' record_text").write.parquet(f"{work}/object_records.parquet")
    assert [tuple(r) for r in record_validation_quarantine_query(spark, work).collect()] == [(1, 1, "valid")]


def test_records_without_quotes_keep_every_empty_field(spark):
    from landfall.functions.csvrec import split_record

    texts = {"": [], ",": ["", ""], "a,,b,": ["a", "", "b", ""], "a\nb, c ": ["a\nb", " c "], 'a,"b,""c",': ["a", 'b,"c', ""]}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.fields for r in rows.select("text", split_record(rows.text).alias("fields")).collect()} == texts
