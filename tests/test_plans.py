"""Physical plan shapes that keep the jobs scalable."""

from landfall.operators.aggregates import count_by, sort_by
from landfall.plans import corpus, records
from landfall.session import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_counts_combine_before_the_shuffle(spark, data_root):
    counts = corpus.count_by_key_query(spark, f"{data_root}/sf0.001")
    plan = _plan(counts)
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning")


def test_sorted_output_is_range_partitioned(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.001", "corpus_lines")
    counts = count_by(corpus.word_occurrences(lines, keep=()), "word")
    plan = _plan(sort_by(counts, "word", partitions=4))
    assert "rangepartitioning(word" in plan
    assert "SinglePartition" not in plan


def test_per_object_side_is_broadcast(spark, data_root):
    df = records.validate_records(*records._tables(spark, f"{data_root}/sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final or "BroadcastExchange" in final


def test_record_scan_prunes_columns_and_pushes_filters(spark, data_root):
    r = spark.read.parquet(f"{data_root}/sf0.001/object_records.parquet")
    df = records.duplicate_records_report(r)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<object_id:bigint,record_text:string>" in plan
    assert "PushedFilters: [IsNotNull(record_text), Not(EqualTo(record_text,))]" in plan


def test_hot_key_counts_are_exact(spark):
    # Made-up skewed input: one word holds a third of all occurrences.
    rows = [("p", i, ("hot " if i % 3 == 0 else "") + f"w{i % 50}") for i in range(3000)]
    lines = spark.createDataFrame(rows, "path string, line_no long, line_text string").repartition(8)
    got = dict(tuple(r) for r in corpus.word_counts(lines).collect())
    assert got["hot"] == 1000 and sum(got.values()) == 4000


def test_a_record_is_split_once(spark, data_root):
    plan = _plan(records.valid_people(*records._tables(spark, f"{data_root}/sf0.001")))
    assert plan.count("regexp_extract_all(concat(,, record_text") == 1
    assert plan.index("hashpartitioning(object_id") > plan.index("Generate explode")


def test_lines_are_spread_before_their_words_are_indexed(spark):
    plan = _plan(corpus.inverted_index(spark.createDataFrame([("/a", 1, "b b")], "path string, line_no long, line_text string")))
    assert plan.index("hashpartitioning(path") > plan.index("Generate explode")
