"""The whole pipeline, and single stages, on rows with nulls, repeated ids and copies."""

import pyarrow.parquet as pq
from landfall.llm import mixing, neighbours
from landfall.llm.packing import pack
from landfall.llm.words import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_a_mix_has_the_rows_of_its_plan(spark):
    rows = [(1, "one text", "en", s, 8) for s in ("a", "b", None)] + [(k, f"text {k}", "en", "a", 6) for k in range(2, 40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.mix(docs)
    assert mixing.realise(docs, plan).count() == plan.count() >= len(rows)


def test_many_empty_texts_are_packed(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "if(id % 2 = 0, '', null) AS text").repartition(2)
    total = pack(docs, default_tokenizer(), 2).agg({"length": "sum"}).first()[0]
    assert total == 60_000


def test_neighbours_of_the_given_vectors_are_found(spark, data_root):
    for scale in ("sf0.001", "sf0.01", "sf0.1"):
        vectors = spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet")
        found = {(r.query_id, r.vec_id) for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()}
        known = {r["vec_id"]: r["embedding"] for r in pq.read_table(f"{data_root}/{scale}/embeddings.parquet").to_pylist() if r["embedding"]}
        expected = set()
        for q in (i for i in known if i % 20 == 0):
            score = {i: sum(a * b for a, b in zip(known[q], v)) for i, v in known.items() if i != q}
            expected |= {(q, i) for i in sorted(score, key=lambda i: (-score[i], i))[:20]}
        assert len(found & expected) >= 0.9 * len(expected)
