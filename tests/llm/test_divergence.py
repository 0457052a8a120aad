import duckdb
import pytest

from landfall.llm.divergence import SOURCE_DIVERGENCE_SQL, divergence

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def _expected(docs):
    con = duckdb.connect()
    con.register("documents", docs.select("lang", "source", "text").toArrow())
    return sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def _odd_rows():
    """Made-up rows: two languages, nulls, repeats, text in capitals, and terms that share a digest."""
    rows = [("en", f"s{k % 3}", f"Shared word{'abc'[k % 3]} École {'only' * (k % 3)} of-the_OF x{k}") for k in range(60)]
    rows += [(None, None, "alone alone")] * 12 + [(None, "quiet", None), ("en", "silent", ""), ("xx", "rare", "few words"), ("xx", "other", "few")]
    return [(*row, k, "clash") for k, row in enumerate(rows)]


@pytest.mark.parametrize("digest", ["xxhash64(term)", "pmod(xxhash64(term), 5)"])
def test_equals_sql_also_where_terms_share_a_digest(spark, digest):
    docs = spark.createDataFrame(_odd_rows(), "lang string, source string, text string, digest int, term string").repartition(4)
    got = sorted(tuple(r) for r in divergence(docs, digest=digest).select(COLUMNS).collect())
    assert got == _expected(docs)
    assert {r[2] for r in got} == {"pair", "term"}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_equals_sql_on_the_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    assert sorted(tuple(r) for r in divergence(docs).select(COLUMNS).collect()) == _expected(docs)


def test_many_blocks_give_the_same_sums(spark, data_root, monkeypatch):
    monkeypatch.setattr("landfall.llm.divergence.CELLS", 2000)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert sorted(tuple(r) for r in divergence(docs).select(COLUMNS).collect()) == _expected(docs)


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
