"""How far each source's choice of words departs from other texts of its language.

Terms are counted by a 64-bit digest, so shuffles of the counts move numbers
instead of text.  The least and greatest spelling of each digest show whether
several terms share it; those are counted again by their text.  Text is joined
back only for the terms that a report shows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.frames import documents, saved, slices, small_batches, text_column

DIGEST = "xxhash64(term)"
LEAST_DOCS = 10
SHOWN = 10
BILLION = 1_000_000_000
CELLS = 1 << 21

#: For each byte: letters and all bytes outside ASCII stay, capitals become small, and the rest separates terms.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)

SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
  FROM documents),
words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM texts),
kept AS (
  SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 10),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM texts),
every AS (
  SELECT lang, source, term, coalesce(counts.n, 0) AS n, kept.n AS lang_n
  FROM groups JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)),
shares AS (
  SELECT lang, source, term, n,
    1 + 1000000000 * (n + 2) // (sum(n) OVER grp + 2 * count(*) OVER grp) AS p,
    1 + 1000000000 * (lang_n + 2) // (sum(lang_n) OVER grp + 2 * count(*) OVER grp) AS q
  FROM every WINDOW grp AS (PARTITION BY lang, source)),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
    coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL),
terms AS (
  SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value
  FROM shares WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
  FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
"""


def _only_letters(texts: pa.Array) -> pa.Array:
    """The texts with small letters, and a space for each character that separates terms."""
    _, bounds, raw = texts.buffers()
    ends = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    letters = _LETTERS[np.frombuffer(raw or b"", np.uint8)[ends[0]:ends[-1]]]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(letters))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents with it, ``docs``; several rows may add up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch)
            for a, b in slices(texts):
                split = pc.ascii_split_whitespace(_only_letters(texts[a:b]))
                terms = split.flatten().dictionary_encode()
                owner = np.repeat(np.arange(b - a), pc.list_value_length(split).to_numpy(zero_copy_only=False))
                distinct = max(len(terms.dictionary), 1)
                pair, often = np.unique(owner * distinct + terms.indices.to_numpy(), return_counts=True)
                lang, source = (batch.column(c)[a:b].dictionary_encode() for c in ("lang", "source"))
                group = lang.indices.to_numpy().astype(np.int64) * max(len(source.dictionary), 1) + source.indices.to_numpy()
                found, which = np.unique(group[pair // distinct] * distinct + pair % distinct, return_inverse=True)
                at, term = np.divmod(found, distinct)
                rows = pa.RecordBatch.from_arrays([
                    lang.dictionary.take(pa.array(at // max(len(source.dictionary), 1))),
                    source.dictionary.take(pa.array(at % max(len(source.dictionary), 1))),
                    terms.dictionary.take(pa.array(term)).cast(pa.string()),
                    pa.array(np.bincount(which, often, len(found)).astype(np.int64)), pa.array(np.bincount(which, minlength=len(found))),
                ], names=["lang", "source", "term", "n", "docs"])
                yield rows.filter(pc.not_equal(rows.column("term"), ""))

    small_batches(docs.sparkSession)
    return docs.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")


def counted_terms(docs: DataFrame, digest: Column) -> tuple[DataFrame, DataFrame]:
    """Counts of terms by ``lang``, ``source``, ``digest`` and ``word``, and the spellings of the digests.

    ``word`` is empty except where several terms share a digest.  Digests that
    too few documents of every language have are left out of the spellings.
    """
    found = term_counts(docs).withColumn("digest", digest)
    sums = [F.sum("n").alias("n"), F.sum("docs").alias("docs")]
    counts = saved(found.groupBy("lang", "source", "digest").agg(*sums), "term-counts").withColumn("word", F.lit(""))
    frequent = counts.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCS)
    spellings = saved(found.select("digest", "term").distinct().join(frequent.select("digest").distinct(), "digest", "left_semi")
                      .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "term-spellings")
    shared = spellings.where("term <> last").select("digest")
    if not shared.isEmpty():
        again = found.join(shared, "digest", "left_semi").groupBy("lang", "source", "digest", F.col("term").alias("word")).agg(*sums)
        counts = saved(counts.join(shared, "digest", "left_anti").unionByName(again), "term-counts")
    return counts, spellings


def _per_billion(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """floor(10^9 * count / total), by long division so that nothing overflows."""
    out, rest = np.divmod(count, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out


def _between_sources(those: pa.Table, groups: pa.Table) -> pa.Table:
    """For every two sources of a language, the sum of their gaps over some of its terms."""
    names = groups["source"].combine_chunks()
    terms, column = np.unique(those["term"].to_numpy(), return_inverse=True)
    count = np.zeros((len(names), len(terms)), np.int64)
    if len(those):
        count[pc.index_in(those["source"].combine_chunks(), value_set=names).to_numpy(), column] = those["n"].to_numpy()
    share = 1 + _per_billion(count + 2, groups["total"].to_numpy()[:, None])
    one, other = np.triu_indices(len(names), 1)
    gaps = [((own - share[k + 1:]) ** 2 // (own + share[k + 1:])).sum(axis=1) for k, own in enumerate(share)]
    value = np.concatenate([np.zeros(0, np.int64), *gaps])
    both = np.concatenate([one, other]), np.concatenate([other, one])
    return pa.table({"lang": pa.array(groups["lang"][:1].to_pylist() * len(both[0]), pa.string()), "source": names.take(pa.array(both[0])),
                     "item": names.take(pa.array(both[1])), "value": np.concatenate([value, value])})


def divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
               digest: str = DIGEST) -> DataFrame:
    """How unlike the sources of each language are, and the terms that set each one apart.

    Terms are runs of letters (everything outside ASCII counts as one), and a
    language keeps those in at least ``LEAST_DOCS`` of its documents.  With p and
    q a term's smoothed shares, in parts of 10^9, the gap is (p - q)^2 / (p + q),
    all divisions rounded down.

    ``part`` 'pair' has for each source all others of its language as ``item``,
    with the gaps of all terms added up as ``value``; 'term' has the up to
    ``SHOWN`` terms that the source uses more than its language with the largest
    gaps.  ``rank`` starts from 1, ties in order of the item.  Nulls count as
    empty strings, and an empty table gives no rows.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts, spellings = counted_terms(rows, F.expr(digest))
    term = ["lang", "digest", "word"]
    kept = counts.groupBy(*term).agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCS)
    kept = saved(kept.drop("docs").withColumn("term", F.monotonically_increasing_id()), "kept-terms")
    used = saved(counts.drop("docs").join(kept, term).select("lang", "source", "term", "n", "lang_n"), "used-terms")

    languages = kept.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = saved(rows.select("lang", "source").distinct().join(languages, "lang", "left")
                   .join(used.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
                   .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"),
                           (F.coalesce("n", F.lit(0)) + 2 * F.coalesce("terms", F.lit(0))).alias("total"),
                           (F.col("lang_total") + 2 * F.col("terms")).alias("lang_total")), "source-totals")

    widest = groups.groupBy("lang").agg((F.count("source") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    blocks = widest // CELLS + 1
    each = groups.select("lang", "source", F.greatest("total", F.lit(1)).alias("total"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    pairs = (used.select("lang", F.pmod("term", F.lit(blocks)).cast(each.schema["block"].dataType).alias("block"), "source", "term", "n")
             .groupBy("lang", "block").cogroup(each.groupBy("lang", "block"))
             .applyInArrow(_between_sources, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    ordered = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ordered).alias("rank"))

    own = used.join(groups, ["lang", "source"])
    for name, n, total in (("p", "n", "total"), ("q", "lang_n", "lang_total")):
        own = own.withColumn(name, F.expr(f"1 + CAST({BILLION} AS DECIMAL(10, 0)) * ({n} + 2) div {total}"))
    own = own.where("p > q").select("lang", "source", "term", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    place = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    top = own.withColumn("place", place).where(F.col("place") <= SHOWN)
    text_of = kept.select("term", "digest", "word").join(spellings.select("digest", F.col("term").alias("spelling")), "digest")
    top = top.join(text_of, "term").withColumn("item", F.when(F.col("word") == "", F.col("spelling")).otherwise(F.col("word")))
    terms = top.select("lang", "source", F.lit("term").alias("part"), "item", "value", F.row_number().over(ordered).alias("rank"))
    return pairs.unionByName(terms.where(F.col("rank") <= SHOWN))


def divergence_query(spark: SparkSession, tables: str) -> DataFrame:
    """The divergence of all sources and languages of the documents."""
    return divergence(documents(spark, tables))
