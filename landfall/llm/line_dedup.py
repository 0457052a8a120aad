"""Removal of boilerplate lines: lines that many distinct sites share.

The number of distinct sites of each line is estimated with HyperLogLog
sketches, which merge by aggregation however often the line occurs.  Only
lines whose estimate is too near the threshold to tell are counted exactly.
The first occurrence of a line stays, so no text vanishes from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import documents, row_key, saved

MIN_SITES = 3
MIN_CHARS = 1  # only blank lines are exempt
SKETCH_LG_K = 8
STANDARD_ERROR = 1.04 / (1 << SKETCH_LG_K) ** 0.5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _hash(line: Column, min_chars: int) -> Column:
    """A line's hash without surrounding blanks; null for a line too short to be boilerplate."""
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(F.char_length(bare) >= min_chars, F.xxhash64(bare))


def boilerplate(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` and its ``first`` place, for each line found on at least ``min_sites`` distinct sites.

    ``lines`` has a row for each occurrence: ``line`` (a hash), ``site`` and ``place``.
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LG_K)).alias("sites"),
        F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    margin = 4 * STANDARD_ERROR * min_sites
    likely = saved(spread.where((F.col("n") >= min_sites) & (F.col("sites") >= min_sites - margin)), "line-spread")
    unsure = likely.where(F.col("sites") <= min_sites + margin)
    # One row per line and site first, so a very common line is counted in parts.
    exact = lines.join(unsure.select("line"), "line", "left_semi").select("line", "site").distinct()
    enough = exact.groupBy("line").count().where(F.col("count") >= min_sites).select("line")
    sure = likely.where(F.col("sites") > min_sites + margin).select("line", "first")
    return sure.union(unsure.join(enough, "line", "left_semi").select("line", "first"))


def remove_boilerplate(docs: DataFrame, site: str = "source", doc_id: str = "doc_id", text: str = "text",
                       min_sites: int = MIN_SITES, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the lines of ``text`` removed that occur on at least ``min_sites`` distinct sites.

    Lines are compared without surrounding blanks, and shorter ones than
    ``min_chars`` characters, by default only blank ones, always stay.  Of each removed line the occurrence
    in the document with the least id stays, the first one there.  No row is
    dropped: a text may become empty.  A null text stays null and a null site
    counts as no site; rows that repeat an id and text are treated alike.  All
    columns are kept, whatever their names.
    """
    key = row_key(doc_id, text)
    lines = (
        docs.select(F.col(doc_id).alias("doc_id"), key.alias("key"), F.col(site).cast("string").alias("site"),
                    F.posexplode(F.transform(_lines(F.col(text)), lambda x: _hash(x, min_chars))).alias("n", "line"))
        .where("line is not null")
        .select("line", "site", F.struct("doc_id", "key", "n").alias("place"))
    )
    repeated = saved(boilerplate(lines, min_sites), "boilerplate")
    # A line repeated throughout a text is listed once, with the place that stays, if that is in this text.
    found = lines.join(repeated, "line").groupBy(F.col("place.key").alias("key"), "line").agg(
        F.max(F.when(F.col("place").eqNullSafe(F.col("first")), F.col("first.n"))).alias("stays"))
    drop = found.groupBy("key").agg(F.collect_list("line").alias("drop"), F.collect_set("stays").alias("stay"))
    body = F.col(f"row.`{text}`")
    kept = F.filter(_lines(body), lambda x, n: ~F.coalesce(F.array_contains("drop", _hash(x, min_chars)), F.lit(False))
                    | F.array_contains("stay", n))
    cleaned = F.when(F.col("drop").isNull(), body).otherwise(F.array_join(kept, "\n"))
    # Packed into one column, the documents' own columns can't clash with those added here.
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key.alias("key"))
    joined = packed.join(drop, "key", "left")
    return joined.select(*(cleaned.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns))


def line_dedup_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that at least three sources share."""
    return remove_boilerplate(documents(spark, tables))
