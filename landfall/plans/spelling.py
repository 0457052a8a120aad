"""Likely misspellings in a corpus, each with the frequent word that it probably stands for.

Neighbours (words that one edit turns into each other) are found by equal keys,
never by comparing pairs of words:

- An insertion or deletion: the shorter word equals the longer one without one character.
- A swap of adjacent characters: the swapped word is in the vocabulary.
- A replacement: both words are equal without the character at the same place.
  All words with such a pattern are neighbours, so only the most frequent one
  of each pattern can be a correction, and it is found by an aggregate.

So rows grow with the letters of the vocabulary, also where thousands of words
share a pattern.  The vocabulary is small as a file, but a row for each letter
of it is not, so neither side of a join is ever sent whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.corpus import word_count_casefold
from landfall.session import materialized, read_table

KEY_BYTES = 32
REST = 1 << 30


def word_key(c: Column) -> Column:
    """``c``, or its digest if it is long: each letter of a word makes a key, which would be too much of a very long one."""
    return F.when(F.octet_length(c) > KEY_BYTES, F.concat(F.lit(" "), F.md5(c))).otherwise(c)


def _with_each(last: Column, key) -> Column:
    """``place`` from 1 to ``last`` with the key of the word that ``key`` makes there; null if there is no place."""
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.struct(i.alias("place"), word_key(key(i)).alias("key"))))


def corrections(counts: DataFrame, times: int = 10) -> DataFrame:
    """Words with a neighbour that occurs at least ``times`` (2 or more) as often, and their most frequent neighbour.

    ``counts`` has each ``word`` once with its ``count``.  Returns word, count,
    correction and correction_count; of equally frequent neighbours, the least
    by its bytes.
    """
    word = F.col("word")
    before = lambda i: F.substring(word, F.lit(1), i - 1)
    after = lambda i: F.substring(word, i, F.lit(REST))
    shorter = counts.select("word", "count", F.inline(_with_each(F.char_length(word), lambda i: F.concat(before(i), after(i + 1)))))
    swapped = counts.select("word", "count", F.inline(_with_each(
        F.char_length(word) - 1, lambda i: F.concat(before(i), F.substring(word, i + 1, F.lit(1)), F.substring(word, i, F.lit(1)), after(i + 2)))))

    known = counts.select(word_key(word).alias("key"), F.col("word").alias("other"), F.col("count").alias("other_count")).hint("merge")
    one_less = shorter.join(known, "key").select("word", "count", "other", "other_count")
    one_more = one_less.toDF("other", "other_count", "word", "count")
    turned = swapped.join(known, "key").select("word", "count", "other", "other_count")
    first = F.min(F.struct((-F.col("count")).alias("rank"), word.alias("other"))).alias("first")
    patterns = shorter.groupBy("place", "key").agg(first, F.count("*").alias("words")).where("words > 1")
    replaced = shorter.join(patterns.hint("merge"), ["place", "key"]).select(
        "word", "count", F.col("first.other").alias("other"), (-F.col("first.rank")).alias("other_count"))

    better = one_less.unionByName(one_more).unionByName(turned).unionByName(replaced).where(F.col("other_count") >= F.col("count") * times)
    best = F.min(F.struct((-F.col("other_count")).alias("rank"), "other")).alias("best")
    return better.groupBy("word", "count").agg(best).select(
        "word", "count", F.col("best.other").alias("correction"), (-F.col("best.rank")).alias("correction_count"))


def word_corrections_query(spark: SparkSession, tables: str) -> DataFrame:
    """Likely misspellings among all words without digits, case and surrounding punctuation ignored."""
    counts = word_count_casefold(read_table(spark, tables, "corpus_lines")).where(~F.col("word").rlike(r"\p{N}"))
    return corrections(materialized(counts, "vocabulary"))
