"""Text analytics over a corpus of lines (path, line_no, line_text).

Words are maximal runs of characters other than space, tab, line feed,
carriage return and form feed, compared byte for byte.  Every count is a
grouped aggregate with a map-side partial step, so a word holding a large
share of all occurrences is combined before the shuffle; per-file results
group by (path, word), never by file alone.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.tokens import casefold_word, words
from landfall.operators.aggregates import top_k
from landfall.session import read_table
from landfall.sources.text import key_and_count

BLANK_LINE = r"^[ \t\r\f]*\z"


def word_occurrences(lines: DataFrame, text: str = "line_text", keep=("path",)) -> DataFrame:
    """One row per word occurrence, with the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(words(F.col(text))).alias("word"))


def word_counts(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Occurrences per distinct word over all lines."""
    return word_occurrences(lines, text, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_per_file(lines: DataFrame) -> DataFrame:
    return word_occurrences(lines).groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word bytes, ranked from 1."""
    ranked = top_k(word_counts(lines), k, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "count")


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """Files containing each word: distinct (word, path) pairs, then a count per word."""
    pairs = word_occurrences(lines).select("word", "path").distinct()
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("files"))


def tf_idf(lines: DataFrame) -> DataFrame:
    """Term frequency times natural-log inverse document frequency per (path, word).

    N counts every distinct path, including files without words; it is a
    one-row aggregate joined as a broadcast.
    """
    per_file_word = word_count_per_file(lines)
    per_file = per_file_word.groupBy("path").agg(F.sum("count").alias("file_words"))
    df = per_file_word.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n = lines.agg(F.countDistinct("path").alias("n_files"))
    return (
        per_file_word.join(per_file, "path")
        .join(df, "word")
        .crossJoin(F.broadcast(n))
        .select(
            "path", "word",
            (F.col("count") / F.col("file_words")).alias("tf"),
            F.log(F.col("n_files") / F.col("df")).alias("idf"),
        )
        .withColumn("tf_idf", F.col("tf") * F.col("idf"))
    )


def file_text_stats(lines: DataFrame) -> DataFrame:
    """Lines, words, code points and UTF-8 bytes per file, each line counted with its line feed."""
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size(words(F.col("line_text")))).cast("bigint").alias("words"),
        F.sum(F.char_length("line_text") + 1).cast("bigint").alias("chars"),
        F.sum(F.octet_length("line_text") + 1).cast("bigint").alias("bytes"),
    )


def word_length_histogram(lines: DataFrame) -> DataFrame:
    """Word occurrences per length in code points."""
    occ = word_occurrences(lines, keep=())
    return occ.groupBy(F.char_length("word").cast("int").alias("length")).agg(F.count(F.lit(1)).alias("n"))


def bigram_count(lines: DataFrame) -> DataFrame:
    """Adjacent word pairs within a line, counted over the corpus."""
    w = words(F.col("line_text"))
    pairs = F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(F.col("_w")), F.lit(1))),
        lambda i: F.struct(
            F.element_at(F.col("_w"), i - 1).alias("first_word"),
            F.element_at(F.col("_w"), i).alias("second_word"),
        ),
    )
    return (
        lines.select(w.alias("_w"))
        .where(F.size("_w") >= 2)
        .select(F.explode(pairs).alias("b"))
        .groupBy("b.first_word", "b.second_word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def inverted_index(lines: DataFrame) -> DataFrame:
    """Per word and file: ascending distinct line numbers and total occurrences.

    Occurrences are first counted per (word, path, line), so each list is
    built from one row per line.  Lines are spread before that, as one task may
    read a whole table file, whose words would fill its memory.
    """
    per_line = (
        word_occurrences(lines.repartition("path", "line_no"), keep=("path", "line_no"))
        .groupBy("word", "path", "line_no").agg(F.count(F.lit(1)).alias("c"))
    )
    return per_line.groupBy("word", "path").agg(
        F.sort_array(F.collect_list("line_no")).alias("line_nos"),
        F.sum("c").cast("bigint").alias("occurrences"),
    )


def write_index(index: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the index keyed by word: range-partitioned, sorted files whose statistics prune by word."""
    n = partitions or index.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (index.repartitionByRange(int(n), "word").sortWithinPartitions("word", "path")
        .write.mode("overwrite").parquet(path))


def grep_matches(lines: DataFrame, pattern: str = "[0-9]+") -> DataFrame:
    """Every non-overlapping, leftmost-longest match of ``pattern``, counted per matched text."""
    m = F.regexp_extract_all(F.col("line_text"), F.lit(pattern), 0)
    return (
        lines.select(F.explode(m).alias("match"))
        .groupBy("match").agg(F.count(F.lit(1)).alias("count"))
    )


def word_count_casefold(lines: DataFrame) -> DataFrame:
    """Word counts with case and surrounding punctuation ignored."""
    occ = word_occurrences(lines, keep=()).select(casefold_word(F.col("word")).alias("word"))
    return occ.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line texts found in two or more files."""
    return (
        lines.where(~F.col("line_text").rlike(BLANK_LINE))
        .groupBy("line_text")
        .agg(F.countDistinct("path").alias("files"), F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("files") >= 2)
    )


def approx_distinct_words(lines: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words.

    A DataSketches HLL sketch of 2^lg_k buckets (relative standard error
    about 1.04 / sqrt(2^lg_k), 0.4% at the default) is built per partition
    and merged; its buffer is one binary object, whatever lg_k.
    """
    occ = word_occurrences(lines, keep=())
    return occ.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("distinct_words"))


def heavy_hitters(lines: DataFrame, support: float = 0.001, error: float = 0.00005) -> DataFrame:
    """Words with count at least ``support`` of all occurrences, by mergeable Misra-Gries summaries.

    Each partition keeps at most ``1/error`` counters (exact counts minus the
    largest discarded count), summaries are summed per word and reduced once
    more, so estimates undercount by at most ``error * N`` and memory per
    task is bounded by the partition and the counter budget.  Words whose
    estimate reaches ``support - 5 * error`` of N are reported.
    """
    import pandas as pd

    k = int(math.ceil(1.0 / error))

    def _reduce(counts, k):
        """Keep the k largest counters, minus the (k+1)-th largest count."""
        if len(counts) <= k:
            return counts
        top = counts.nlargest(k + 1)
        cut = top.iloc[-1]
        kept = top.iloc[:k] - cut
        return kept[kept > 0]

    def summarize(it):
        counts = None
        for pdf in it:
            vc = pdf["word"].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * k:
                counts = _reduce(counts, k)
        if counts is not None and len(counts):
            counts = _reduce(counts, k)
            yield pd.DataFrame({"word": counts.index.astype(object), "c": counts.values.astype("int64")})

    occ = word_occurrences(lines, keep=())
    total = occ.agg(F.count(F.lit(1)).alias("n"))
    partial = occ.mapInPandas(summarize, "word string, c long")
    merged = partial.groupBy("word").agg(F.sum("c").alias("c"))
    # The (k+1)-th largest merged count is subtracted from all: the final Misra-Gries reduction.
    cut = merged.orderBy(F.col("c").desc()).limit(k + 1).agg(
        F.when(F.count(F.lit(1)) > k, F.min("c")).otherwise(F.lit(0)).alias("cut")
    )
    return (
        merged.crossJoin(F.broadcast(cut)).crossJoin(F.broadcast(total))
        .select("word", (F.col("c") - F.col("cut")).alias("est"), "n")
        .where(F.col("est") >= (support - 5 * error) * F.col("n"))
        .select("word", (F.col("est") + F.lit(0)).cast("bigint").alias("est_count"))
    )


# Query entry points over a folder of Parquet tables.

def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "corpus_lines")


def word_count_per_file_query(spark, tables):
    return word_count_per_file(_lines(spark, tables))


def top_words_query(spark, tables):
    return top_words(_lines(spark, tables))


def word_document_frequency_query(spark, tables):
    return word_document_frequency(_lines(spark, tables))


def tf_idf_query(spark, tables):
    return tf_idf(_lines(spark, tables))


def file_text_stats_query(spark, tables):
    return file_text_stats(_lines(spark, tables))


def word_length_histogram_query(spark, tables):
    return word_length_histogram(_lines(spark, tables))


def bigram_count_query(spark, tables):
    return bigram_count(_lines(spark, tables))


def word_count_casefold_query(spark, tables):
    return word_count_casefold(_lines(spark, tables))


def repeated_lines_query(spark, tables):
    return repeated_lines(_lines(spark, tables))


def approx_distinct_words_query(spark, tables):
    return approx_distinct_words(_lines(spark, tables))


def approx_top_words_query(spark, tables):
    return heavy_hitters(_lines(spark, tables))


def inverted_index_query(spark, tables):
    """The index written keyed by word and read back."""
    from landfall.session import scratch_path

    path = scratch_path(spark, "inverted_index")
    write_index(inverted_index(_lines(spark, tables)), path)
    return spark.read.parquet(path)


def grep_match_counts_query(spark, tables, pattern: str = "[0-9]+"):
    """Digit runs counted, written most frequent first and read back."""
    from landfall.plans.flows import grep_sorted
    from landfall.session import scratch_path

    return grep_sorted(spark, _lines(spark, tables), scratch_path(spark, "grep_match_counts"), pattern)


# Expected-result SQL (DuckDB dialect, corpus_lines as a view) stating what some of
# these reports return; tests compare the reports with it.

_WORDS = """(SELECT path, line_no, unnest(list_filter(regexp_split_to_array(line_text, '[ \\t\\n\\r\\f]+'),
                                                   lambda w: w <> '')) AS word FROM corpus_lines)"""

WORDS_PER_FILE_SQL = f"SELECT path, word, count(*) AS count FROM {_WORDS} GROUP BY path, word"

WORD_FILES_SQL = f"SELECT word, count(DISTINCT path) AS files FROM {_WORDS} GROUP BY word"

TOP_100_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM (
  SELECT word, count(*) AS count FROM {_WORDS} GROUP BY word) ORDER BY count DESC, word LIMIT 100
"""

FILE_STATS_SQL = """
SELECT path, count(*) AS lines,
       CAST(sum(len(list_filter(regexp_split_to_array(line_text, '[ \\t\\n\\r\\f]+'), lambda w: w <> ''))) AS BIGINT) AS words,
       CAST(sum(length(line_text) + 1) AS BIGINT) AS chars,
       CAST(sum(strlen(line_text) + 1) AS BIGINT) AS bytes
FROM corpus_lines GROUP BY path
"""

WORD_LENGTHS_SQL = f"SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS n FROM {_WORDS} GROUP BY 1"

BIGRAMS_SQL = """
WITH w AS (SELECT list_filter(regexp_split_to_array(line_text, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS ws
           FROM corpus_lines),
p AS (SELECT unnest(list_zip(ws[1:len(ws) - 1], ws[2:])) AS b FROM w WHERE len(ws) >= 2)
SELECT b[1] AS first_word, b[2] AS second_word, count(*) AS count FROM p GROUP BY 1, 2
"""

DIGIT_RUNS_SQL = """
SELECT m AS match, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line_text, '[0-9]+')) AS m FROM corpus_lines) GROUP BY m
"""

REPEATED_LINES_SQL = """
SELECT line_text, count(DISTINCT path) AS files, count(*) AS occurrences FROM corpus_lines
WHERE NOT regexp_full_match(line_text, '[ \\t\\r\\f]*')
GROUP BY line_text HAVING count(DISTINCT path) >= 2
"""

TF_IDF_SQL = f"""
WITH c AS (SELECT path, word, count(*) AS n FROM {_WORDS} GROUP BY path, word),
t AS (SELECT path, sum(n) AS total FROM c GROUP BY path),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
n AS (SELECT count(DISTINCT path) AS files FROM corpus_lines)
SELECT c.path, c.word, c.n / t.total AS tf, ln(n.files / d.df) AS idf, (c.n / t.total) * ln(n.files / d.df) AS tf_idf
FROM c JOIN t USING (path) JOIN d USING (word) CROSS JOIN n
"""

WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM {_WORDS} GROUP BY word"


def tokenize_words_query(spark, tables):
    """One row per word occurrence: path, line_no, word."""
    return word_occurrences(_lines(spark, tables), keep=("path", "line_no"))


def count_by_key_query(spark, tables):
    """Occurrences per distinct word (partial then final aggregate)."""
    from landfall.operators.aggregates import count_by

    return count_by(word_occurrences(_lines(spark, tables), keep=()), "word")


def positions_in_output(spark, path: str, key: str = "word", value: str = "count") -> DataFrame:
    """Rows of a written ``key<TAB>value`` output with their 1-based position in part-file order.

    Each part file's rows are numbered in read order; a file's offset is the
    number of rows in the part files before it (one row per file, so the
    offsets are a small window).
    """
    from pyspark.sql import Window

    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("part"), F.monotonically_increasing_id().alias("_pos"), "value"
    )
    per_file = lines.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_file.select(
        "part", (F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).alias("off")
    )
    numbered = lines.withColumn("i", F.row_number().over(Window.partitionBy("part").orderBy("_pos")))
    return numbered.join(F.broadcast(offsets), "part").select(
        *key_and_count(F.col("value"), key, value),
        (F.coalesce(F.col("off"), F.lit(0)) + F.col("i")).cast("bigint").alias("position"),
    )


def sort_by_key_query(spark, tables):
    """Word counts written in word byte order over range partitions; each word with its output position."""
    from landfall.operators.aggregates import count_by, sort_by
    from landfall.session import scratch_path
    from landfall.sources.text import write_counts

    counts = count_by(word_occurrences(_lines(spark, tables), keep=()), "word")
    path = scratch_path(spark, "sort_by_key")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_counts(sort_by(counts, "word", partitions=n), path)
    return positions_in_output(spark, path)


WORD_OCCURRENCES_SQL = f"SELECT path, line_no, word FROM {_WORDS}"
WORD_POSITIONS_SQL = f"""SELECT word, count, CAST(row_number() OVER (ORDER BY encode(word)) AS BIGINT) AS position
FROM (SELECT word, count(*) AS count FROM {_WORDS} GROUP BY word)"""
