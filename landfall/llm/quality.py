"""A text quality classifier over learned subword embeddings.

A text is the average of the vectors of its words' pieces: each word itself
and its character n-grams, hashed into a fixed number of buckets.  A softmax
over that average gives the class, and both layers are trained with stochastic
gradient descent in numpy on the Spark driver, from a bounded sample of
labelled texts.  A word that repeats the one before it counts as one special
piece, so that texts stuttering good words don't pass.

Both layers are linear, so a trained model folds into one number per bucket,
and a text is scored by an average of those, with each distinct word of a batch
hashed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import documents, slices, small_batches, text_column
from landfall.session import table_path

LG_BUCKETS = 18
NGRAMS = (3, 4, 5)
SAMPLE_PER_CLASS = 1000
SAMPLE_CHARS = 50_000
TRAINED_BYTES = 1 << 18  # of text whose pieces are hashed at once on the Spark driver
REPEATED = 0  # the bucket of repeated words

_MIX = np.random.default_rng(11).integers(1, 1 << 63, 256 + 64, dtype=np.uint64) | np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def word_pieces(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all pieces of ``words``, and the index of the word that each belongs to."""
    marked = pc.binary_join_element_wise(pa.scalar("<", pa.large_string()), words.cast(pa.large_string()),
                                         pa.scalar(">", pa.large_string()), pa.scalar("", pa.large_string()))
    if not len(marked):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bounds = np.frombuffer(marked.buffers()[1], np.int64, len(marked) + 1)
    raw = np.frombuffer(marked.buffers()[2], np.uint8, bounds[-1])
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(marked)), size)
    place = np.arange(len(raw)) - bounds[owner]
    letter = _MIX[raw]
    whole = np.add.reduceat(letter * _MIX[256 + (place & 63)], bounds[:-1])
    full = np.flatnonzero(size > 2)  # splitting at white space may give empty words, which have no pieces
    hashes, owners, rolling = [whole[full]], [full], letter
    for n in range(2, max(NGRAMS) + 1):
        rolling = rolling[:-1] * np.uint64(0x100000001B3) + letter[n - 1:]
        if n in NGRAMS:
            inside = place[:len(rolling)] + n <= size[owner[:len(rolling)]]
            hashes.append(rolling[inside])
            owners.append(owner[:len(rolling)][inside])
    buckets = (np.concatenate(hashes) * _SPREAD >> np.uint64(64 - LG_BUCKETS)).astype(np.int64)
    return buckets, np.concatenate(owners)


def _coded(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words; each word's index among them, whether it repeats the one before, and where texts end."""
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    codes, ends = coded.indices.to_numpy(), np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
    again = np.zeros(len(codes), bool)
    again[1:] = codes[1:] == codes[:-1]
    again[ends[:-1][ends[:-1] < len(codes)]] = False
    return coded.dictionary, codes, again, ends


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct buckets and their parts, which add up to 1."""
    words, codes, again, ends = _coded(texts)
    buckets, owners = word_pieces(words)
    order = np.argsort(owners, kind="stable")
    buckets, n = buckets[order], np.bincount(owners, minlength=len(words))
    first = np.cumsum(n) - n
    for start, end in zip(np.concatenate([[0], ends[:-1]]), ends):
        own, repeats = codes[start:end], again[start:end]
        word, often = np.unique(own[~repeats], return_counts=True)
        size = n[word]
        at = np.repeat(first[word] - np.cumsum(size) + size, size) + np.arange(size.sum())
        found, which = np.unique(np.append(buckets[at], REPEATED), return_inverse=True)
        part = np.bincount(which, np.append(np.repeat(often, size), n[own[repeats]].sum()))
        yield found, part / max(part.sum(), 1)


def train(texts: pa.Array, labels: np.ndarray, dim: int = 8, passes: int = 8, rate: float = 4.0, seed: int = 3) -> np.ndarray:
    """Learn embeddings and softmax weights; returns each bucket's part in the log odds of label 1."""
    rng = np.random.default_rng(seed)
    embedding = rng.uniform(-1 / dim, 1 / dim, (1 << LG_BUCKETS, dim)).astype(np.float32)
    output = np.zeros((2, dim), np.float32)
    rows = [(b.astype(np.int32), p.astype(np.float32)) for a, z in slices(texts, TRAINED_BYTES) for b, p in features(texts[a:z])]
    steps, done = passes * len(rows), 0
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            buckets, part = rows[i]
            mean = part @ embedding[buckets]
            score = output @ mean
            chance = np.exp(score - score.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            step = rate * (1 - done / steps)
            pull = error @ output
            output -= step * np.outer(error, mean)
            embedding[buckets] -= step * part[:, None] * pull
            done += 1
    return (embedding @ (output[1] - output[0])).astype(np.float64)


def score_texts(texts: pa.Array, odds: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; one half for a text without words."""
    words, codes, again, ends = _coded(texts)
    buckets, owners = word_pieces(words)
    total, n = np.bincount(owners, odds[buckets], len(words)), np.bincount(owners, minlength=len(words))
    each = np.where(again, odds[REPEATED] * n[codes], total[codes])
    at = np.concatenate([[0], ends])
    summed, count = (np.diff(np.concatenate([[0], np.cumsum(x)])[at]) for x in (each, n[codes]))
    return 1 / (1 + np.exp(-summed / np.maximum(count, 1)))


def train_on(docs: DataFrame, labels: DataFrame, label: str = "quality", usable: Column | None = None,
             per_class: int = SAMPLE_PER_CLASS, max_chars: int = SAMPLE_CHARS, doc_id: str = "doc_id",
             text: str = "text") -> np.ndarray:
    """A model of ``label`` (0 or 1) from at most ``per_class`` labelled texts of each class.

    The sample is drawn by a hash of the id from the rows that ``usable``
    admits and that have a text of at most ``max_chars`` characters, so it fits
    the Spark driver.  Of several texts with one id, the least is learned from.
    Without labelled texts the model is neutral.
    """
    known = labels.where(F.col(label).isin(0, 1) & (F.lit(True) if usable is None else usable))
    known = known.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).distinct()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.char_length("text") <= max_chars)
    readable = known.join(rows.select("id"), "id", "left_semi")
    order = [F.xxhash64("id"), F.col("id")]
    sample = readable.where("label = 0").orderBy(*order).limit(per_class).union(
        readable.where("label = 1").orderBy(*order).limit(per_class))
    found = rows.join(F.broadcast(sample), "id").groupBy("id", "label").agg(F.min("text").alias("text")).toArrow()
    found = found.sort_by([("id", "ascending"), ("label", "ascending")])
    if not found.num_rows:
        return np.zeros(1 << LG_BUCKETS)
    texts, known = found["text"].combine_chunks().cast(pa.large_string()), found["label"].to_numpy()
    del found
    return train(texts, known)


def score(docs: DataFrame, odds: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` packed as ``row``, with ``score``, the probability of label 1 for the whole text.

    Null and empty texts score one half.
    """
    small_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(odds)

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        texts = pc.fill_null(column.cast(pa.large_string()), "")
        return pa.array(np.concatenate([np.zeros(0), *(score_texts(texts[a:b], model.value) for a, b in slices(texts))]))

    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), scored(F.col(text)).alias("score"))


def quality_query(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Quality of each document; labels of the held-out quarter are not learned from."""
    docs, labels = documents(spark, tables), spark.read.parquet(table_path(tables, "labels"))
    odds = train_on(docs, labels, usable=~held_out())
    return score(docs.select("doc_id", "text"), odds).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
