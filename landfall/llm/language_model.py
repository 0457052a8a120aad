"""Scoring texts with a language model of hidden states, trained on a corpus.

Tokens are the white-space separated words of a text in lower case, then one end.
A hidden Markov model tells how likely each frequent word, the end, or any rarer
word is at its place.  Which rarer word it is then follows from exact counts, so
the model in memory stays small however large the vocabulary grows.

The vocabulary, the words' neighbours from which the states start, and the counts
of each Baum-Welch pass are sums over the whole training corpus.  A text's words
are looked up once and kept as symbols of two bytes for all passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import documents, saved, slices, small_batches, text_column
from landfall.llm.hidden_markov import Model, estimated, expected_counts, log_likelihoods, pieces

SYMBOLS = 1 << 16
LONGEST = 64  # bytes of a word with its own symbol
STATES, PASSES = 8, 3
CLUSTERED, NEIGHBOURS = 4096, 64
SENTENCE = 64  # tokens that are trained on as one sequence
TRAINED_AT_ONCE = 1 << 19
WIDTH = 8


class Vocabulary(NamedTuple):
    """The tokens of a training corpus and how often each occurs; an empty word stands for the end."""

    words: DataFrame
    tokens: int
    types: int
    frequent: pa.Array
    counts: np.ndarray  # of the frequent words, then of all rarer ones together, and of the end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-case words of all texts and the index of each one's text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, size = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
    real = pc.not_equal(words, "")  # leading white space gives an empty word
    return words.filter(real), np.repeat(np.arange(len(texts)), size)[real.to_numpy(zero_copy_only=False)]


def vocabulary(docs: DataFrame, text: str = "text") -> Vocabulary:
    """Count the tokens of all texts; null texts are empty ones.

    The most frequent words have their own symbols, as far as two bytes go; words
    that occur once never do, as they show how the model is to take unknown ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch)
            for a, b in slices(texts):
                found = pc.value_counts(split_words(texts[a:b])[0])
                yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], names=["word", "n"])
            yield pa.RecordBatch.from_pydict({"word": [""], "n": [len(texts)]})

    small_batches(docs.sparkSession)
    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint")
    words = saved(rows.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), "vocabulary")
    tokens, types, ends = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"),
                                    F.coalesce(F.sum(F.when(F.col("word") == "", F.col("n"))), F.lit(0))).first()
    level = F.floor(16 * F.log2("n"))
    often = words.where((F.col("word") != "") & (F.octet_length("word") <= LONGEST) & (F.col("n") > 1))
    levels = sorted(((r.level, r["count"]) for r in often.groupBy(level.alias("level")).count().collect()), reverse=True)
    fits = np.cumsum([n for _, n in levels]) <= SYMBOLS - 2
    lowest = min((at for (at, _), fit in zip(levels, fits) if fit), default=1 << 20)
    top = often.where(level >= lowest).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    own = top["n"].to_numpy()
    counts = np.append(own, [tokens - ends - own.sum(), ends]).astype(np.int64)
    return Vocabulary(words, tokens, types, top["word"].combine_chunks().cast(pa.large_string()), counts)


def as_symbols(docs: DataFrame, known: Vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text as ``symbols`` (two bytes each), with its ``rare`` words and how often it has them.

    ``place`` is unique, ``tokens`` counts all tokens, and ``n_known`` and
    ``weight`` (the sum of log10(count + 0.5)) those with their own symbol.
    The result is written to the job folder.
    """
    frequent, counts = known.frequent, known.counts

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, weight, end = TaskContext.get().partitionId() << 40, np.log10(counts + 0.5), len(frequent) + 1
        weight[-2] = 0
        for batch in batches:
            texts = text_column(batch)
            for a, b in slices(texts):
                words, owner = split_words(texts[a:b])
                coded = words.dictionary_encode()
                index, n, distinct = coded.indices.to_numpy(), b - a, len(coded.dictionary)
                symbol = pc.fill_null(pc.index_in(coded.dictionary, value_set=frequent), len(frequent)).to_numpy()
                own = symbol[index]
                other = own == len(frequent)
                size = np.bincount(owner, minlength=n)
                raw = memoryview(np.insert(own.astype("<u2"), np.cumsum(size), end)).cast("B")
                ends = 2 * np.cumsum(size + 1)
                pair, often = np.unique(owner[other] * distinct + index[other], return_counts=True)
                rare = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(pair % max(distinct, 1))).cast(pa.string()),
                                                   pa.array(often, pa.int64())], names=["word", "n"])
                bounds = np.searchsorted(pair, np.arange(n + 1) * distinct).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(place, place + n)), batch.column("doc_id")[a:b],
                    pa.array([raw[x:y] for x, y in zip(ends - 2 * (size + 1), ends)], pa.binary()), pa.array(size + 1),
                    pa.array(np.bincount(owner, ~other, n).astype(np.int64) + (counts[-1] > 0)),
                    pa.array(np.bincount(owner, weight[own], n) + weight[-1]), pa.ListArray.from_arrays(pa.array(bounds), rare),
                ], names=["place", "doc_id", "symbols", "tokens", "n_known", "weight", "rare"])
                place += n

    small_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return saved(rows.mapInArrow(convert, f"place bigint, doc_id {id_type}, symbols binary, tokens bigint, n_known bigint, "
                                          "weight double, rare array<struct<word: string, n: bigint>>"), "corpus-symbols")


def _symbols(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").astype(np.int64)


def _summed(texts: DataFrame, work: Callable[[np.ndarray, np.ndarray], np.ndarray], cells: int) -> np.ndarray:
    """The sum of the ``cells`` numbers that ``work`` returns for the symbols and sizes of some sequences, over all texts."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((-(-cells // WIDTH), WIDTH))
        for batch in batches:
            codes = _symbols(batch.column("symbols"))
            size = pieces(pc.binary_length(batch.column("symbols")).to_numpy() // 2, SENTENCE)
            ends = np.cumsum(size)
            cuts = np.unique(np.searchsorted(ends, np.arange(0, len(codes) + TRAINED_AT_ONCE, TRAINED_AT_ONCE)))
            for a, b in zip(cuts, cuts[1:]):
                total.reshape(-1)[:cells] += work(codes[ends[a] - size[a]:ends[b - 1]], size[a:b])
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, k]) for k in range(WIDTH))], names=names)

    names = ["row", *(f"c{k}" for k in range(WIDTH))]
    parts = texts.select("symbols").mapInArrow(add_up, "row bigint, " + ", ".join(f"{c} double" for c in names[1:]))
    found = parts.groupBy("row").agg(*(F.sum(c).alias(c) for c in names[1:])).toArrow()
    out = np.zeros((-(-cells // WIDTH), WIDTH))
    out[found["row"].to_numpy()] = np.stack([found[c].to_numpy() for c in names[1:]], axis=1)
    return out.reshape(-1)[:cells]


def neighbour_counts(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each of the first symbols, how often each of the very first ones follows it, and comes before it."""
    inside = np.ones(max(len(codes) - 1, 0), bool)
    inside[np.cumsum(sizes)[:-1] - 1] = False
    out = np.zeros((CLUSTERED, 2, NEIGHBOURS))
    for side, one, other in ((0, codes[:-1], codes[1:]), (1, codes[1:], codes[:-1])):
        counted = inside & (one < CLUSTERED) & (other < NEIGHBOURS)
        cell = one[counted] * NEIGHBOURS + other[counted]
        out[:, side] = np.bincount(cell, minlength=CLUSTERED * NEIGHBOURS).reshape(CLUSTERED, NEIGHBOURS)
    return out.reshape(-1)


def first_guess(beside: np.ndarray, counts: np.ndarray, prior: np.ndarray, states: int, rounds: int = 20) -> Model:
    """A model whose states are groups of words with alike neighbours."""
    points = beside.reshape(CLUSTERED, -1)
    weight = np.zeros(CLUSTERED)
    weight[:len(counts)] = counts[:CLUSTERED]
    weight *= points.any(axis=1)
    points = np.sqrt(points / np.maximum(points.sum(axis=1, keepdims=True), 1))
    chosen, far = [int(weight.argmax())], np.full(CLUSTERED, np.inf)
    for _ in range(states - 1):
        far = np.minimum(far, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int((far * np.sqrt(weight)).argmax()))
    centres = points[chosen]
    for _ in range(rounds):
        group = np.stack([((points - c) ** 2).sum(axis=1) for c in centres]).argmin(axis=0)
        for k in range(states):
            if weight[group == k].any():
                centres[k] = np.average(points[group == k], axis=0, weights=weight[group == k])
    member = np.eye(states)[group]
    after, before = beside.reshape(CLUSTERED, 2, NEIGHBOURS).transpose(1, 0, 2)
    near = member[:NEIGHBOURS]
    moves = member.T @ after @ near + near.T @ before.T @ member
    share = np.full((len(prior), states), 1 / states)
    known = min(CLUSTERED, len(prior))
    share[:known] = 0.1 / states + 0.9 * member[:known]
    return estimated(np.ones(states), moves, counts.sum() * prior[:, None] * share, prior)


def train(texts: DataFrame, known: Vocabulary, states: int = STATES, passes: int = PASSES) -> Model:
    """Learn the hidden states from the rows of ``as_symbols``, each pass over all of them."""
    prior = (known.counts + 0.5) / (known.counts + 0.5).sum()
    symbols = len(prior)
    model = first_guess(_summed(texts, neighbour_counts, CLUSTERED * 2 * NEIGHBOURS), known.counts, prior, states)
    for _ in range(passes):
        def expect(codes: np.ndarray, sizes: np.ndarray, model: Model = model) -> np.ndarray:
            start, moves, emitted = expected_counts(model, codes, sizes)
            return np.concatenate([start, moves.reshape(-1), emitted.reshape(-1)])

        start, moves, emitted = np.split(_summed(texts, expect, states * (1 + states + symbols)), [states, states + states ** 2])
        model = estimated(start, moves.reshape(states, states), emitted.reshape(symbols, states), prior)
    return model


def score(texts: DataFrame, known: Vocabulary, model: Model) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each row of ``as_symbols``.

    Both scores are log10 probabilities of the whole text: by single token
    counts, and by the model.  A token that the vocabulary lacks counts half an
    occurrence.
    """
    rarer = len(known.frequent)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = batch.column("symbols")
            for a, b in slices(symbols):
                codes, sizes = _symbols(symbols[a:b]), pc.binary_length(symbols[a:b]).to_numpy() // 2
                rare = np.add.reduceat(codes == rarer, np.cumsum(sizes) - sizes, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c)[a:b] for c in ("place", "doc_id", "tokens", "n_known", "weight")),
                    pa.array(log_likelihoods(model, codes, sizes) / np.log(10)), pa.array(rare),
                ], names=["place", "doc_id", "tokens", "n_known", "weight", "states", "rare"])

    small_batches(texts.sparkSession)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    own = texts.select("place", "doc_id", "tokens", "n_known", "weight", "symbols").mapInArrow(
        follow, f"place bigint, doc_id {id_type}, tokens bigint, n_known bigint, weight double, states double, rare bigint")
    words = texts.select("place", F.explode("rare").alias("rare")).select("place", "rare.word", F.col("rare.n").alias("times"))
    rest = (words.join(known.words, "word", "left").groupBy("place")
            .agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
                 F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_weight")))
    rare_types = known.types - len(known.frequent) - (known.counts[-1] > 0)
    weight = F.col("weight") + F.coalesce("more_weight", F.lit(0.0))
    among_all = float(np.log10(known.tokens + 0.5 * (known.types + 1)))
    among_rare = float(np.log10(known.counts[-2] + 0.5 * (rare_types + 1)))
    return own.join(rest, "place", "left").select(
        "doc_id", F.col("tokens").alias("n_tokens"), (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (weight - F.col("tokens") * among_all).alias("base_score"),
        (F.col("states") + F.coalesce("more_weight", F.lit(0.0)) - F.col("rare") * among_rare).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that the model doesn't learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def language_model_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's log10 probability under a model of the documents that aren't held out."""
    docs = documents(spark, tables)
    known = vocabulary(docs.where(~held_out()))
    texts = as_symbols(docs, known)
    scored = score(texts, known, train(texts.where(~held_out()), known))
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                         F.lit(known.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
