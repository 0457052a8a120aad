"""Training sequences packed with lexically related documents.

Documents are gathered by topic first, so that related ones from the whole
corpus meet in a shard of bounded size.  Each shard has a BM25 inverted index
over its token ids.  A window starts with a seed document, and the unused
documents with the best scores for all of the seed's terms fill the rest of it;
the document that reaches the window's end is cut there and its remainder is
the next window's seed.  Every window but the last of a shard is therefore
full, and what is left over at a shard's end goes into sequences whose lengths
are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import documents, row_key, saved, slices, small_batches, text_column
from landfall.llm.words import default_tokenizer, word_encoder

SHARD_BYTES = 16 << 20
SHARDS_PER_TASK = 2
ENCODED_BYTES = 1 << 20
OUTPUT_ROWS = 500
K1, B = 1.2, 0.75
LEAST_SIZE = 512  # bytes that a document counts at least, so that a shard of empty ones has an end too
SAMPLE_ROWS, SAMPLE_CHARS = 4096, 20_000
TERMS, DIMENSIONS = 1 << 16, 64
SCATTER = 0x1E3779B97F4A7C15  # odd, so that products modulo 2 ** 63 stay distinct


@cache
def term_vectors() -> np.ndarray:
    """A random vector for each term, the same in every process."""
    return np.random.default_rng(0).standard_normal((TERMS, DIMENSIONS), np.float32)


class Topics:
    """Centres of a sample's documents, in an order in which similar ones follow each other.

    A document is the sum of random vectors of its distinct terms, weighted by
    their rarity in the sample, so documents that share telling terms point the
    same way.
    """

    def __init__(self, sample: list[np.ndarray], count: int):
        found_in = np.zeros(TERMS, np.int64)
        for ids in sample:
            found_in[np.unique(ids & TERMS - 1)] += 1
        self.idf = np.log((len(sample) + 1) / (found_in + 1)).astype(np.float32)
        points = np.unique(self.directions(sample), axis=0)
        points = points[np.random.default_rng(1).permutation(len(points))]
        centres = points[:count]
        for _ in range(5):
            nearest = (points @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, points)
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        order, left = [0], np.ones(len(centres), bool)
        for _ in range(len(centres) - 1):
            left[order[-1]] = False
            order.append(int(np.where(left, centres @ centres[order[-1]], -2).argmax()))
        self.centres = centres[order]

    def directions(self, docs: list[np.ndarray]) -> np.ndarray:
        """A unit vector for each document's ids; zero for one without a telling term."""
        out, last = np.zeros((len(docs), DIMENSIONS), np.float32), np.zeros(TERMS, np.int64)
        for k, ids in enumerate(docs):
            terms, place = ids & TERMS - 1, np.arange(len(ids))
            last[terms] = place
            terms = np.sort(terms[last[terms] == place])
            out[k] = self.idf[terms] @ term_vectors()[terms]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def nearest(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The topic of each document and how close it is to its centre.

        A topic is a pair of centres, the nearest and the second, so there are
        enough of them for a corpus of any size.
        """
        likeness, rows = self.directions(docs) @ self.centres.T, np.arange(len(docs))
        first = likeness.argmax(axis=1)
        near = likeness[rows, first]
        likeness[rows, first] = -2
        return first * len(self.centres) + likeness.argmax(axis=1), near


class LexicalIndex:
    """BM25 postings of one shard: for each term, its documents and their scores.

    Terms of more than an eighth of the documents have a row of all scores instead.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes, self.ends = ids, sizes, np.cumsum(sizes)
        n = len(sizes)
        # Term and document in one integer are sorted in place, which takes the least memory.
        pairs = ids.astype(np.int64)
        pairs <<= 32
        pairs |= np.repeat(np.arange(n, dtype=np.int32), sizes)
        pairs.sort()
        new = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)])
        often = np.diff(np.append(new, len(pairs)))
        pairs = pairs[new]
        self.docs, terms = pairs & 0xFFFFFFFF, pairs >> 32
        found_in = np.bincount(terms, minlength=int(ids.max()) + 1 if len(ids) else 0)
        self.first = np.concatenate([[0], np.cumsum(found_in)])
        idf = np.log(1 + (n - found_in + 0.5) / (found_in + 0.5))
        length = K1 * (1 - B + B * sizes / max(sizes.mean(), 1)) if n else np.zeros(0)
        self.scores = idf[terms] * often * (K1 + 1) / (often + length[self.docs])
        common = np.flatnonzero(found_in * 8 > n)
        self.row = np.full(len(found_in), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), n), np.float32)
        for row, t in zip(self.rows, common):
            span = slice(self.first[t], self.first[t + 1])
            row[self.docs[span]] = self.scores[span]

    def scores_for(self, doc: int) -> np.ndarray:
        """The BM25 score of every document for all distinct terms of ``doc``."""
        own = np.unique(self.ids[self.ends[doc] - self.sizes[doc]:self.ends[doc]])
        row = self.row[own]
        asked = np.zeros(len(self.rows), np.float32)
        asked[row[row >= 0]] = 1
        score = asked @ self.rows
        rare = own[row < 0]
        spans = [slice(a, b) for a, b in zip(self.first[rare].tolist(), self.first[rare + 1].tolist()) if b - a > 1]
        if spans:  # a term of one document finds no other
            docs = np.concatenate([self.docs[s] for s in spans])
            score += np.bincount(docs, np.concatenate([self.scores[s] for s in spans]), len(score))
        return score


def reading_order(index: LexicalIndex, window: int) -> np.ndarray:
    """All documents of a shard, in the order in which they fill windows of ``window`` tokens."""
    n, sizes = len(index.sizes), index.sizes.tolist()
    used, order, score = np.zeros(n, bool), np.zeros(n, np.int64), np.zeros(n, np.float32)
    at = 0
    for k in range(n):
        doc = int(score.argmax())  # without any related document left, the next one
        order[k], used[doc], score[doc] = doc, True, -1
        if not k or (at + sizes[doc]) // window > at // window:
            # The first document is a seed, and so is each that reaches into the next window.
            score = np.where(used, np.float32(-1), index.scores_for(doc))
        at += sizes[doc]
    return order


def cut(sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Pieces of documents laid end to end: document, start in it, length, sequence and offset there."""
    total = int(sizes.sum())
    edges = list(range(0, total // window * window + 1, window))
    for power in reversed(range(window.bit_length())):
        if (total - edges[-1]) & (1 << power):
            edges.append(edges[-1] + (1 << power))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    cuts = np.unique(np.concatenate([edges, starts]))
    at = cuts[:-1]
    doc = np.searchsorted(starts, at, side="right") - 1
    sequence = np.searchsorted(edges, at, side="right") - 1
    return doc, at - starts[doc], np.diff(cuts), sequence, at - np.array(edges)[sequence]


def encoded(docs: DataFrame, tokenizer: str, end_id: int, topics: Topics | None = None) -> DataFrame:
    """``doc_id``, ``ids``, ``tokens``, ``size``, ``topic``, ``likeness`` and ``place`` of each row.

    ``ids`` has 16 bits for each token if that is enough for the whole
    vocabulary, and 32 otherwise.  ``size`` is the text's bytes, or two for each
    token if that is more, as in junk, and ``LEAST_SIZE`` at least.  ``place`` is unique.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        width = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = text_column(batch)
            for a, b in slices(texts, ENCODED_BYTES):
                ids, tokens = encoder.encode_documents(texts[a:b], end_id)
                parts = np.split(ids.astype(width), np.cumsum(tokens)[:-1])
                topic, likeness = topics.nearest(parts) if topics else (np.zeros(b - a, np.int64), np.zeros(b - a, np.float32))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[a:b], pa.array([p.tobytes() for p in parts], pa.binary()), pa.array(tokens),
                    pa.array(np.maximum(np.maximum(pc.binary_length(texts[a:b]).to_numpy(), LEAST_SIZE), 2 * tokens)), pa.array(topic), pa.array(likeness),
                    pa.array(np.arange(place, place + b - a)),
                ], names=["doc_id", "ids", "tokens", "size", "topic", "likeness", "place"])
                place += b - a

    return docs.mapInArrow(encode, f"doc_id {id_type}, ids binary, tokens bigint, size bigint, topic bigint, "
                                   "likeness float, place bigint")


def token_ids(raw: list[bytes], tokens: int) -> np.ndarray:
    """The ids of ``encoded`` rows that hold so many tokens, one after another."""
    joined = b"".join(raw)
    return np.frombuffer(joined, f"<u{len(joined) // tokens}").astype(np.uint32)


def by_topic(docs: DataFrame, tokenizer: str, end_id: int, shard_bytes: int) -> DataFrame:
    """``encoded`` rows in order of topic, each task's a few shards.

    Topics are a quarter of a shard on average.  Of a topic too large for a
    task, alike documents still lie together, and equal ones are spread over as
    many tasks as they fill.  The centres come from about ``SAMPLE_ROWS``
    documents, those with the least hashes.
    """
    size = F.greatest(F.coalesce(F.octet_length("text"), F.lit(0)), F.lit(LEAST_SIZE)).cast("bigint")
    total, rows = docs.agg(F.coalesce(F.sum(size), F.lit(0)), F.count("*")).first()
    drawn = F.pmod(F.xxhash64(row_key()), F.lit(1 << 40)) <= (SAMPLE_ROWS << 40) // max(rows, SAMPLE_ROWS)
    chosen = docs.where(drawn).select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    sample = [token_ids([r.ids], r.tokens) for r in encoded(chosen, tokenizer, end_id).select("ids", "tokens").collect()]
    topics = Topics(sample, min(SAMPLE_ROWS, 4 * (total // shard_bytes + 1))) if sample else None
    rows = saved(encoded(docs, tokenizer, end_id, topics), "encoded-documents")
    order = ["topic", "likeness", "place"]
    return rows.repartitionByRange(total // (SHARDS_PER_TASK * shard_bytes) + 1, *order).sortWithinPartitions(*order)


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, doc_id: str = "doc_id",
         text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Pack whole documents into sequences of at most ``window`` tokens (a power of two).

    One row per piece of a document: ``doc_id``, ``start`` (its tokens before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` there.  Each document ends
    with ``end_id``, which a null or empty text consists of.  Repeated rows are
    packed each; null ids stay null.  A document longer than ``shard_bytes``
    is a shard of its own.  Sequence ids are scattered: in their order, topics
    alternate instead of following one another.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("the window must be a power of two")
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Batches joined and cut to at most ``shard_bytes`` of text."""
        kept, size = [], 0
        for batch in batches:
            start = 0
            for k, more in enumerate(batch.column("size").to_pylist()):
                if size and size + more > shard_bytes:
                    yield pa.Table.from_batches([*kept, batch[start:k]])
                    kept, size, start = [], 0, k
                size += more
            kept.append(batch[start:])
        if kept:
            yield pa.Table.from_batches(kept)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 40
        for shard in shards(batches):
            sizes = shard["tokens"].to_numpy()
            ids = token_ids(shard["ids"].to_pylist(), int(sizes.sum()))
            order = reading_order(LexicalIndex(ids, sizes), window)
            placed, start, length, sequence, offset = cut(sizes[order], window)
            doc = order[placed]
            raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
            first = (np.cumsum(sizes)[doc] - sizes[doc] + start) * 4
            pieces = pa.RecordBatch.from_arrays([
                shard["doc_id"].combine_chunks().take(pa.array(doc)), pa.array(start), pa.array(length),
                pa.array([raw[a:b] for a, b in zip(first, first + length * 4)], pa.binary()),
                pa.array(sizes[doc]), pa.array((sequence + sequences) * SCATTER & (1 << 63) - 1), pa.array(offset),
            ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequences += int(sequence[-1]) + 1
            for k in range(0, len(pieces), OUTPUT_ROWS):
                yield pieces[k:k + OUTPUT_ROWS]
            del shard, ids, raw, pieces
            pa.default_memory_pool().release_unused()

    gathered = by_topic(rows, tokenizer, end_id, shard_bytes).select("doc_id", "ids", "tokens", "size")
    return gathered.mapInArrow(fill, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                 "sequence_id bigint, offset bigint")


def packing_query(spark: SparkSession, tables: str, end_id: int = 2) -> DataFrame:
    """Every document packed into sequences of at most 4,096 tokens, each piece with its checksum."""
    pieces = pack(documents(spark, tables), default_tokenizer(), end_id)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
