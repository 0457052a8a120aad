"""Token files and packed sequences hold every id of every document."""

import io
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from landfall.llm.packing import LexicalIndex, cut, pack, reading_order
from landfall.llm.token_files import PlaneReader, PlaneWriter, read_token_files, write_token_files
from landfall.llm.words import default_tokenizer, load_tokenizer

# Made-up texts, with nulls, repeats and a null id.
ROWS = [(5, "the cat sat", "a"), (3, None, "a"), (4, "", "b"), (None, "lost id", "b"), (7, "the cat sat", None),
        (7, "the cat sat", None), (1, "one long text of many words " * 400, "a")]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, start string")


def expected_ids(text):
    return load_tokenizer(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 1 << 32, 999, dtype=np.uint32), np.arange(60, dtype=np.uint32)])
    out = io.BytesIO()
    writer = PlaneWriter(out, bits, block_ids=100)
    for a, b in ((0, 0), (0, 7), (7, 990), (990, len(ids))):
        writer.append([a], [b - a], ids[a:b])
    writer.close()
    reader = PlaneReader(out, len(out.getvalue()))
    for a, b in ((0, len(ids)), (0, 0), (99, 101), (100, 200), (1058, 1059)):
        assert (reader.ids(a, b) == ids[a:b]).all()
    with pytest.raises(ValueError):
        PlaneReader(out, len(out.getvalue()) - 1)


@pytest.mark.parametrize("bits", [False, True])
def test_files_hold_the_documents_in_order(docs, work, bits):
    files = write_token_files(docs, f"{work}/{bits}", default_tokenizer(), 2, bits=bits)
    got = read_token_files(files).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in ROWS), key=lambda x: (x is not None, x))
    at = 0
    for r in got:
        text = next(t for i, t, _ in ROWS if i == r.doc_id)
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, expected_ids(text))
        at += len(r.ids) // 4
    empty = write_token_files(docs.limit(0), f"{work}/{bits}-empty", default_tokenizer(), 2)
    assert read_token_files(empty).count() == 0


def test_packed_pieces_cover_each_document_once(docs):
    rows = pack(docs, default_tokenizer(), 2, window=64, shard_bytes=4000).collect()
    sequences, whole = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        whole[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0
    for doc, parts in whole.items():
        ids = b"".join(p[1] for p in sorted(parts))
        expected = np.array(expected_ids(next(t for i, t, _ in ROWS if i == doc)), "<u4").tobytes()
        assert ids == expected * (2 if doc == 7 else 1) or sorted(ids) == sorted(expected * 2)
        assert all(p[2] == len(expected) // 4 for p in parts)
    assert zlib.crc32(b"") == 0 and pack(docs.limit(0), default_tokenizer(), 2).count() == 0


def test_related_documents_share_a_window():
    texts = [[1, 2, 3, 9], [50, 51, 52, 9], [1, 2, 4, 9], [50, 51, 53, 9], [1, 3, 2, 9], [52, 50, 54, 9]]
    ids, sizes = np.array(sum(texts, []), np.uint32), np.array([4] * 6)
    order = reading_order(LexicalIndex(ids, sizes), window=12).tolist()
    assert sorted(order) == list(range(6)) and set(order[:3]) == {0, 2, 4}


def test_related_documents_meet_from_the_whole_corpus(spark):
    topics = ["river boat water fish", "engine wheel road driver", "violin concert music song", "bread flour oven baker"]
    rows = [(i, f"{topics[i % 4]} " * 25) for i in range(160)]
    got = pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), default_tokenizer(), 2, window=512, shard_bytes=25_000)
    sequences = defaultdict(set)
    for r in got.collect():
        sequences[r.sequence_id].add(r.doc_id % 4)
    assert sum(len(s) == 1 for s in sequences.values()) > 0.8 * len(sequences)


def test_all_terms_of_a_seed_count():
    rng = np.random.default_rng(5)
    docs = [rng.integers(0, 400, rng.integers(20, 90)) for _ in range(60)]
    sizes, found_in = np.array([len(d) for d in docs]), Counter(t for d in docs for t in set(d.tolist()))
    index = LexicalIndex(np.concatenate(docs).astype(np.uint32), sizes)
    for seed in (0, 31, 59):
        for other, score in enumerate(index.scores_for(seed)):
            often = Counter(docs[other].tolist())
            norm = 1.2 * (0.25 + 0.75 * sizes[other] / sizes.mean())
            expected = sum(np.log(1 + (60 - found_in[t] + 0.5) / (found_in[t] + 0.5)) * often[t] * 2.2 / (often[t] + norm)
                           for t in set(docs[seed].tolist()))
            assert other == seed or score == pytest.approx(expected, rel=1e-4)


def test_cut_leaves_no_gap():
    doc, start, length, sequence, offset = cut(np.array([5, 1, 30]), 8)
    assert length.sum() == 36 and sequence.max() == 4 and length[sequence == 4].sum() == 4
    assert (doc[1:] >= doc[:-1]).all() and (offset + length <= 8).all() and (start >= 0).all()
