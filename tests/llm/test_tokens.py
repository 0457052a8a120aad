"""Token counts and ids equal those of the tokenizer over each whole text."""

import random

import pyarrow as pa
import pytest

from landfall.llm.token_counts import count_tokens, encode_long
from landfall.llm.words import WordEncoder, default_tokenizer, load_tokenizer

# Made-up texts: white space of all kinds, special strings, accents, digits, no spaces at all.
ODD = ["", " ", "\n\t \r\x0b\x0c", "it's we'll THE'RE x'", "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|> <|end of",
       "é ́e café İstanbul ΣΣ", "no break wide", "日本語のテキスト 漢字123", "1234 5,6.7 --..!?",
       "x" * 900, "ab'sat", "\x00 \x1c\x1d", "\U0001f600‍\U0001f468 ok", "H̱ ẖ"]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(default_tokenizer())


def whole(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_word_encoder_equals_whole_texts(tokenizer):
    encoder = WordEncoder(default_tokenizer(), max_words=20)
    assert encoder.by_word
    for texts in (ODD, ODD[::-1], [], [""], [" ".join(ODD)]):
        array = pa.array(texts, pa.large_string())
        ids, size = encoder.encode(array)
        expected = [whole(tokenizer, t) for t in texts]
        assert size.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]
        assert encoder.counts(array).tolist() == size.tolist()
        ids, size = encoder.encode_documents(array, 2)
        assert ids.tolist() == [i for e in expected for i in [*e, 2]]


@pytest.mark.parametrize("chunk,overlap", [(40, 4), (64, 60), (200, 10)])
def test_chunks_splice_to_the_whole_text(tokenizer, chunk, overlap):
    rng = random.Random(chunk)
    for _ in range(60):
        text = rng.choice(["", " "]).join(rng.choice([*ODD[3:10], *ODD[11:], "word", "'", "7", "<|endoftext|>"]) for _ in range(rng.randint(0, 60)))
        ids = [int(i) for part in encode_long(tokenizer, text, chunk, overlap) for i in part]
        assert ids == whole(tokenizer, text)


def test_counts(spark, tokenizer):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, "null id", "x"), (90, None, None), (0, "", "x"), (91, "long words " * 500, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, count_tokens(docs, default_tokenizer(), chunk=700).collect()), key=str)
    expected = [(i, len((t or "").encode()), len(whole(tokenizer, t or ""))) for i, t, _ in rows]
    assert got == sorted(expected, key=str)
    assert count_tokens(docs.limit(0), default_tokenizer()).count() == 0
