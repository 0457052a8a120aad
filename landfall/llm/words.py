"""Token ids of whole texts, with each distinct word encoded once per worker.

Some tokenizers drop white space and never let a token cross it, so the ids
of a text are the ids of its white-space separated words, one after another.
For them a worker keeps a table of words already encoded; a text then costs one
split and one table look-up per word.  Many of them also start a new token
where a letter is followed by another ASCII character, so words are split there
too, which leaves far fewer distinct ones.  What holds for a tokenizer is
probed when it is loaded; one without these properties encodes whole texts.
"""

from __future__ import annotations

import os
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

PROBES = ("ab", "Cd9", "it's", "(e)", "né", "--", "12")
NOT_LETTERS = "".join(c for c in map(chr, range(33, 127)) if not c.isalpha())
AFTER_LETTERS = r"([A-Za-z])([!-@\[-`{-~])"


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, set to neither cut nor pad; a worker uses one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes arrays of texts; remembers the first ``max_words`` distinct words, among them the common ones."""

    def __init__(self, path: str, max_words: int = 200_000):
        self.tokenizer = load_tokenizer(path)
        self.max_words = max_words
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ids = self._ids
        self.by_word = ids(" \n".join(PROBES) + "\t") == [i for p in PROBES for i in ids(p)]
        self.by_letters = self.by_word and all(ids(f"ab{c}{d}") == ids("ab") + ids(c + d) for c in NOT_LETTERS for d in "s,1")
        self.plain = self.by_letters and all(self._model_ids(w) == ids(w) for w in ("a", "The", "zyxwv", "INTERNATIONAL"))
        self._row: dict[str, int] = {}
        self._pool, self._start, self._size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        """Ids of a word of ASCII letters, which needs no normalising but lower case."""
        return [t.id for t in self.tokenizer.model.tokenize(word.lower())]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and the number of ids of each."""
        simple = [self._model_ids(w) if self.plain and w.isascii() and w.isalpha() else None for w in words]
        other = [w for w, own in zip(words, simple) if own is None]
        found = self.tokenizer.encode(other, is_pretokenized=True, add_special_tokens=False)
        size = iter(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(other)).tolist())
        ids, at, out, sizes = found.ids, 0, [], []
        for own in simple:
            if own is None:
                n = next(size)
                own = ids[at:at + n]
                at += n
            out += own
            sizes.append(len(own))
        return np.array(out, dtype=np.uint32), np.array(sizes, dtype=np.int64)

    def _rows(self, words: list[str]) -> np.ndarray:
        """Table rows of distinct words.  Those that the table has no room for hold until the next call."""
        known = len(self._row)
        self._start, self._size = self._start[:known], self._size[:known]
        self._pool = self._pool[:self._start[-1] + self._size[-1] if known else 0]
        rows = np.fromiter(map(self._row.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(rows < 0)
        new = [words[k] for k in unknown.tolist()]
        ids, size = self._encode_words(new)
        self._start = np.concatenate([self._start, len(self._pool) + np.cumsum(size) - size])
        self._size, self._pool = np.concatenate([self._size, size]), np.concatenate([self._pool, ids])
        room = max(0, self.max_words - known)
        self._row.update(zip(new[:room], range(known, known + room)))
        rows[unknown] = np.arange(known, known + len(new))
        return rows

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The table row of each word of ``texts``, and where each text's words end."""
        if self.by_letters and not any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            texts = pc.replace_substring_regex(texts, AFTER_LETTERS, r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        rows = self._rows(coded.dictionary.to_pylist())
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        return rows[coded.indices.to_numpy()], ends

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
            return np.array([len(e) for e in found], dtype=np.int64)
        rows, ends = self._words(texts)
        total = np.concatenate([[0], np.cumsum(self._size[rows])])
        return np.diff(total[np.concatenate([[0], ends])])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of ids of each text."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
            ids = [np.array(e.ids, dtype=np.uint32) for e in found]
            return np.concatenate([np.zeros(0, np.uint32), *ids]), np.array([len(i) for i in ids], dtype=np.int64)
        rows, ends = self._words(texts)
        size = self._size[rows]
        total = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self._start[rows] - total[:-1], size) + np.arange(total[-1])
        return self._pool[at], np.diff(total[np.concatenate([[0], ends])])

    def encode_documents(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with ``end_id`` after each text's own ids."""
        ids, size = self.encode(texts)
        return np.insert(ids, np.cumsum(size), np.uint32(end_id)), size + 1


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """This worker process's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
