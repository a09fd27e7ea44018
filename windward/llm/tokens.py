"""Tokenizing whole texts with a public tokenizer file."""

from __future__ import annotations

import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

#: Words whose ids a task remembers; the memory starts afresh beyond that.
REMEMBERED = 500_000

#: Capital I with dot, and all that lies beyond the accented Latin letters:
#: there, lower case can depend on more than one character.
_UNSURE = re.compile("[\u0130\u0180-\U0010ffff]")

#: How byte-level vocabularies write each byte: visible Latin-1 characters as
#: themselves, the others as the characters from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class WordTokenizer:
    """Ids of a text, word by word, as bytes of little-endian 32-bit numbers.

    For lower-casing byte-level tokenizers that drop white space and keep runs
    of letters apart from runs of punctuation.  A text's ids are then those of
    its words in order, and a plain word's are those of its letters and of the
    punctuation behind them, so that frequent parts are encoded once.  Parts are
    words too and are remembered among them.
    """

    def __init__(self, content: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content)
        self._merged = self._tokenizer.model.tokenize
        self._words: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, letters: str) -> bytes:
        """Ids of one run of lower-case letters, straight from the vocabulary's merges."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTES)
        return array("I", [t.id for t in self._merged(letters)]).tobytes()

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha() or _UNSURE.search(letters):
            return self._whole(word)
        known, letters, tail = self._words, letters.lower(), word[len(letters) :]
        if letters not in known:
            known[letters] = self._letters(letters)
        if tail and tail not in known:
            known[tail] = self._whole(tail)
        return known[letters] + known[tail] if tail else known[letters]

    def encode(self, text: str) -> bytes:
        if len(self._words) > REMEMBERED:
            self._words = {}
        known, words = self._words, text.replace("\n", " ").split(" ")
        known[""] = b""
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))


class Loader:
    """A tokenizer that is loaded where it is first used and goes with the task."""

    def __init__(self, content: str) -> None:
        self._content, self._tokenizer = content, None

    def get(self) -> WordTokenizer:
        if self._tokenizer is None:
            self._tokenizer = WordTokenizer(self._content)
        return self._tokenizer


def token_ids(tokenizer_file: str, end_id: int):
    """Column function from text to the array of its token ids, closed by ``end_id``.

    The file must hold a tokenizer of the kind ``WordTokenizer`` takes.  It is
    read here and sent along, so workers need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        loader = Loader(f.read())
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = loader.get()
        ids, offsets = bytearray(), [0]
        for t in texts:
            ids += tokenizer.encode(t.as_py() or "")
            ids += end
            offsets.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(ids, "<i4")))

    return encode
