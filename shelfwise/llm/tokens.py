"""Fast token ids for a tokenizer that never joins text across white space."""

from __future__ import annotations

import os
from array import array
from unicodedata import normalize

import numpy as np

#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000
#: ASCII symbols that stay apart from letters before them; an apostrophe may belong to both.
SYMBOLS = rb"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~"""
#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordTokenizer(dict):
    """Encodes word by word and remembers each word's ids, packed as bytes.

    Gives the same ids as encoding the whole text, for byte-level tokenizer
    files that compose characters, lower-case, split at white space, drop it and
    keep runs of letters apart from other characters.  Most words recur, so
    most of the tokenizer's work is saved.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.small = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) < 1 << 16
        self.kind = np.dtype("<u2" if self.small else "<u4")

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a UTF-8 text, without special tokens of its own."""
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), self.kind)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        body = word.rstrip(SYMBOLS)
        text = body.decode()
        plain = normalize("NFC", text).lower() if text.isalpha() else ""
        if not plain.isalpha() or "Σ" in text:  # a final sigma has its own lower case in Python alone
            ids = self._pack(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        elif len(body) < len(word):
            ids = self[body] + self[word[len(body) :]]
        elif plain != text:
            ids = self[plain.encode()]
        else:
            ids = self._pack([t.id for t in self.model.tokenize(plain.encode().decode("latin-1").translate(BYTE_LETTERS))])
        self[word] = ids
        return ids

    def _pack(self, ids: list[int]) -> bytes:
        return array("H" if self.small else "I", ids).tobytes()


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for this file; later tasks of the worker find it filled."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
