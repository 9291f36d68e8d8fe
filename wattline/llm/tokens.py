"""Token ids of whole texts with a public tokenizer file, with a cache of words.

A byte-level tokenizer never joins characters across a single space between two
words, so a text's ids are those of its words, one after another. Most words of
a text have occurred before: their ids come from a bounded cache, and only new
words go through the tokenizer. Texts with other white space are cut at the
single spaces they have. Texts that hold one of the tokenizer's added tokens, and
those for tokenizers of other kinds, are encoded as a whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from struct import Struct
from tokenizers import Tokenizer

#: Words remembered by one Python worker, in each of two generations (about 200 bytes a word).
CACHED_WORDS = 250_000
#: How byte-level vocabularies write bytes: those printable in Latin-1 as themselves, the others from code point 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(BYTE_LETTERS[0x20])
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _OddSpace(Exception):
    """The text has white space other than single spaces and line feeds between words."""


class _WordIds(dict):
    """Ids of words, as little-endian 32-bit bytes, worked out when first asked for.

    Letters are one part for the model, and so is one of ``marks`` after them. Such words
    are put together each time, so that only their letters take room.
    """

    def __init__(self, encode, limit: int, marks: dict[str, bytes]):
        super().__init__()
        self.encode, self.limit, self.marks, self.older = encode, limit, marks, {}

    def __missing__(self, word: str) -> bytes:
        mark = self.marks.get(word[-1:])
        if mark and (letters := word[:-1]).isalpha():
            return self[letters] + mark
        ids = self.older.pop(word, None)
        if ids is None:
            if not word or word[0].isspace() or word[-1].isspace():
                raise _OddSpace
            ids = self.encode(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts with the ``tokenizers`` library."""

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        layout = json.loads(self.tokenizer.to_str())
        before = layout.get("pre_tokenizer") or {}
        self.by_word = (
            before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space")
            and before.get("use_regex", True)
            and layout.get("normalizer") is None
        )
        if self.by_word:
            self.split, self.model = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
            self.line_feed = self._parts("\n")
            marks = {m: self._parts(m) for m in ".,;:!?"}
            self.first = _WordIds(self._parts, cached_words // 8, marks)
            self.later = _WordIds(self._spaced, cached_words, marks)

    def ids(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for a missing text."""
        if not text:
            return b""
        if not self.by_word or any(token in text for token in self.added):
            return self._whole(text)
        try:
            return self.line_feed.join(map(self._line, text.split("\n")))
        except _OddSpace:
            first, *later = _SINGLE_SPACE.split(text)
            return b"".join([self._whole(first), *(self._after_space(x) for x in later)])

    def _parts(self, text: str) -> bytes:
        return _as_bytes([t.id for part, _ in self.split(text) for t in self.model(part)])

    def _spaced(self, word: str) -> bytes:
        """Ids of a space and ``word``."""
        if word.isalpha():
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            return _as_bytes([t.id for t in self.model(_SPACE + letters)])
        return self._parts(f" {word}")

    def _line(self, line: str) -> bytes:
        first, *later = line.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))

    def _after_space(self, part: str) -> bytes:
        return self._whole(f" {part}") if any(map(str.isspace, part)) else self.later[part]

    def _whole(self, text: str) -> bytes:
        return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)


def _as_bytes(ids: list[int]) -> bytes:
    return _packer(len(ids))(*ids)


@lru_cache
def _packer(n: int) -> Callable[..., bytes]:
    """Packs ``n`` ids; most words have few, so their formats are read once."""
    return Struct(f"<{n}I").pack


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker for a tokenizer file; later tasks reuse its cache."""
    return TextEncoder(path)
