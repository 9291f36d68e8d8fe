"""SentencePiece encoding and decoding of whole texts by suffix-array matching.

The new words of a batch are joined into one text, whose suffixes are sorted. Each
piece of the vocabulary finds the range of suffixes that start with it by binary
search, and so all of its occurrences. These are the edges of a lattice: sorted by
position, they are relaxed from left to right.

The vocabulary files at hand hold merges rather than probabilities. An edge is
therefore taken when merging would leave the piece beside the one before it, which
is true of exactly one edge into each place, and gives the library's own ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Spaces and the characters after them; no piece reaches from a character into a following space.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Texts encoded together, characters in one suffix array, and words remembered by a worker.
TEXTS, CHARACTERS, CACHED_WORDS = 1_000, 1 << 18, 500_000

#: Marks in the lattice beside pieces: a character that is no piece, a place not reached yet, and the start of a word.
UNKNOWN, UNREACHED, START = -1, -2, -3


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sorted_suffixes(codes: np.ndarray, length: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``length`` characters, by doubling.

    The first keys hold as many characters as fit into 63 bits.
    """
    rank, reach = np.unique(codes, return_inverse=True)[1].astype(np.int64), 1
    while reach < length:
        size = int(rank.max(initial=0)) + 2
        key, joined = rank, 1
        while reach * joined < length and size ** (joined + 1) < 2**63:
            following = np.zeros_like(rank)
            following[: max(len(rank) - reach * joined, 0)] = rank[reach * joined :] + 1
            key, joined = key * size + following, joined + 1
        reach *= joined
        if reach >= length:
            return np.argsort(key, kind="stable")
        rank = np.unique(key, return_inverse=True)[1]
    return np.argsort(rank, kind="stable")


def _bound(codes: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """First of the ``places`` from ``low`` to ``high`` whose character is not below ``wanted``, for many searches at once."""
    while (low < high).any():
        middle = (low + high) // 2
        below = (low < high) & (codes[places[np.minimum(middle, len(places) - 1)]] < wanted)
        low, high = np.where(below, middle + 1, low), np.where(below, high, np.maximum(low, np.minimum(middle, high)))
    return low


class Pieces:
    """A vocabulary of merged pieces, with the ids of words seen before."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.text = {i: model.id_to_piece(i) for i in normal}
        self.id = {p: i for i, p in self.text.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.shown = {i: p.replace(SPACE, " ").encode() for i, p in self.text.items()}
        self.shown |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        #: Order in which merging makes the pieces; single characters are there from the start.
        order = sorted((i for i in normal if len(self.text[i]) > 1), key=lambda i: -model.get_score(i))
        self.made = dict.fromkeys(normal, -1) | {i: n for n, i in enumerate(order)}
        self.halves = {i: self._halves(self.text[i]) for i in order}
        self.longest = max(map(len, self.id))
        ids = sorted(self.id.values())
        self.ids, self.lengths = np.array(ids, np.int32), np.array([len(self.text[i]) for i in ids])
        self.codes = np.zeros((len(ids), self.longest), np.int64)
        for row, i in enumerate(ids):
            self.codes[row, : self.lengths[row]] = [ord(c) for c in self.text[i]]
        self.words: dict[str, bytes] = {}
        #: The same as arrays by id, and the merge of each pair of pieces that together are a piece.
        size = model.get_piece_size()
        self.step, self.left, self.right = np.full(size, -1), np.full(size, -1), np.full(size, -1)
        self.width = np.ones(size + 1, np.int64)
        for i, text in self.text.items():
            self.step[i], self.width[i] = self.made[i], len(text)
            self.left[i], self.right[i] = self.halves.get(i) or (-1, -1)
        pairs = {
            self.id[text[:cut]] * size + self.id[text[cut:]]: self.made[i]
            for i, text in self.text.items()
            for cut in range(1, len(text))
            if text[:cut] in self.id and text[cut:] in self.id
        }
        self.pairs = np.array(sorted(pairs))
        self.merge = np.array([pairs[k] for k in self.pairs.tolist()])

    def _halves(self, text: str) -> tuple[int, int] | None:
        """The last two parts that merging leaves of a piece, or None if it never makes the piece."""
        parts = list(text)
        while len(parts) > 2:
            pairs = [(self.made[self.id[a + b]], n) for n, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.id]
            if not pairs:
                return None
            n = min(pairs)[1]
            parts[n : n + 2] = [parts[n] + parts[n + 1]]
        return (self.id[parts[0]], self.id[parts[1]]) if all(p in self.id for p in parts) else None

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of two pieces ends with these two, for many pairs at once.

        Goes back through their merges, latest first. At each step the parts that
        touch must not have a merge of their own that comes earlier.
        """
        apart, rows = np.zeros(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), len(self.made))
        while len(rows):
            key = a * len(self.step) + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            fine = (self.pairs[at] != key) | (self.merge[at] >= limit)
            of_a, of_b = self.step[a], self.step[b]
            done = fine & (of_a < 0) & (of_b < 0)
            apart[rows[done]] = True
            later = of_a > of_b
            a, b = np.where(later, self.right[a], a), np.where(later, b, self.left[b])
            limit = np.where(later, of_a, of_b + 1)
            on = fine & ~done & (a >= 0) & (b >= 0)
            a, b, limit, rows = a[on], b[on], limit[on], rows[on]
        return apart

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and rows of all pieces that occur in ``codes``."""
        suffixes = sorted_suffixes(codes, self.longest)
        padded = np.concatenate([codes, np.zeros(self.longest, codes.dtype)])
        low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), len(codes))
        for depth in range(self.longest):
            rows = np.flatnonzero((self.lengths > depth) & (low < high))
            wanted, a, b = self.codes[rows, depth], low[rows], high[rows]
            low[rows] = _bound(padded, suffixes + depth, a, b, wanted)
            high[rows] = _bound(padded, suffixes + depth, low[rows], b, wanted + 1)
        n = np.maximum(high - low, 0)
        row = np.repeat(np.arange(len(n), dtype=np.int32), n)
        place = suffixes.astype(np.int32)[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]
        return place, row

    def learn(self, words: list[str]) -> None:
        """Work out the ids of new words, which are then in ``words``.

        All words are relaxed side by side, one character further each time.
        """
        codes = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes + 1) - sizes - 1
        depth = np.arange(len(codes)) - np.repeat(starts, sizes + 1)
        place, row = self._edges(codes)
        missing = np.ones(len(codes), bool)
        missing[place[self.lengths[row] == 1]] = False
        missing[starts + sizes] = False
        piece = np.concatenate([self.ids[row], np.full(missing.sum(), UNKNOWN, np.int32)])
        place = np.concatenate([place, np.flatnonzero(missing).astype(np.int32)])
        # Small integers are sorted by their digits.
        position = depth[place].astype(np.min_scalar_type(int(sizes.max())))
        order = np.argsort(position, kind="stable")
        place, piece = place[order], piece[order]
        steps = np.cumsum(np.bincount(position))
        last = np.full(len(codes), UNREACHED)
        last[starts] = START
        for a, b in zip([0, *steps.tolist()], steps.tolist()):
            to = place[a:b] + self.width[piece[a:b]]
            new = np.flatnonzero((last[to] == UNREACHED) & (last[place[a:b]] != UNREACHED))
            before, after = last[place[a:b][new]], piece[a:b][new]
            fits = (after < 0) | (self.step[after] < 0) | (self.left[after] >= 0)
            both = np.flatnonzero((before >= 0) & (after >= 0))
            fits[both] = self._stay_apart(before[both], after[both])
            last[to[new[fits]]] = after[fits]
        ends, used = starts + sizes, np.zeros(len(codes), bool)
        while len(ends := ends[last[ends] != START]):
            used[ends] = True
            ends = ends - self.width[last[ends]]
        found = last[used]
        bounds = np.concatenate([[0], np.cumsum(used)])[np.append(starts, len(codes))]
        odd = np.add.reduceat(np.append(found == UNKNOWN, False), bounds[:-1]) > 0
        data = found.astype("<u4").tobytes()
        self.words.update(zip(words, map(data.__getitem__, map(slice, (4 * bounds[:-1]).tolist(), (4 * bounds[1:]).tolist()))))
        for n in np.flatnonzero(odd).tolist():
            places = np.flatnonzero(used[starts[n] : starts[n] + sizes[n] + 1]).tolist()
            ids = []
            for at, i in zip(places, found[bounds[n] : bounds[n + 1]].tolist()):
                ids += [i] if i != UNKNOWN else [self.bytes[x] for x in words[n][at - 1].encode("utf-8", "replace")]
            self.words[words[n]] = np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers; none for missing ones."""
        split = [_WORD.findall(f" {t}".replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new, size = [], 0
        for word in {w for words in split for w in words if w not in self.words}:
            new.append(word)
            size += len(word) + 1
            if size >= CHARACTERS:
                self.learn(new)
                new, size = [], 0
        if new:
            self.learn(new)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; the space before the first word goes."""
        text = b"".join(map(self.shown.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Pieces:
    """The vocabulary of this Python worker; later tasks reuse the words it knows."""
    return Pieces(path)


def encode(text: Column, model: str) -> Column:
    """Ids of each whole text as little-endian unsigned 32-bit integers; none for a missing text."""

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        some = (texts.iloc[at : at + TEXTS].tolist() for at in range(0, len(texts), TEXTS))
        return pd.Series([ids for part in some for ids in vocabulary(model).encode(part)], dtype=object)

    # Else Spark encodes anew for every column that is made from the ids.
    return encoded.asNondeterministic()(text)


def decode(ids: Column, model: str) -> Column:
    """The texts of ids that :func:`encode` made."""

    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        return column.map(vocabulary(model).decode)

    return decoded(ids)


def encode_checked(text: Column, model: str) -> Column:
    """``ids`` of each whole text as :func:`encode` gives them, and whether they decode to the text again (``restored``).

    Both are done by the same Python worker, which holds one vocabulary.
    """

    @F.pandas_udf("ids binary, restored boolean")
    def checked(texts: pd.Series) -> pd.DataFrame:
        found, same, known = [], [], vocabulary(model)
        for at in range(0, len(texts), TEXTS):
            part = texts.iloc[at : at + TEXTS].tolist()
            ids = known.encode(part)
            found += ids
            same += [known.decode(i) == (t or "") for i, t in zip(ids, part)]
        return pd.DataFrame({"ids": pd.Series(found, dtype=object), "restored": pd.Series(same, dtype=bool)})

    return checked.asNondeterministic()(text)
