"""Phrases whose words belong together, counted in a trie of hash containers.

Each task counts its phrases in a ``HatTrie``. When the trie is full, whole subtrees
leave it as sorted runs, and the runs of each partition of prefixes are merged together.

Phrases are counted one length after another, because a phrase can only be frequent if
its parts are. Tasks know the frequent parts from a bit field of fixed size. If it fills
up, more phrases are counted than necessary, but none is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.sources import workspace

#: Phrases in one task's tries. Half of them leave when there are more.
FULL = 1_000_000
#: Characters counted at a time; a longer text stays whole.
CHUNK_CHARS = 4_000_000
#: Characters of input for each partition of prefixes.
PARTITION_CHARS = 8_000_000
#: Size of the bit field of frequent parts: 8 MB.
BITS = 1 << 26
_SPREAD = 1_000_003
_END = bytes(4)
_PIECE_ENDS = ".,;:!?\n\v\f\r"
_TABLE = bytes.maketrans(_PIECE_ENDS.encode(), b"." * len(_PIECE_ENDS))


class _Node(dict):
    """Children by the next word: nodes, or containers of the rest of each phrase with its count."""


class HatTrie:
    """Counts of phrases, given as word numbers of four bytes each.

    A container that outgrows ``burst`` becomes a node with smaller containers.
    """

    def __init__(self, burst: int = 4096):
        self.root, self.burst, self.size = _Node(), burst, 0

    def add(self, phrases: Iterable[tuple[bytes, int]]) -> None:
        for phrase, n in phrases:
            node, at = self.root, 4
            child = node.get(phrase[:4])
            while type(child) is _Node:
                node, at = child, at + 4
                child = node.get(phrase[at - 4 : at])
            if child is None:
                child = node[phrase[at - 4 : at]] = {}
            rest = phrase[at:]
            if rest in child:
                child[rest] += n
                continue
            child[rest] = n
            self.size += 1
            if len(child) > self.burst and len(rest) > 4:
                node[phrase[at - 4 : at]] = parted = _Node()
                for end, count in child.items():
                    parted.setdefault(end[:4], {})[end[4:]] = count

    def spill(self, keep: int = 0) -> Iterator[list[tuple[bytes, int]]]:
        """Remove whole subtrees, largest first, as sorted runs until ``keep`` phrases are left."""
        runs = sorted(((_size(child), word) for word, child in self.root.items()), reverse=True)
        for size, word in runs:
            if self.size <= keep:
                return
            self.size -= size
            yield sorted(_phrases(self.root.pop(word), word))


def _size(child: dict) -> int:
    return sum(map(_size, child.values())) if type(child) is _Node else len(child)


def _phrases(child: dict, start: bytes) -> Iterator[tuple[bytes, int]]:
    for word, below in child.items():
        if type(child) is _Node:
            yield from _phrases(below, start + word)
        else:
            yield start + word, below


class _Words(dict):
    """Numbers for the words of one group, from 1; 0 stands for the end of a piece."""

    def __init__(self, group: str):
        super().__init__({b".": 0})
        self.group, self.words, self.hashes = f"{group}\t".encode(), [b"\n"], [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.hashes.append(crc32(self.group + word))
        return number

    def numbers(self, texts: Iterable[str]) -> np.ndarray:
        """All words of ``texts``, A-Z lower-cased, with a 0 after each piece."""
        joined = ".".join([*texts, ""]).encode().lower().translate(_TABLE)
        found = joined.replace(b".", b" . ").split()
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))


def collocations(
    docs: DataFrame,
    most: int = 2000,
    least: int = 100,
    longest: int = 5,
    covered: int = 100,
    group: str = "lang",
    text: str = "text",
    full: int = FULL,
) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words in each group, by ``rank``.

    A phrase occurs ``a`` times, at least ``least``, within pieces between punctuation
    marks or line ends. Of its cuts into two parts with ``l`` and ``r`` occurrences the
    one with the lowest ``score`` counts, 1000 * a * n / (l * r) rounded down, where
    ``n`` is the number of words; the earliest cut wins a tie. A phrase goes if a longer
    one that contains it has at least ``covered`` percent of its occurrences. Equal
    scores are ranked by ``a`` and then by the phrase's bytes. Only A-Z are lower-cased.
    A missing group is ``und``, a missing text is empty, and repeated rows count again.
    ``full`` bounds the phrases that a task keeps in memory.
    """
    spark = docs.sparkSession
    folder = workspace.new_run_dir(spark, "phrases")
    rows = docs.select(F.coalesce(F.col(group), F.lit("und")).alias("group"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def counted(lengths: range, parts: np.ndarray | None) -> DataFrame:
        path = f"{folder}/{lengths[0]}"
        _counted(rows, lengths, parts, least, full).write.parquet(path)
        return spark.read.parquet(path)

    words = counted(range(1, 2), None)
    totals = words.where("phrase IS NULL").groupBy("group").agg(F.sum("a").alias("n"))
    frequent = words.where("phrase IS NOT NULL")
    pairs = counted(range(2, 3), _bit_field(frequent))
    found = frequent.union(pairs)
    if longest > 2:
        found = found.union(counted(range(3, longest + 1), _bit_field(pairs)))
    found.withColumn("words", F.split("phrase", " ")).write.parquet(f"{folder}/frequent")
    found = spark.read.parquet(f"{folder}/frequent")

    size = F.size("words")
    candidates = found.where(size > 1)
    longer = candidates.where(size > 2).select("group", F.explode(_inner("words")).alias("phrase"), F.col("a").alias("a_longer"))
    longer = longer.groupBy("group", "phrase").agg(F.max("a_longer").alias("a_longer"))
    candidates = candidates.join(longer, ["group", "phrase"], "left")
    candidates = candidates.where(F.coalesce(100 * F.col("a_longer") < covered * F.col("a"), F.lit(True)))

    cuts = candidates.join(totals, "group").withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " "))
    cuts = cuts.withColumn("rest", F.array_join(F.slice("words", F.col("cut") + 1, size), " "))
    cuts = cuts.join(found.select("group", F.col("phrase").alias("first"), F.col("a").alias("l")), ["group", "first"])
    cuts = cuts.join(found.select("group", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["group", "rest"])
    score = F.expr("CAST(1000 * CAST(a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(18, 0)) AS DECIMAL(38, 0)) DIV (CAST(l AS DECIMAL(18, 0)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("group", "phrase", "a", "n").agg(lowest).select("*", "lowest.score", "lowest.l", "lowest.r")
    best = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select(F.col("group").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _inner(words: str) -> Column:
    """All shorter phrases of two words or more inside ``words``."""
    size = F.size(words)
    starts = F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice(words, i, n), " ")),
    )
    return F.array_distinct(F.flatten(starts))


def _bit_field(frequent: DataFrame) -> np.ndarray:
    """Which hashes the frequent phrases have; at most ``BITS`` / 64 rows reach Spark's driver."""
    place = F.lit(0).cast("long")
    hashes = F.transform(F.split("phrase", " "), lambda w: F.crc32(F.concat("group", F.lit("\t"), w)))
    place = F.aggregate(hashes, place, lambda at, h: (at * _SPREAD + h) % BITS)
    slots = frequent.select(place.alias("place")).selectExpr("place DIV 64 AS slot", "shiftleft(1L, int(place % 64)) AS bit")
    found = slots.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    field = np.zeros(BITS // 64, np.int64)
    field[found["slot"].to_numpy()] = found["bits"].to_numpy()
    return field.view(np.uint64)


def _known(field: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (field[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


def _counted(rows: DataFrame, lengths: range, parts: np.ndarray | None, least: int, full: int) -> DataFrame:
    """``group``, ``phrase`` and its occurrences ``a``, for phrases that occur ``least`` times.

    Single words come with the number of all words, as the phrase NULL, in parts to be added up.
    """
    partitions = (rows.agg(F.sum(F.char_length("text"))).first()[0] or 0) // PARTITION_CHARS + 1

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tries: dict[str, tuple[HatTrie, _Words]] = {}
        for frame in frames:
            chunk = frame["text"].str.len().cumsum() // CHUNK_CHARS
            for (_, name), some in frame.groupby([chunk, "group"]):
                trie, words = tries.setdefault(name, (HatTrie(), _Words(name)))
                _count(trie, words, some["text"], lengths, parts)
                if sum(t.size for t, _ in tries.values()) > full:
                    yield _spilled(name, trie, words, partitions, full // 2)
                if sum(t.size for t, _ in tries.values()) > full or len(words) > 2 * full:
                    for other in [*tries]:
                        yield _spilled(other, *tries.pop(other), partitions)
        for name, (trie, words) in tries.items():
            yield _spilled(name, trie, words, partitions)

    def merged(runs: pd.DataFrame) -> pd.DataFrame:
        lines = b"\n".join(map(zstandard.decompress, runs["phrases"])).split(b"\n")
        counts = np.frombuffer(b"".join(map(zstandard.decompress, runs["counts"])), np.int64)
        number, phrases = pd.factorize(np.array(lines, dtype=object))
        total = np.zeros(len(phrases), np.int64)
        np.add.at(total, number, counts)
        often = np.flatnonzero(total >= least)
        found = [(phrases[i].decode(), total[i]) for i in often.tolist()] + [(None, total.sum())] * (lengths[0] == 1)
        return pd.DataFrame(found, columns=["phrase", "a"]).assign(group=runs["group"].iloc[0])

    sent = rows.mapInPandas(runs, "group string, partition long, phrases binary, counts binary")
    return sent.groupBy("group", "partition").applyInPandas(merged, "group string, phrase string, a long")


def _spilled(name: str, trie: HatTrie, words: _Words, partitions: int, keep: int = 0) -> pd.DataFrame:
    """Sorted runs of whole subtrees for the partitions of their prefixes, the first two words."""
    phrases, counts = zip(*chain.from_iterable(trie.spill(keep))) if trie.size > keep else ((), ())
    prefixes = np.frombuffer(b"".join([p[:8].ljust(8, b"\0") for p in phrases]), ">u4").reshape(-1, 2)
    hashes = np.array(words.hashes)[prefixes]
    partition = (hashes[:, 0] * _SPREAD + hashes[:, 1]) % partitions
    order = np.argsort(partition, kind="stable")
    counts, rows = np.array(counts, np.int64)[order], []
    for at in np.split(np.arange(len(order)), np.flatnonzero(np.diff(partition[order])) + 1):
        if len(at):
            numbers = np.frombuffer(_END.join([phrases[i] for i in order[at].tolist()]), ">u4").tolist()
            text = b" ".join(map(words.words.__getitem__, numbers)).replace(b" \n ", b"\n")
            packed = zstandard.compress(text), zstandard.compress(counts[at].tobytes())
            rows.append((name, int(partition[order[at[0]]]), *packed))
    return pd.DataFrame(rows, columns=["group", "partition", "phrases", "counts"])


def _count(trie: HatTrie, words: _Words, texts: Iterable[str], lengths: range, parts: np.ndarray | None) -> None:
    numbers = words.numbers(texts)
    if lengths[0] == 1:
        counts = np.bincount(numbers)
        counts[0] = 0
        trie.add((i.to_bytes(4, "big"), int(counts[i])) for i in np.flatnonzero(counts).tolist())
        return
    hashes, bits = np.array(words.hashes)[numbers], 64 * len(parts)
    if lengths[0] == 2:
        known = _known(parts, hashes % bits) & (numbers > 0)
        good = known[:-1] & known[1:]
    else:
        good = _known(parts, (hashes[:-1] % bits * _SPREAD + hashes[1:]) % bits) & (numbers[:-1] > 0) & (numbers[1:] > 0)
    for length in lengths:
        n = max(0, len(numbers) - length + 1)
        at = np.flatnonzero(np.logical_and.reduce([good[i : i + n] for i in range(length - 1)]))
        if not len(at):
            continue
        same = numbers[at]
        for i in range(1, length):
            same, _ = pd.factorize(same * len(words.words) + numbers[at + i])
        first = np.zeros(same.max() + 1, np.int64)
        first[same[::-1]] = at[::-1]
        joined = np.stack([numbers[first + i] for i in range(length)], axis=1).astype(">u4").tobytes()
        step = 4 * length
        trie.add(zip([joined[i : i + step] for i in range(0, len(joined), step)], np.bincount(same).tolist()))
