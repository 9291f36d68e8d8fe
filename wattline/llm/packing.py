"""Pack documents into training sequences of a fixed length, as few as possible.

The lengths are packed by linear grouping: long pieces are ordered by length and
split into groups of equal size, each rounded up to its longest; the few lengths
that remain are combined into configurations of a sequence by column generation;
real pieces then take the places of the rounded ones, and short pieces fill the
room that is left, best fit first.

Only the number of pieces of each length reaches Spark's driver, at most one row
per length, whatever the corpus size. The plan that comes back says which places
the pieces of each length take, and a join deals them out.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattline.llm import tokens
from wattline.llm.batches import small_batches
from wattline.sources import workspace

SEQUENCE_TOKENS = 2048
#: Plans to choose from: the share of a sequence up to which pieces are short and fill room
#: that is left, and how many groups the long ones form.
PLANS = ((1 / 3, 256), (1 / 5, 64))
#: Pieces of one length are numbered in so many parts, so that a common length is shared out.
PARTS = 64


def cut(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Token ids of every whole text with ``end_id`` after it, in pieces that fit a sequence.

    Returns ``key``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only documents
    longer than ``capacity`` are cut: their first piece takes what is over, and the
    others are full. A missing text counts as empty.
    """

    def pieces(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = tokens.encoder(tokenizer), end_id.to_bytes(4, "little")
        for part in parts:
            rows = []
            for k, t in zip(part["key"], part["text"]):
                ids = encoder.ids(t) + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(k, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            found = pd.DataFrame(rows, columns=[key, "piece", "start", "length", "ids"])
            yield found.astype({key: "Int64"})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(pieces, f"`{key}` long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, key: str = "doc_id", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0 in each sequence) to pieces.

    ``pieces`` has ``key``, ``piece`` and ``length`` (1 to ``capacity``), and is
    written once to the shared folder, since it is read twice.
    """
    spark = pieces.sparkSession
    folder = workspace.new_run_dir(spark, "packing")
    with small_batches(spark):
        pieces.withColumn("part", F.pmod(F.xxhash64(key, "piece"), F.lit(PARTS)).cast("int")).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_places(sizes, capacity) or [(0, 0, 0, 0, 1, 0)],
        "length long, first long, last long, sequence long, each long, place long",
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy(key, "piece")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(within) - 1)
        .join(F.broadcast(before), ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
    )
    at = F.col("rank") - F.col("first")
    return (
        ranked.join(F.broadcast(plan), "length")
        .where((at >= 0) & (F.col("rank") < F.col("last")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(at / F.col("each")))
        .withColumn("offset", F.col("place") + at % F.col("each") * F.col("length"))
        .drop("part", "rank", "before", "first", "last", "sequence", "each", "place")
    )


class _Sequences:
    """Runs of sequences with the same room left, and the places given out in them."""

    def __init__(self, capacity: int, sizes: dict[int, int]):
        self.capacity, self.left = capacity, dict(sizes)
        self.taken: dict[int, int] = defaultdict(int)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rooms: list[int] = []
        self.used, self.places = 0, []

    def open(self, n: int) -> tuple[int, int]:
        """``n`` new sequences, as their first number and how many."""
        self.used += n
        return self.used - n, n

    def put(self, size: int, run: tuple[int, int], room: int, each: int = 1) -> None:
        """Give ``each`` places for ``size`` to every sequence of ``run``."""
        first, n = run
        self.places.append((size, self.taken[size], self.taken[size] + n * each, first, each, self.capacity - room))
        self.taken[size] += n * each
        self.left[size] -= n * each

    def keep(self, run: tuple[int, int], room: int) -> None:
        if run[1] and room:
            if not self.runs[room]:
                insort(self.rooms, room)
            self.runs[room].append(run)

    def best_fit(self, sizes: list[int]) -> None:
        """Put what is left of ``sizes``, longest first, where it leaves the least room."""
        for size in sorted(sizes, reverse=True):
            while self.left[size]:
                at = bisect_left(self.rooms, size)
                if at < len(self.rooms):
                    room = self.rooms[at]
                    run = self.runs[room].pop()
                    if not self.runs[room]:
                        self.rooms.pop(at)
                else:
                    room = self.capacity
                    run = self.open(-(-self.left[size] // (room // size)))
                each = min(room // size, self.left[size])
                full = min(run[1], self.left[size] // each)
                self.put(size, (run[0], full), room, each)
                self.keep((run[0], full), room - each * size)
                self.keep((run[0] + full, run[1] - full), room)


def plan_places(sizes: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Places for ``sizes[length]`` pieces of each length, by the plan with the fewest sequences.

    Each tuple gives the pieces of one length, numbered ``first`` to ``last``
    (exclusive), their sequences from ``sequence`` on with ``each`` of them in
    every one, and the place of the first in its sequence.
    """
    return min((_plan(sizes, capacity, *plan) for plan in PLANS), key=lambda state: state.used).places


def _plan(sizes: dict[int, int], capacity: int, short: float, groups: int) -> _Sequences:
    state = _Sequences(capacity, sizes)
    long = sorted((s for s in sizes if s > capacity * short), reverse=True)
    supply, rounded, wanted = _grouped({s: sizes[s] for s in long}, groups)
    if long:
        for configuration, times in _configurations(rounded, wanted, capacity):
            runs = [(*state.open(times), capacity)]
            for group in np.repeat(np.arange(len(rounded)), configuration):
                runs = list(_substitute(state, runs, supply[group]))
            for first, n, room in runs:
                state.keep((first, n), room)
    state.best_fit(list(sizes))
    return state


def _grouped(sizes: dict[int, int], groups: int) -> tuple[list[list[list[int]]], np.ndarray, np.ndarray]:
    """Groups of equally many pieces, longest first: their [length, count] runs, longest length, and size.

    Few different lengths are a group each, so that none is rounded up.
    """
    if len(sizes) <= groups:
        supply = [[[size, n]] for size, n in sizes.items()]
    else:
        each = max(1, -(-sum(sizes.values()) // groups))
        supply, room = [], 0
        for size, n in sizes.items():
            while n:
                if not room:
                    supply.append([])
                    room = each
                now = min(n, room)
                supply[-1].append([size, now])
                n, room = n - now, room - now
    return supply, np.array([g[0][0] for g in supply]), np.array([sum(n for _, n in g) for g in supply])


def _substitute(state: _Sequences, runs: list[tuple[int, int, int]], supply: list[list[int]]) -> Iterator[tuple[int, int, int]]:
    """Put one real piece of a group into every sequence of ``runs``."""
    for first, n, room in runs:
        while n:
            size, there = supply[0]
            now = min(n, there)
            state.put(size, (first, now), room)
            yield first, now, room - size
            first, n = first + now, n - now
            supply[0][1] -= now
            if not supply[0][1]:
                supply.pop(0)


def _configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations of a sequence and how often to use each, rounded down from the best fractional mix.

    Starts from sequences of one length each. As long as a configuration is worth
    more than a sequence at the current prices, it replaces another.
    """
    k = len(sizes)
    mix = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(mix))
    amount = inverse @ wanted
    for _ in range(40 * k):
        new = _dearest(sizes, inverse.sum(axis=0), capacity)
        if new @ inverse.sum(axis=0) <= 1 + 1e-7:
            break
        change = inverse @ new
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        mix[:, out] = new
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        amount = np.maximum(inverse @ wanted, 0)
    times = np.floor(amount + 1e-6).astype(int)
    chosen, left = [], wanted.copy()
    for i in np.argsort(-times):
        fits = [left[g] // c for g, c in enumerate(mix[:, i].astype(int)) if c]
        if n := int(min(times[i], *fits, times[i])):
            chosen.append((mix[:, i].astype(int), n))
            left = left - n * chosen[-1][0]
    return chosen


def _dearest(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The configuration with the highest sum of prices, by dynamic programming over the room used."""
    worth, last = np.zeros(capacity + 1), []
    rooms = np.arange(capacity + 1)[:, None] - sizes[None, :]
    for _ in range(capacity // int(sizes.min())):
        options = np.where(rooms >= 0, worth[np.maximum(rooms, 0)] + prices, 0)
        choice = options.argmax(axis=1)
        new = options[np.arange(capacity + 1), choice]
        last.append(np.where(new > worth + 1e-12, choice, -1))
        worth = np.maximum(worth, new)
    found, room = np.zeros(len(sizes)), capacity
    for choice in reversed(last):
        if choice[room] >= 0:
            found[choice[room]] += 1
            room -= sizes[choice[room]]
    return found
