"""Exact top-k search by inner product with two cover trees.

Vectors and queries are dealt into blocks, and each pair of blocks is searched by
itself. Both blocks are held as trees of balls: each node has a centre, and a
covering radius that reaches all vectors below it. The two trees are descended
together, the most promising nodes first. A pair of nodes is left out when no two of
its vectors can score above the worst k-th score found so far in the query group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors and queries in one block, about.
VECTORS, QUERIES = 16_384, 2_048
#: Vectors that a node holds without being divided, and centres tried to divide it.
LEAF, CENTRES = 256, 16
#: Each level of the tree reaches this share of the radius above it.
SHRINK = 0.6


@dataclass
class Node:
    """A ball that covers the rows ``rows`` of its block."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Cover tree of a block.

    Vectors within the smaller radius of a chosen centre form a child. Those that lie
    too far from everything to share a child stay together in one of their own.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = vectors[rows].mean(axis=0)
    away = np.sqrt(((vectors[rows] - centre) ** 2).sum(axis=1))
    node = Node(rows, centre, float(away.max(initial=0)))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    left, apart = rows[np.argsort(-away, kind="stable")], []
    for _ in range(CENTRES):
        if not len(left):
            break
        near = ((vectors[left] - vectors[left[0]]) ** 2).sum(axis=1) <= (SHRINK * node.radius) ** 2
        if near.sum() > 1 and near.sum() < len(rows):
            node.children.append(cover_tree(vectors, left[near]))
        else:
            near = np.arange(len(left)) == 0
            apart.append(left[0])
        left = left[~near]
    rest = np.concatenate([left, np.array(apart, dtype=rows.dtype)])
    if len(rest) and node.children:
        away = np.sqrt(((vectors[rest] - vectors[rest].mean(axis=0)) ** 2).sum(axis=1))
        node.children.append(Node(rest, vectors[rest].mean(axis=0), float(away.max())))
    return node


#: Stands for a score that is still missing.
_NONE = -np.iinfo(np.int64).max


class _Best:
    """The best ``k`` scores of each query, ties to smaller ids."""

    def __init__(self, query_ids: np.ndarray, ids: np.ndarray, k: int):
        self.query_ids, self.ids, self.k = query_ids, ids, k
        self.scores = np.full((len(query_ids), k), _NONE)
        self.found = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        scores = np.where(self.query_ids[queries, None] == self.ids[rows], _NONE, scores.astype(np.int64))
        scores = np.hstack([self.scores[queries], scores])
        found = np.hstack([self.found[queries], np.broadcast_to(self.ids[rows], (len(queries), len(rows)))])
        order = np.lexsort((found, -scores))[:, : self.k]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.found[queries] = np.take_along_axis(found, order, axis=1)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> _Best:
    """The ``k`` vectors with the highest inner product for each query, its own id apart."""
    best = _Best(query_ids, ids, k)
    exact = queries.astype(np.int64), vectors.astype(np.int64)
    small = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(queries.shape[1], 1) < 2**53

    def bound(q: Node, v: Node) -> float:
        reach = q.radius * np.linalg.norm(v.centre) + v.radius * np.linalg.norm(q.centre) + q.radius * v.radius
        return q.centre @ v.centre + reach + 1e-6 + 1e-9 * (np.linalg.norm(q.centre) * np.linalg.norm(v.centre) + reach)

    def descend(q: Node, v: Node) -> None:
        if bound(q, v) < best.scores[q.rows, -1].min():
            return
        if q.children and (not v.children or q.radius > v.radius):
            for child in q.children:
                descend(child, v)
        elif v.children:
            for child in sorted(v.children, key=lambda c: -bound(q, c)):
                descend(q, child)
        else:
            a, b = (queries, vectors) if small else exact
            best.add(q.rows, v.rows, a[q.rows] @ b[v.rows].T)

    if len(queries) and len(vectors):
        descend(cover_tree(queries), cover_tree(vectors))
    return best


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's best ``k`` vectors.

    Both tables have ``vec_id`` and ``vector`` (whole numbers, as doubles). A vector is
    never its own answer, and ties go to the smaller id. Rows without an id or a vector,
    or with a missing, infinite or undefined component, take no part; vectors are only
    compared with those of their own length. Scores must fit 64 bits. Repeated rows count
    once; of several vectors with one id, each is searched for and found by itself.
    """
    n = queries.count(), vectors.count()
    groups, blocks = n[0] // QUERIES + 1, n[1] // VECTORS + 1
    odd = "exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))"
    usable = f"vec_id IS NOT NULL AND vector IS NOT NULL AND NOT {odd}"

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        rows = df.where(usable).select("vec_id", "vector", F.size("vector").alias("length"), F.xxhash64("vector").alias("hash"))
        rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def searched(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(v):
            return pd.DataFrame({"query_id": [], "query_hash": [], "vec_id": [], "score": []}).astype("int64")
        q, v = (rows.drop_duplicates(["vec_id", "hash"]) for rows in (q, v))
        best = search(np.stack(q["vector"]), q["vec_id"].to_numpy(), np.stack(v["vector"]), v["vec_id"].to_numpy(), k)
        row, place = np.nonzero(best.scores != _NONE)
        return pd.DataFrame({
            "query_id": best.query_ids[row],
            "query_hash": q["hash"].to_numpy()[row],
            "vec_id": best.found[row, place],
            "score": best.scores[row, place],
        })

    keys = ["length", "query_group", "vector_block"]
    left = dealt(queries, "query_group", groups, "vector_block", blocks).groupBy(*keys)
    right = dealt(vectors, "vector_block", blocks, "query_group", groups).groupBy(*keys)
    found = left.cogroup(right).applyInPandas(searched, "query_id long, query_hash long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
