"""Near-duplicate documents: MinHash bands, sequential Bayesian verification, exact confirmation.

1. Documents with equal shingle sets form a class, and one of each class goes on.
2. Bands of a MinHash signature bring similar classes into common buckets. Every
   member is compared with two members of its bucket, and roughly similar ones form
   neighbourhoods. Members that are not very close to either are compared with each
   other as well, so every similar pair of a bucket ends up in one neighbourhood.
3. Inside a neighbourhood, signatures are compared a batch of hashes at a time. A
   pair is dropped as soon as the posterior probability that it reaches the
   threshold falls below a chosen miss probability. Survivors are confirmed on
   their full shingle sets.

Pairs that are already connected are not compared again, and neighbourhoods of any
size are dealt out in pairs of blocks, so no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import md5
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wattline.llm import graph, words
from wattline.llm.batches import small_batches
from wattline.sources import workspace

ROWS, BANDS = 5, 25
HASHES = ROWS * BANDS
#: Signature hashes looked at before each decision.
BATCHES = (25, 50, HASHES)
#: A pair is dropped when it reaches the threshold with less than this probability.
MISS = 1e-4
#: Estimated similarity from which bucket partners share a neighbourhood, below the threshold.
MARGIN = 0.2
#: Members in one block of a neighbourhood.
BLOCK = 512
#: Neighbourhoods with fewer members share tasks; in larger ones each pair of blocks is a task.
ALONE = 64
_MIX = np.random.default_rng(20_240_501).integers(0, 2**32, (2, HASHES), dtype=np.uint32)


def groups(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when they have at least ``percent`` of their shingles in
    common, and ``component_id`` is the smallest key that links lead to; the
    document with that key is ``kept``. Only A-Z are lower-cased, and a text
    shorter than a shingle is one shingle. Texts without words, missing texts and
    rows without a key are linked with nothing, and kept. Repeated rows share
    their result.
    """
    spark = docs.sparkSession
    folder = workspace.new_run_dir(spark, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    with small_batches(spark):
        signed = written(_with_sets(rows, width).mapInArrow(_sign, _SIGNED), "signed")
    same = ["set_a", "set_b"]
    linkable = signed.where("n_shingles > 0 AND doc IS NOT NULL")
    classes = written(linkable.groupBy(*same).agg(F.min("doc").alias("class")), "classes")
    single = linkable.join(classes.select(F.col("class").alias("doc")), "doc", "left_semi").dropDuplicates(["doc"])
    single = written(single.select("doc", "n_shingles", "signature", "bands"), "single")
    near = written(graph.components(_neighbours(single, percent)), "neighbourhoods")
    placed = written(_placed(near.withColumnRenamed("node", "doc").join(single.drop("bands", "n_shingles"), "doc")), "places")
    links = graph.components(_links(_with_sets(rows.join(placed, "doc"), width), near.count(), percent))
    found = classes.join(links, classes["class"] == links["node"], "left").select(
        *same, F.coalesce("component", "class").alias("component_id")
    )
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc"))
    result = signed.join(found, same, "left").withColumn("component_id", component)
    return result.select(
        F.col("doc").alias(key),
        "n_shingles",
        "component_id",
        F.coalesce(F.col("component_id") == F.col("doc"), F.lit(True)).alias("kept"),
    )


_SIGNED = "doc long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def _with_sets(rows: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` by ``shingles``, the sorted distinct hashes of its shingles."""
    lower = F.translate("text", words.UPPER, words.LOWER)
    found = F.array_remove(F.split(lower, words.WHITE_SPACE), "")
    return (
        rows.withColumn("text", F.transform(found, lambda w: F.xxhash64(w)))
        .withColumn("shingles", F.array_sort(F.array_distinct(words.shingle_hashes(F.col("text"), width))))
        .drop("text")
    )


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """MinHash signatures, hashes of their bands, and a 128-bit hash of each whole set."""
    for batch in batches:
        lists = batch.column("shingles")
        values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        ends = np.cumsum(np.concatenate([[0], lists.value_lengths().to_numpy(zero_copy_only=False)]))
        signatures = np.full((len(lists), HASHES), 2**32 - 1, np.uint32)
        mixed = (values ^ (values >> np.uint64(29))).astype(np.uint32)
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            for at in range(a, b, 2048):
                part = (mixed[at : min(b, at + 2048), None] * (_MIX[0] | 1) + _MIX[1]).min(axis=0)
                np.minimum(signatures[i], part, out=signatures[i])
        digests = [md5(values[a:b].tobytes()).digest() for a, b in zip(ends, ends[1:])]
        sets = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        weights = np.random.default_rng(7).integers(1, 2**62, (BANDS, ROWS)).astype(np.uint64) * 2 + 1
        bands = (signatures.reshape(-1, BANDS, ROWS) * weights).sum(axis=2, dtype=np.uint64).view(np.int64)
        low = signatures.astype("<u2")
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc"),
                pa.array(np.diff(ends)),
                pa.array(sets[:, 0]),
                pa.array(sets[:, 1]),
                pa.array([x.tobytes() for x in low], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.reshape(-1)),
            ],
            names=[c.split()[0] for c in _SIGNED.split(", ")],
        )


@F.pandas_udf(DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal hashes in two signatures."""
    left, right = (np.frombuffer(b"".join(x), "<u2").reshape(-1, HASHES) for x in (a, b))
    return pd.Series((left == right).mean(axis=1))


def _neighbours(single: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all members of a bucket whose signatures may reach the threshold.

    Signatures that differ in few places from a drawn member's cannot be similar to one
    that is far from it. Only members without such closeness have pairs left to compare.
    """
    spark = single.sparkSession
    folder = workspace.new_run_dir(spark, "neighbours")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    least = percent / 100 - MARGIN
    close = 1 + least - fewest_matches(HASHES, percent) / HASHES
    entries = single.select("doc", F.explode("bands").alias("bucket"))
    drawn = F.struct(F.xxhash64("doc", "bucket").alias("draw"), "doc")
    ends = entries.groupBy("bucket").agg(F.min(drawn).alias("low"), F.max(drawn).alias("high"), F.count(F.lit(1)).alias("n"))
    ends = written(ends.where("low != high").selectExpr("bucket", "low.doc AS low", "high.doc AS high", "n"), "drawn")
    pairs = entries.join(ends, "bucket").select(F.col("doc").alias("a"), F.explode(F.array("low", "high")).alias("b"))
    pairs = pairs.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    signature = {c: single.select(F.col("doc").alias(c), F.col("signature").alias(f"of_{c}")) for c in "ab"}
    pairs = pairs.join(signature["a"], "a").join(signature["b"], "b").select("a", "b", _agreement("of_a", "of_b").alias("agreement"))
    pairs = written(pairs.where(F.col("agreement") >= least), "pairs")

    left = entries.join(ends.where("n > 3"), "bucket").where("doc != low AND doc != high")
    settled = pairs.where(F.col("agreement") >= close).select("a", "b")
    for end in ("low", "high"):
        met = (F.greatest("doc", end) == F.col("a")) & (F.least("doc", end) == F.col("b"))
        left = left.join(settled, met, "left_anti")
    left = written(_placed(left.select("doc", F.col("bucket").alias("component"))).where("size > 1"), "left")
    members = left.join(single.drop("bands"), "doc")
    return pairs.select("a", "b").union(_links(members, left.count(), percent))


def _placed(members: DataFrame) -> DataFrame:
    """Add how many members each member's neighbourhood has."""
    return members.join(members.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component")


def _dealt(members: DataFrame, n: int) -> DataFrame:
    """Deal ``n`` members out in pairs of blocks, and the pairs to tasks of about two blocks at most."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc"), blocks).cast("int")
    pair = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    return (
        members.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("pair", pair)
        .withColumn("inner", F.col("own") == F.col("other"))
        .withColumn("task", F.when(F.col("size") < ALONE, F.pmod("pair", F.lit(n // BLOCK + 1))).otherwise(F.col("pair")))
        .drop("component", "other", "size")
    )


def _links(members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar members of each neighbourhood.

    They are confirmed on ``shingles`` where the members have them, and otherwise rest on signatures.
    """

    def verified(rows: pd.DataFrame) -> pd.DataFrame:
        found = [link for _, pair in rows.groupby("pair") for link in _connect(pair, percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return _dealt(members, n).groupBy("task").applyInPandas(verified, "a long, b long")


@lru_cache
def fewest_matches(n: int, percent: int) -> int:
    """Matches among ``n`` hashes from which a pair may still reach the threshold.

    With every similarity equally likely beforehand, ``m`` matches leave a
    probability of P(Bin(n + 1, threshold) <= m) that the pair reaches it.
    """
    t, below = percent / 100, 0.0
    for m in range(n + 1):
        below += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        if below >= MISS:
            return m
    return n


def _connect(rows: pd.DataFrame, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the similar rows: within one block, or between two."""
    docs, own = rows["doc"].to_numpy(), rows["own"].to_numpy()
    inner = bool(rows["inner"].iloc[0])
    signatures = np.frombuffer(b"".join(rows["signature"]), "<u2").reshape(-1, HASHES)
    confirm = "shingles" in rows
    sizes = rows["shingles"].map(len).to_numpy() if confirm else rows["n_shingles"].to_numpy()
    sets: dict[int, set] = {}
    part = np.arange(len(docs))

    def shingles(i: int) -> set:
        if i not in sets:
            sets[i] = set(rows["shingles"].iloc[i].tolist())
        return sets[i]

    for i in range(1, len(docs)):
        near = np.flatnonzero((part[:i] != part[i]) & (inner | (own[:i] != own[i])))
        small, large = np.minimum(sizes[near], sizes[i]), np.maximum(sizes[near], sizes[i])
        near, seen, matches = near[100 * small >= percent * large], 0, 0
        for n in BATCHES:
            matches = matches + (signatures[near, seen:n] == signatures[i, seen:n]).sum(axis=1)
            alive = matches >= fewest_matches(n, percent)
            near, matches, seen = near[alive], matches[alive], n
        for j in near[np.argsort(-matches, kind="stable")]:
            if part[j] != part[i]:
                common = len(shingles(i) & shingles(j)) if confirm else 0
                if not confirm or 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    part[part == part[j]] = part[i]
                    yield int(docs[i]), int(docs[j])
