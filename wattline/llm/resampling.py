"""Draw documents so that their words are distributed like those of a target.

Words and runs of words are features, hashed into buckets by CRC-32. Each text is read
once, and only the CRC of everything up to the end of each word is kept. The CRC of any
run of words follows from two of these: the earlier one, moved over the length of the
run, cancels out of the later one. Moving is linear over GF(2), so it takes table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.ranking import global_rank
from wattline.sources import workspace

BUCKETS = 10_000
#: Characters read at a time; a longer text stays whole.
CHUNK_CHARS = 4_000_000
#: Keeps digits, letters and everything outside ASCII, and makes the rest a space.
_KEPT = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: What the low byte of a CRC's state adds when the next byte is read: the CRC of one byte, without its first and last inversion.
_BYTE_TABLE = np.array([crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    fewest_words: int = 20,
    buckets: int = BUCKETS,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` for every document.

    Features are all runs of one to ``longest`` words. ``weight`` is the mean gain of a
    document's features, in thousandths: the logarithm of how much more frequent their
    buckets are in ``target``. ``score`` adds Gumbel noise that depends on the seed and
    the key only, so the highest scores are a draw without replacement. ``rank`` counts
    them, smaller keys first among equals, until ``percent`` of the documents with at
    least ``fewest_words`` words are drawn; it is missing for all others.

    Missing texts have no features and weight 0. Repeated rows are drawn separately,
    and a missing key has the noise of an empty one and comes last among equals.
    """
    spark = docs.sparkSession
    folder = workspace.new_run_dir(spark, "features")
    _features(docs, longest, buckets, F.col(key).cast("long"), text).write.parquet(f"{folder}/documents")
    _features(target, longest, buckets, F.lit(None).cast("long"), text).write.parquet(f"{folder}/target")
    found = spark.read.parquet(f"{folder}/documents")
    gains = _gains(_bucket_counts(found, buckets), _bucket_counts(spark.read.parquet(f"{folder}/target"), buckets), buckets)

    @F.pandas_udf("long")
    def weight(features: pd.Series) -> pd.Series:
        return pd.Series([int(gains[np.frombuffer(f, "<u4")].sum()) // (len(f) // 4) if f else 0 for f in features])

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296)))
    long_enough = F.col("n_words") >= fewest_words
    scored = found.select("doc", (F.length("features") / 4).cast("long").alias("n_features"), weight("features").alias("weight"), long_enough.alias("drawable"))
    scored = scored.withColumn("score", F.col("weight") + gumbel)
    ranked = global_rank(scored, [F.desc("drawable"), F.desc("score"), F.asc_nulls_last("doc")])
    drawn = found.where(long_enough).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank").cast("long"))
    return ranked.select(F.col("doc").alias(key), "n_features", "weight", "score", rank.alias("rank"))


def _features(docs: DataFrame, longest: int, buckets: int, key: Column, text: str) -> DataFrame:
    """``doc``, ``n_words`` and the buckets of all ``features`` (little-endian unsigned 32-bit) of every text."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, some in frame.groupby(frame["text"].str.len().cumsum() // CHUNK_CHARS):
                words = [t.encode().lower().translate(_KEPT).split() for t in some["text"]]
                found = [np.concatenate(f) for f in zip(*_split_features(words, longest))]
                yield pd.DataFrame({
                    "doc": some["doc"].astype("Int64").to_numpy(),
                    "n_words": [len(w) for w in words],
                    "features": [(f % buckets).astype("<u4").tobytes() for f in found],
                })

    rows = docs.select(key.alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(read, "doc long, n_words long, features binary")


def _split_features(texts: list[list[bytes]], longest: int) -> Iterator[list[np.ndarray]]:
    """For each length, the CRCs of every text's runs of so many words."""
    counts = np.array([len(t) for t in texts])
    ends = np.cumsum(counts)
    words = [w for t in texts for w in t]
    # Every word follows a space, so one stream holds all texts.
    read = np.fromiter(accumulate(words, lambda crc, w: crc32(w, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    before = _append_space(read[:-1])
    length = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    for n in range(1, longest + 1):
        at = np.arange(max(0, len(words) - n + 1))
        whole = read[at + n] ^ moved(before[at], length[at + n] - length[at] - 1)
        yield [whole[a : max(a, b - n + 1)] for a, b in zip(ends - counts, ends)]


def _append_space(crc: np.ndarray) -> np.ndarray:
    """CRCs after one more space, for all at once."""
    state = ~crc
    return ~(_BYTE_TABLE[(state ^ 32) & 255] ^ (state >> 8))


@lru_cache
def _moves(doublings: int) -> np.ndarray:
    """Tables (4, 256) that move a CRC over 2 ** ``doublings`` bytes, one for each byte of the CRC."""
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    if not doublings:
        return _BYTE_TABLE[values & 255] ^ (values >> 8)
    half = _moves(doublings - 1)
    return _through(half, _through(half, values))


def _through(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][(crc >> 8) & 255] ^ tables[2][(crc >> 16) & 255] ^ tables[3][crc >> 24]


def moved(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """What each CRC contributes to the CRC of a text that goes on for ``n_bytes`` more."""
    crc = crc.copy()
    for bit in range(int(n_bytes.max(initial=0)).bit_length()):
        far = np.flatnonzero((n_bytes >> bit) & 1)
        crc[far] = _through(_moves(bit), crc[far])
    return crc


def _bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket has; one row per bucket reaches Spark's driver."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(buckets, np.int64)
        for frame in frames:
            n += np.bincount(np.frombuffer(b"".join(frame["features"]), "<u4"), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(n), "n": n[n > 0]})

    counts = found.select("features").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counts.collect():
        out[row["bucket"]] = row["n"]
    return out


def _gains(source: np.ndarray, target: np.ndarray, buckets: int) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the source."""
    share = (target + 1.0) * float(source.sum() + buckets) / ((source + 1.0) * float(target.sum() + buckets))
    return np.floor(1000 * np.log(share)).astype(np.int64)
