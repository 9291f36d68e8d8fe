"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

Documents are written in ascending key order, in blocks of about a million ids.
Each block ranks the ids that it holds by frequency and stores the ranks, so the
commonest 256 ids take one byte each. Lengths (1 to 4 bytes) stand apart in
control bytes, four ids to a byte, which lets numpy decode a whole block with
table lookups. A block carries its own table of ids, so it can be read alone and
the text is encoded in a single pass.

A block is one row of a Parquet table, which Spark writes to and reads from any
store that the cluster shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattline.llm import tokens

BLOCK_TOKENS = 1 << 20
_BLOCK = (
    "shard int, block int, first_token long, n_ids long, keys array<long>, lengths array<long>, "
    "id_table binary, control binary, data binary"
)
#: The four codes (bytes less one) in each control byte.
CODES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ``ranks``."""
    ranks = ranks.astype("<u4")
    codes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    quads[: len(ranks)] = codes
    control = quads.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= codes[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that :func:`encode_ranks` wrote."""
    codes = CODES[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    ranks = np.zeros((n, 4), np.uint8)
    ranks[np.arange(4) <= codes[:, None]] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").reshape(-1)


def write(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int | None = 2,
    key: str = "doc_id",
    text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Write the ids of every whole text to ``folder``, in ascending order of ``key``.

    ``end_id`` closes each document. A missing text counts as empty, rows without
    a key come first, and rows with equal keys follow in the order of their texts.
    """

    def blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tokens.encoder(tokenizer)
        end = b"" if end_id is None else end_id.to_bytes(4, "little")
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        keys, found, size = [], [], 0
        for part in parts:
            for k, t in zip(part["key"], part["text"]):
                found.append(encoder.ids(t) + end)
                keys.append(None if pd.isna(k) else int(k))
                size += len(found[-1]) // 4
                if size >= block_tokens:
                    yield _block_row(shard, block, first, keys, found)
                    block, first = block + 1, first + size
                    keys, found, size = [], [], 0
        if keys:
            yield _block_row(shard, block, first, keys, found)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInPandas(blocks, _BLOCK).write.parquet(folder)


def _block_row(shard: int, block: int, first: int, keys: list, found: list[bytes]) -> pd.DataFrame:
    ids = np.frombuffer(b"".join(found), "<u4")
    counts = np.bincount(ids)
    table = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[table] = np.arange(len(table))
    control, data = encode_ranks(rank[ids])
    lengths = [len(x) // 4 for x in found]
    row = (shard, block, first, len(ids), keys, lengths, table.astype("<u4").tobytes(), control, data)
    return pd.DataFrame([row], columns=[c.split()[0] for c in _BLOCK.split(", ")])


def read(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Read the files back: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Only the number of ids
    in each file is gathered to find where files start.
    """

    def documents(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for b in part.itertuples():
                ranks = decode_ranks(b.control, b.data, b.n_ids)
                ids = np.frombuffer(b.id_table, "<u4")[ranks]
                ends = np.cumsum(b.lengths, dtype=np.int64)
                starts = ends - b.lengths
                yield pd.DataFrame({
                    key: pd.array(b.keys, "Int64"),
                    "start": b.before + b.first_token + starts,
                    "n_tokens": b.lengths,
                    "ids": [ids[i:j].tobytes() for i, j in zip(starts, ends)],
                })

    blocks = spark.read.schema(_BLOCK).parquet(folder)
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        blocks.groupBy("shard")
        .agg(F.sum("n_ids").alias("n_shard"))
        .select("shard", F.coalesce(F.sum("n_shard").over(order), F.lit(0)).alias("before"))
    )
    return blocks.join(F.broadcast(before), "shard").mapInPandas(
        documents, f"`{key}` long, start long, n_tokens long, ids binary"
    )
