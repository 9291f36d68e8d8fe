"""Remove passages that an earlier document has as well, found with one compressed index per shard.

A passage is a window of consecutive words, and equal windows must meet in one shard.
Every window therefore goes by its anchor: the ``ANCHOR`` words in it with the smallest
hash. Neighbouring windows mostly agree on theirs and travel together, as one segment.

1. Documents report their anchors and learn which of them other documents have too.
2. Only segments with such anchors travel. Each shard indexes its segments (``fm_index``)
   and searches all their windows backwards; the range of suffixes found for a window
   names the first document that has it.
3. The spans found go back to their documents.

What several documents of one task share travels once, with the first of them. A passage
that a third of all documents share costs a shard one segment a task, not one a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.fm_index import FMIndex
from wattline.sources import workspace

#: Words that pick the shard of a window.
ANCHOR = 4
#: Characters of input for each shard.
SHARD_CHARS = 8_000_000
#: Characters of documents that are looked at together; a longer text stays whole.
CHUNK_CHARS = 4_000_000
_SPAN = ["doc", "mark", "first", "last"]


def remove_repeats(docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words, joined by spaces) for every row.

    A word goes when a window of ``window`` words around it also starts in a document
    with a smaller key. Windows are judged on the whole input. Words are runs of
    characters other than ASCII white space. Missing texts have no words, and shorter
    ones no window. Rows that share a key never remove each other's words, and rows
    without a key neither lose words nor count as earlier documents.
    """
    spark = docs.sparkSession
    folder = workspace.new_run_dir(spark, "repeated-passages")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shards = (rows.agg(F.sum(F.char_length("text"))).first()[0] or 0) // SHARD_CHARS + 1

    def anchors(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in _chunks(parts):
            yield _anchors_by_shard(_segments(some, window), shards)

    def segments(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in _chunks(parts):
            yield _texts_by_shard(_segments(some, window), some["anchors"], shards)

    def spans(packed: pd.DataFrame) -> pd.DataFrame:
        return _repeated_spans(packed, window)

    keyed = rows.where("doc IS NOT NULL")
    asked = keyed.mapInPandas(anchors, "shard long, known boolean, doc binary, anchor binary")
    shared = written(asked.groupBy("shard").applyInPandas(_shared_anchors, "doc long, anchor long"), "anchors")
    shared = shared.groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))
    sent = keyed.join(shared, "doc").withColumn("mark", F.crc32("text"))
    sent = sent.mapInPandas(segments, "shard long, texts binary, doc binary, mark binary, first binary, last binary")
    found = written(sent.groupBy("shard").applyInPandas(spans, "doc long, mark long, first long, last long"), "spans")
    found = found.groupBy("doc", "mark").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    cut = rows.withColumn("mark", F.crc32("text")).join(found, ["doc", "mark"], "left")
    return cut.select(F.col("doc").alias(key), _without(F.col("text"), F.col("spans")).alias("cut")).select(key, "cut.*")


def _without(text: Column, spans: Column) -> Column:
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for t, first, last in zip(texts, firsts, lasts):
            words = t.encode().split()
            n = len(words)
            if first is not None:
                change = np.bincount(first, minlength=n + 1) - np.bincount(last, minlength=n + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:n]) == 0).tolist()]
            rows.append((n, n - len(words), b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return cut(text, spans["first"], spans["last"])


def _chunks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents in groups of about ``CHUNK_CHARS`` characters, by ascending key."""
    for part in parts:
        part = part.sort_values("doc", kind="stable", ignore_index=True)
        for _, some in part.groupby(part["text"].str.len().cumsum() // CHUNK_CHARS):
            yield some.reset_index(drop=True)


@dataclass
class _Segments:
    """Runs of windows with one anchor: words ``first`` to ``last`` (exclusive) of row ``row``."""

    docs: pd.DataFrame
    words: list[bytes]
    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    #: Number of each row's first word.
    begin: np.ndarray


def _segments(docs: pd.DataFrame, window: int) -> _Segments:
    each = [text.encode().split() for text in docs["text"]]
    words = list(chain.from_iterable(each))
    counts = np.fromiter(map(len, each), np.int64, len(each))
    ends = np.cumsum(counts)
    width, n = min(ANCHOR, window), max(0, len(words) - window + 1)
    row = np.repeat(np.arange(len(each)), counts)[:n]
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)]
    runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    runs = (runs ^ (runs >> np.uint64(32))) >> np.uint64(1)
    anchor = runs[:n].copy()
    for i in range(1, window - width + 1):
        np.minimum(anchor, runs[i : i + n], out=anchor)
    at = np.flatnonzero(np.arange(n) + window <= ends[row])
    new = np.ones(len(at), bool)
    new[1:] = (anchor[at[1:]] != anchor[at[:-1]]) | (at[1:] != at[:-1] + 1)
    new = np.flatnonzero(new)
    first = at[new]
    last = first + np.diff(np.append(new, len(at))) + window - 1
    return _Segments(docs, words, row[first], first, last, anchor[first].astype(np.int64), ends - counts)


def _anchors_by_shard(found: _Segments, shards: int) -> pd.DataFrame:
    """Each anchor with its first document, for its shard; documents that share it here need not ask."""
    pairs = pd.DataFrame({"anchor": found.anchor, "doc": found.docs["doc"].to_numpy()[found.row]}).drop_duplicates()
    repeated = pairs["anchor"].duplicated(keep=False)
    asking = pairs[~pairs["anchor"].duplicated()]
    rows = [(int(shard), False, *_pack(some[["doc", "anchor"]].sort_values("anchor"))) for shard, some in asking.groupby(asking["anchor"] % shards)]
    if repeated.any():
        known = pairs.loc[repeated, ["doc", "anchor"]]
        rows.append((int(known["doc"].iloc[0]) % shards, True, *_pack(known)))
    return pd.DataFrame(rows, columns=["shard", "known", "doc", "anchor"])


def _shared_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """Anchors of one shard that several documents have."""
    found = pd.concat([_unpack(r, ["doc", "anchor"]).assign(known=r.known) for r in rows.itertuples()])
    asking = found[~found["known"]]
    return pd.concat([found[found["known"]], asking[asking["anchor"].duplicated(keep=False)]])[["doc", "anchor"]]


def _texts_by_shard(found: _Segments, wanted: pd.Series, shards: int) -> pd.DataFrame:
    """The wanted segments for their shards, and spans that are known to repeat among these documents."""
    pairs = [np.asarray(anchors, np.int64) for anchors in wanted]
    rows = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
    sent = pd.DataFrame({"row": found.row, "anchor": found.anchor, "first": found.first, "last": found.last})
    sent = sent.merge(pd.DataFrame({"row": rows, "anchor": np.concatenate(pairs)}), on=["row", "anchor"])
    sent["text"] = [b" ".join(found.words[a:b]) for a, b in zip(sent["first"].tolist(), sent["last"].tolist())]
    row = sent["row"].to_numpy()
    for column in ("doc", "mark"):
        sent[column] = found.docs[column].to_numpy()[row]
    sent[["first", "last"]] -= found.begin[row][:, None]
    known = sent["doc"] > sent.groupby("text")["doc"].transform("min")
    new = sent[~known]
    out = [
        (int(shard), zstandard.compress(b"\n".join(some["text"])), *_pack(some[_SPAN]))
        for shard, some in new.groupby(new["anchor"] % shards)
    ]
    if known.any():
        out.append((int(sent["doc"].iloc[0]) % shards, None, *_pack(sent.loc[known, _SPAN])))
    return pd.DataFrame(out, columns=["shard", "texts", *_SPAN])


def _repeated_spans(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Spans of one shard whose windows all start in earlier documents too."""
    found = [_unpack(r, _SPAN) for r in rows[rows["texts"].isna()].itertuples()]
    asking = rows[rows["texts"].notna()]
    if len(asking):
        texts = chain.from_iterable(zstandard.decompress(t).split(b"\n") for t in asking["texts"])
        sent = pd.concat([_unpack(r, _SPAN) for r in asking.itertuples()], ignore_index=True)
        sent["segment"], distinct = pd.factorize(np.array(list(texts), dtype=object))
        first_doc = sent.groupby("segment")["doc"].min().to_numpy()
        later = sent["doc"] > first_doc[sent["segment"]]
        inner = sent[~later].drop(columns="last").merge(_repeated_windows(distinct, first_doc, window), on="segment")
        inner["first"] += inner["at"]
        found += [sent[later], inner.assign(last=inner["first"] + inner["length"])]
    return _merged(pd.concat(found)[_SPAN])


def _repeated_windows(distinct: np.ndarray, first_doc: np.ndarray, window: int) -> pd.DataFrame:
    """Where words of each segment (``at``, ``length``) stand in windows that an earlier document has."""
    words = (b"\n " + b" \n ".join(distinct) + b" \n").split(b" ")
    text = pd.factorize(np.array(words, dtype=object))[0]
    ends = np.flatnonzero(text == 0)
    segment = np.repeat(np.arange(-1, len(distinct)), np.diff(ends, prepend=-1))
    begin = ends[:-1] + 1
    at = np.flatnonzero(np.arange(len(text)) + window <= ends[segment + 1])
    at = at[text[at] > 0]
    index = FMIndex(text)
    low, high = index.ranges(at, window)
    owner = first_doc[segment[at]]
    shared = np.flatnonzero(high - low > 1)
    starts, one, back = np.unique(low[shared], return_index=True, return_inverse=True)
    docs = np.append(first_doc[segment[index.order]], 0)
    if len(starts):
        edges = np.column_stack([starts, high[shared][one]]).ravel()
        earliest = np.minimum.reduceat(docs, edges)[::2][back]
        at = at[shared[earliest < owner[shared]]]
    else:
        at = at[:0]
    new = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    first = at[new]
    length = np.diff(np.append(new, len(at))) + window - 1
    of = segment[first]
    return pd.DataFrame({"segment": of, "at": first - begin[of], "length": length})


def _merged(spans: pd.DataFrame) -> pd.DataFrame:
    """Overlapping or touching spans of a document as one."""
    spans = spans.sort_values(["doc", "mark", "first"], ignore_index=True)
    by = [spans["doc"], spans["mark"]]
    reach = spans.groupby(["doc", "mark"])["last"].cummax().groupby(by).shift(fill_value=-1)
    run = (spans["first"] > reach).cumsum()
    return spans.groupby(run).agg(doc=("doc", "first"), mark=("mark", "first"), first=("first", "first"), last=("last", "max"))


def _pack(columns: pd.DataFrame) -> list[bytes]:
    """Each column as compressed differences from row to row."""
    return [zstandard.compress(np.diff(columns[c].to_numpy(np.int64), prepend=0).tobytes()) for c in columns]


def _unpack(row: tuple, columns: list[str]) -> pd.DataFrame:
    values = [np.frombuffer(zstandard.decompress(getattr(row, c)), np.int64) for c in columns]
    return pd.DataFrame({c: np.cumsum(v) for c, v in zip(columns, values)})
