"""Language identification by multilingual mixture inference.

A text is a mixture: each of its letters, seen with its two neighbours, comes from
one of the learned languages or from noise. Expectation-maximisation finds the
proportions that make the text likeliest. Languages then join the text's language
set, largest first, as long as each raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.batches import small_batches

UNKNOWN = "und"
#: Texts of each language that the model learns from, at most about.
TRAINING_TEXTS = 4_000
#: Letter triples are counted in so many buckets.
BUCKETS = 1 << 16
SMOOTHING = 0.05
#: What a further language must add to the log-likelihood, times the logarithm of the text's letters.
PENALTY = 3.0
#: Languages below this share are not tried.
LEAST_SHARE = 0.02
ROUNDS = 25
_FOUND = "lang string, score double, noise double, languages array<string>, shares array<double>"


@dataclass
class Model:
    """Learned languages, and the probability of each letter triple in each of them and, last, in noise."""

    languages: list[str]
    chances: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def triples(text: str) -> np.ndarray:
    """Bucket of each letter with its neighbours; whatever is no letter counts as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    codes = np.where(_letters()[codes], codes, 0)
    around = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    mixed = around[:-2] * np.uint32(0x9E3779B1) ^ codes.astype(np.uint32) * np.uint32(0x85EBCA6B) ^ around[2:] * np.uint32(0xC2B2AE35)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(16))[codes > 0]


def train(docs: DataFrame, text: str = "text", lang: str = "lang", texts: int = TRAINING_TEXTS) -> Model:
    """Learn from labelled rows, about ``texts`` of each language, drawn by a hash of the text.

    Rows without text or label teach nothing. At most one count for each language
    and bucket reaches Spark's driver.
    """

    def counts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for part in parts:
            for label, t in zip(part["lang"], part["text"]):
                own = totals.setdefault(label, np.zeros(BUCKETS, np.int64))
                own += np.bincount(triples(t), minlength=BUCKETS)
        for label, own in totals.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": label, "bucket": seen, "n": own[seen]})

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    there = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(there)
    if not languages:
        return Model([], np.full((BUCKETS, 1), 1 / BUCKETS))
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, texts / there[k]))), F.col("lang"))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    found = drawn.mapInPandas(counts, "lang string, bucket int, n long")
    with small_batches(docs.sparkSession):
        found = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    table = np.full((BUCKETS, len(languages) + 1), SMOOTHING)
    column = np.array([languages.index(x) for x in found["lang"].to_pylist()], dtype=int)
    table[found["bucket"].to_numpy(), column] += found["n"].to_numpy()
    return Model(languages, (table / table.sum(axis=0)).astype(np.float32))


def mixture(chances: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions that make the letters likeliest, and their log-likelihood, by expectation-maximisation."""
    shares = np.full(chances.shape[1], 1 / chances.shape[1], np.float32)
    for _ in range(ROUNDS if len(shares) > 1 else 0):
        new = ((1 / (chances @ shares)) @ chances) * shares / len(chances)
        done = np.abs(new - shares).max() < 1e-3
        shares = new
        if done:
            break
    return shares, float(np.log(chances @ shares).sum())


def infer(text: str | None, model: Model) -> tuple[str, float, float, list[str], list[float]]:
    """Main language, its score, the share of noise, and the language set with its shares."""
    found = triples(text) if text else np.zeros(0, int)
    if not len(found) or not model.languages:
        return UNKNOWN, 0.0, 0.0, [], []
    chances = model.chances[found]
    shares, _ = mixture(chances)
    order = np.argsort(-shares[:-1], kind="stable")
    alone = np.log(chances[:, :-1]).sum(axis=0, dtype=float)
    chosen, weights, best = order[:1], np.ones(1), alone[order[0]]
    for n in range(2, 1 + int((shares[:-1] >= LEAST_SHARE).sum())):
        mixed, likelihood = mixture(chances[:, order[:n]])
        if likelihood - best <= PENALTY * np.log(len(found) + 1):
            break
        chosen, weights, best = order[:n], mixed, likelihood
    main = int(np.argmax(weights))
    certain = 1 / np.exp(np.minimum(alone - alone[chosen[main]], 50)).sum() if len(chosen) == 1 else 1.0
    score = float(np.clip(weights[main] * certain * (1 - shares[-1]), 0, 1))
    return model.languages[chosen[main]], score, float(shares[-1]), [model.languages[i] for i in chosen], weights.astype(float).tolist()


def identify(text: Column, model: Model) -> Column:
    """``lang``, ``score`` (0 to 1), ``noise``, ``languages`` and ``shares`` of each whole text.

    ``lang`` is the language with the largest share, or ``und`` for a missing text, a
    text without letters, or a model without languages.
    """

    @F.pandas_udf(_FOUND)
    def inferred(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([infer(t, model) for t in texts], columns=[c.split()[0] for c in _FOUND.split(", ")])

    return inferred(text)
