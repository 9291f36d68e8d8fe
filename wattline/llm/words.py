"""Words and word shingles of a text, as Spark SQL expressions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Moves A-Z to a-z and leaves every other letter alone.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of ``text`` in order, lower-cased; none for a missing text."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), WHITE_SPACE)
    return F.array_remove(found, "")


def shingle_hashes(word_hashes: Column, width: int) -> Column:
    """A 64-bit hash for each run of ``width`` words, from the hashes of the words.

    Fewer words than ``width`` give one hash of the whole sequence, and no
    words give none. Repeats are kept. Pass a column rather than an expression,
    since every shingle reads it ``width`` times.
    """
    n = F.size(word_hashes)
    starts = F.when(n > 0, F.sequence(F.lit(0), F.greatest(n - width, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(word_hashes, i + k) for k in range(width))))
