"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range, so a document of twice the length keeps twice the hashes. Fingerprints
of any two documents can therefore be compared, however unequal in length, and
the fingerprint of a union is the merge of its parts' fingerprints. A text
whose hashes all lie above the threshold keeps its smallest one, which merges
just as well.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattline.llm import slices, words

#: One hash in this many is kept.
SCALE = 8
SHINGLE_WORDS = 5


def with_fingerprint(
    df: DataFrame, text: str, name: str, scale: int = SCALE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``name``: the sorted distinct retained hashes of the column ``text``.

    A missing text counts as empty, and a text without words has an empty
    fingerprint. Equal texts have equal fingerprints.
    """
    below = F.lit(-(2**63) + 2**64 // scale)
    hashes, kept = f"_{name}_hashes", f"_{name}_kept"
    return (
        df.withColumn(hashes, F.transform(words.words(F.col(text)), lambda w: F.xxhash64(w)))
        .withColumn(hashes, words.shingle_hashes(F.col(hashes), width))
        .withColumn(kept, F.filter(hashes, lambda h: h < below))
        .withColumn(
            name,
            F.when(F.size(kept) > 0, F.array_sort(F.array_distinct(kept)))
            .when(F.size(hashes) > 0, F.array(F.array_min(hashes)))
            .otherwise(F.col(kept)),
        )
        .drop(hashes, kept)
    )


def merge(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The fingerprint of two texts' shingles taken together."""
    both = F.array_sort(F.array_union(a, b))
    kept = F.filter(both, lambda h: h < F.lit(-(2**63) + 2**64 // scale))
    return F.when(F.size(kept) > 0, kept).otherwise(F.slice(both, 1, 1))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0 to 1.

    Two texts without words resemble each other fully.
    """
    common = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - common
    return F.when(either == 0, F.lit(1.0)).otherwise(common / either)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second one has, 0 to 1."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(fingerprint: Column) -> Column:
    """The retained hashes in ascending order, 16 hexadecimal digits each."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare each document's fingerprint with its successor's and with an edited copy's.

    Documents follow each other in descending ``key``, and the first follows the
    last. The edited copy replaces the last half of a text (rounded down) by as
    many leading characters of the next one, or by all of it if it is shorter.
    Rows with equal keys follow in the order of their texts, rows without a key
    come last, and a missing text counts as empty. A lone document follows itself.

    The table is dealt into slices of neighbouring keys. Each slice also gets
    the first row of the next one, so one shuffle brings every document
    together with its successor.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    dealt = slices.with_follower(rows, "key")
    dealt = with_fingerprint(dealt.repartition("slice"), "text", "sketch")
    order = Window.partitionBy("slice").orderBy("borrowed", F.col("key").desc_nulls_last(), "text")
    n = F.char_length("text")
    compared = (
        dealt.withColumn("next_text", F.lead("text").over(order))
        .withColumn("next_sketch", F.lead("sketch").over(order))
        .where(~F.col("borrowed"))
        .withColumn("n_chars", n.cast("long"))
        .withColumn("half", F.floor(n / 2).cast("int"))
        .withColumn(
            "edited",
            F.concat(F.substring("text", F.lit(1), n - F.col("half")), F.substring("next_text", F.lit(1), F.col("half"))),
        )
    )
    compared = with_fingerprint(compared, "edited", "edited_sketch")
    a, b, c = F.col("sketch"), F.col("edited_sketch"), F.col("next_sketch")
    return compared.select(
        F.col("key").alias(key),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(a).alias("fingerprint"),
        as_text(b).alias("edited_fingerprint"),
        resemblance(a, b).alias("near_edited"),
        resemblance(a, c).alias("near_next"),
        containment(a, b).alias("contained_in_edited"),
        containment(a, c).alias("contained_in_next"),
    )
