"""Remove passages that repeat across a corpus, found as runs of lines.

From every line on, and back from every line, the fewest lines with 50 words in all
form a window. A passage of 50 words or more is the union of the windows in it, and
these are the same wherever it stands, so all its lines are found. Shorter passages
of several lines are found as content-defined chunks: a hash over each pair of
neighbouring lines decides where a chunk ends.

Windows and chunks whose hashes occur more than once are compared by a SHA-256
digest of their text; the first copy stays and the lines of the others go.

Everything is built from Spark SQL functions. Arrays of runs are exploded with
``explode_outer``: for ``explode``, Spark adds a filter that works out all arrays again,
once for every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm import columns
from wattline.sources import workspace

#: A chunk ends after one line pair in this many.
LINES_PER_CHUNK = 3
#: Words from which a run of lines counts as a passage.
PASSAGE_WORDS = 50
#: Words that a chunk of several lines needs.
LEAST_WORDS = 10


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``, and ``removed_chunks``: how many lines went.

    The copy with the smallest key stays, and within a document the first one. Single
    lines under 50 words stay, however often they occur, unless they are part of a
    passage. Blank lines go with the line before them. Rows without a key or a text
    are returned as they are, and repeated rows are treated alike. Other columns are
    kept, but for an earlier ``removed_chunks``.

    Only hashes are compared at first, and digests are made where a hash repeats. The
    tables of repeated hashes, digests and first copies are written to the shared
    folder, so that Spark can split the joins with very common ones.
    """
    spark, folder = docs.sparkSession, workspace.new_run_dir(docs.sparkSession, "line-dedup")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key IS NOT NULL AND text IS NOT NULL")
    held = rows.withColumn("lines", F.split("text", r"\n(?=[^\n])")).drop("text")
    runs = _with_runs(held).select("key", F.explode_outer("runs").alias("run")).select("key", "run.*").where("hash IS NOT NULL")
    place = F.struct("key", "at")
    common = runs.groupBy("hash").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high")
    suspects = runs.join(written(common.select("hash"), "hashes"), "hash", "left_semi")
    suspects = suspects.groupBy("key").agg(F.collect_set(F.struct("at", "n")).alias("suspects"))

    def digest(run: Column) -> Column:
        return F.unhex(F.sha2(F.array_join(F.slice("bare", run["at"] + 1, run["n"]), "\n"), 256))

    digested = F.transform("suspects", lambda run: F.struct(run["at"].alias("at"), run["n"].alias("n"), digest(run).alias("digest")))
    repeated = _bare(held).join(suspects, "key").select("key", F.explode_outer(digested).alias("run")).select("key", "run.*")
    repeated = written(repeated, "repeated")
    firsts = written(repeated.groupBy("digest").agg(F.min(place).alias("first")), "firsts")
    extra = repeated.join(firsts, "digest").where(place != F.col("first"))
    overlap = F.when(F.col("first.key") == F.col("key"), F.col("first.at") + F.col("n"))
    extra = extra.withColumn("start", F.greatest("at", overlap)).withColumn("end", F.col("at") + F.col("n") - 1)
    cuts = extra.where("start <= end").groupBy("key").agg(F.collect_set(F.sequence("start", "end")).alias("cuts"))
    cut = held.join(cuts, "key").withColumn("kept", F.array_except(_numbers("lines"), F.flatten("cuts")))
    cut = cut.select(
        F.col("key").alias("_key"),
        F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n").alias("_text"),
        (F.size("lines") - F.size("kept")).alias("_removed"),
    )
    docs = docs.drop("removed_chunks")
    plain = columns.set_aside(docs, key, text)
    return plain.join(cut.dropDuplicates(["_key"]), F.col(key) == F.col("_key"), "left").select(
        *(F.when(F.col("_removed") > 0, F.col("_text")).otherwise(F.col(c)).alias(c) if c == text else c for c in plain.columns),
        F.coalesce("_removed", F.lit(0)).alias("removed_chunks"),
    ).toDF(*docs.columns, "removed_chunks")


def _numbers(lines: str) -> Column:
    return F.sequence(F.lit(0), F.size(lines) - 1)


def _bare(held: DataFrame) -> DataFrame:
    """Add ``bare``: the lines without the blank ones that follow them."""
    return held.withColumn("bare", F.transform("lines", lambda line: F.rtrim(line, F.lit("\n"))))


def _with_runs(held: DataFrame) -> DataFrame:
    """Add ``runs``: first line, number of lines and hash of every window and chunk."""
    rows = _bare(held).withColumn("words", F.transform("bare", _words)).withColumn("hashes", F.transform("bare", lambda x: F.xxhash64(x)))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"))

    def reach(counts: Column) -> Column:
        """How many of the lines it takes to have a passage; null if all are too few."""

        def step(so_far: Column, words: Column) -> Column:
            more = F.struct((so_far["n"] + 1).alias("n"), (so_far["words"] + words).alias("words"))
            return F.when(so_far["words"] >= PASSAGE_WORDS, so_far).otherwise(more)

        return F.aggregate(counts, none, step, lambda x: F.when(x["words"] >= PASSAGE_WORDS, x["n"]))

    def run(at: Column, n: Column) -> Column:
        return F.struct(at.alias("at"), n.alias("n"))

    def back(i: Column) -> Column:
        first = F.greatest(i + 2 - PASSAGE_WORDS, F.lit(1))
        n = reach(F.reverse(F.slice("words", first, i + 2 - first)))
        return run(i + 1 - n, n)

    def ends(i: Column) -> Column:
        """Whether a chunk ends before line ``i``."""
        long = (F.get("words", i - 1) >= PASSAGE_WORDS) | (F.get("words", i) >= PASSAGE_WORDS)
        return (i == 0) | long | (F.pmod(F.xxhash64(F.get("bare", i - 1), F.get("bare", i)), F.lit(LINES_PER_CHUNK)) == 0)

    rows = rows.withColumn("starts", F.filter(_numbers("lines"), ends))
    chunks = F.transform("starts", lambda at, k: run(at, F.coalesce(F.get("starts", k + 1), F.size("lines")) - at))
    enough = F.filter(
        chunks, lambda c: (c["n"] > 1) & (F.aggregate(F.slice("words", c["at"] + 1, c["n"]), F.lit(0), lambda a, b: a + b) >= LEAST_WORDS)
    )
    ahead = F.transform(_numbers("lines"), lambda i: run(i, reach(F.slice("words", i + 1, F.lit(PASSAGE_WORDS)))))
    windows = F.filter(F.concat(ahead, F.transform(_numbers("lines"), back)), lambda w: w["n"].isNotNull())
    found = rows.withColumn("found", F.array_distinct(F.concat(windows, enough)))

    def hashed(hashes: Column) -> Column:
        return F.transform(
            "found", lambda w: F.struct(w["at"].alias("at"), w["n"].alias("n"), F.xxhash64(F.slice(hashes, w["at"] + 1, w["n"])).alias("hash"))
        )

    return found.withColumn("runs", F.get(F.transform(F.array("hashes"), hashed), F.lit(0)))


def _words(line: Column) -> Column:
    """Words between single spaces, quickly."""
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
