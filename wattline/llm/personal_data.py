"""Personal data: patterns, and words that disclose it by the company they keep.

E-mail and IP addresses, payment cards and phone numbers are found by pattern. A
removed address can still be given away by the words around it, so the corpus is
asked how strongly each word near a value points to that value: the information
that the word gives about the value, as a share of the value's own information
content. Words above a disclosure threshold are marked as well, in the texts that
hold the value. All counts are of different texts, so copies of a text change nothing.

Everything is built from Spark SQL functions. Positions count code points, and ends
are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattline.llm import columns
from wattline.sources import workspace

#: Share of a value's information content from which a word discloses it.
DISCLOSURE = 0.8
#: Different surroundings in which a word must meet a value before it can count.
SUPPORT = 3
#: Characters before and after a value that are its surroundings.
NEARBY = 80
KINDS = ("email", "ip", "card", "phone")
#: What is left in place of each kind.
REPLACEMENTS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}
#: Patterns of the four kinds. Possessive repeats and the start conditions only keep long runs from being tried again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What every text with a valid value has somewhere: an address with a dot, four joined numbers, or enough digits.
HOLDS_VALUE = (
    r"(?=[0-9@+])(?:(?<=[A-Za-z0-9._%+-])@[A-Za-z0-9-]++\.[A-Za-z0-9-]|[0-9]\.[0-9]++\.[0-9]++\.[0-9]"
    r"|[0-9](?:[\x20-]?[0-9]){11}|\+[0-9](?:[\x20().-]*+[0-9]){8})"
)
WORD = r"\p{L}{4,}+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double, less 9 above 9."""
    digits = F.reverse(F.split(_digits(value), ""))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    """The conditions beside the pattern."""
    n = F.length(_digits(value))
    return (
        F.when(kind == "ip", F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255))
        .when(kind == "card", n.between(12, 19) & _luhn(value))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(F.lit(True))
    )


def _matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``id``, ``kind``, ``value``, ``start`` and ``end`` of each pattern's non-overlapping matches in ``text``.

    What stands between the matches gives their places: a running sum of lengths.
    """
    found = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("values"),
            F.transform(F.split("text", pattern, -1), lambda gap: F.char_length(gap)).alias("gaps"),
        )
        for kind, pattern in patterns.items()
    ]
    each = texts.select("id", F.explode(F.array(*found)).alias("m")).where(F.size("m.values") > 0)
    each = each.select("id", "m.kind", F.posexplode(F.arrays_zip("m.values", "m.gaps")).alias("n", "m"))
    each = each.select("id", "kind", "n", F.col("m.values").alias("value"), F.col("m.gaps").alias("gap")).where("value IS NOT NULL")
    so_far = Window.partitionBy("id", "kind").orderBy("n")
    end = F.sum(F.col("gap") + F.char_length("value")).over(so_far)
    return each.withColumn("end", end).withColumn("start", F.col("end") - F.char_length("value")).drop("n", "gap")


def find(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The texts' ids, and the spans found in them.

    The first table is ``docs`` with ``text_id``, a digest of the text: equal texts are
    searched once. The second has ``id``, ``kind`` (also ``term``), ``value``, ``start``
    and ``end``. Missing texts count as empty.
    """
    spark = docs.sparkSession
    known = docs.withColumn("text_id", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    texts = known.where(F.col(text).rlike(HOLDS_VALUE)).select(F.col("text_id").alias("id"), F.col(text).alias("text"))
    texts = texts.groupBy("id").agg(F.first("text").alias("text"))
    folder = workspace.new_run_dir(spark, "personal-data")
    base = _matches(texts, PATTERNS).where(_valid(F.col("kind"), F.col("value")))
    base.write.parquet(f"{folder}/patterns")
    base = spark.read.parquet(f"{folder}/patterns")
    return known, base.unionByName(_disclosing(known.select("text_id", F.col(text).alias("text")), texts, base))


def _disclosing(corpus: DataFrame, texts: DataFrame, base: DataFrame) -> DataFrame:
    """Spans of the words that disclose a value found in the same text."""
    held = base.join(texts, "id")
    before = F.substring("text", F.greatest(F.col("start") + 1 - NEARBY, F.lit(1)).cast("int"), F.least(F.col("start"), F.lit(NEARBY)).cast("int"))
    after = F.substring("text", (F.col("end") + 1).cast("int"), F.lit(NEARBY))
    around = held.select("kind", "value", "id", F.concat(before, F.lit(" "), after).alias("around"))
    around = around.withColumn("setting", F.xxhash64("around"))
    settings = F.count_distinct("setting").alias("settings")
    values = around.groupBy("kind", "value").agg(F.count_distinct("id").alias("n_value"), settings)
    values = values.where(F.col("settings") >= SUPPORT).drop("settings")
    words = around.select("kind", "value", "id", "setting", F.explode(F.array_distinct(_words("around"))).alias("word"))
    together = words.groupBy("kind", "value", "word").agg(F.count_distinct("id").alias("n_both"), settings)
    together = together.where(F.col("settings") >= SUPPORT).drop("settings")
    different = corpus.groupBy("text_id").agg(F.first("text").alias("text"))
    seen = different.select(F.explode(F.transform(F.array_distinct(_words("text")), lambda w: F.xxhash64(w))).alias("hash"))
    seen = seen.groupBy("hash").agg(F.count(F.lit(1)).alias("n_word"))
    total = F.lit(float(max(corpus.select("text_id").distinct().count(), 2)))
    own = F.log(F.greatest(total / F.col("n_value"), F.lit(1.0001)))
    given = F.log(total * F.col("n_both") / (F.col("n_word") * F.col("n_value")))
    telling = together.join(values, ["kind", "value"]).join(seen, F.xxhash64("word") == F.col("hash")).where(given >= DISCLOSURE * own)
    hits = base.join(telling.select("kind", "value", "word"), ["kind", "value"]).select("id", "word").distinct()
    places = _matches(texts.join(hits.select("id").distinct(), "id", "left_semi"), {"term": WORD})
    places = places.join(hits.withColumnRenamed("id", "_id"), (F.col("id") == F.col("_id")) & (F.lower("value") == F.col("word")))
    return places.select(*base.columns)


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: counts of the four kinds, and all spans as text.

    ``base_spans`` and ``spans`` list ``kind:start:end`` in order of the start, the first
    without the disclosing words. Repeated rows are treated alike.
    """
    known, spans = find(docs, text)
    kinds = F.array(*(F.lit(k) for k in (*KINDS, "term")))
    item = F.struct("start", F.array_position(kinds, F.col("kind")).alias("rank"), "end", "kind")
    listed = spans.groupBy("id").agg(
        F.array_sort(F.collect_list(item)).alias("items"), *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in (*KINDS, "term"))
    )

    def text_of(items: Column) -> Column:
        parts = F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.coalesce(F.array_join(parts, ","), F.lit(""))

    rows = known.select(key, "text_id").join(listed, F.col("text_id") == F.col("id"), "left")
    return rows.select(
        key,
        *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in KINDS),
        text_of(F.filter("items", lambda s: s["kind"] != "term")).alias("base_spans"),
        text_of(F.col("items")).alias("spans"),
        F.coalesce("n_term", F.lit(0)).alias("n_term"),
    )


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a general name such as ``[EMAIL]`` in place of each span; overlapping spans give one.

    Other columns are returned as they are, whatever their names. Only texts that may
    hold a value are moved to meet their spans; the others stay where they are.
    """
    plain = columns.set_aside(docs, text)
    known, spans = find(plain, text)
    so_far = Window.partitionBy("id").orderBy("start", "end", "kind")
    reach = F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("opens", F.coalesce(F.col("start") >= reach, F.lit(True)).cast("int"))
    spans = spans.withColumn("run", F.sum("opens").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    runs = spans.groupBy("id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", F.struct("start", "end", "kind")).alias("kind")
    )
    cuts = runs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("_cuts"))
    names = F.create_map(*(F.lit(x) for pair in REPLACEMENTS.items() for x in pair))
    source = F.col(text)

    def piece(cut: Column, i: Column) -> Column:
        begin = F.when(i == 0, F.lit(0)).otherwise(F.get("_cuts", i - 1)["end"])
        return F.concat(F.substring(source, (begin + 1).cast("int"), (cut["start"] - begin).cast("int")), names[cut["kind"]])

    rest = F.substring(source, (F.element_at("_cuts", -1)["end"] + 1).cast("int"), F.char_length(source))
    clean = F.when(F.col("_cuts").isNull(), source).otherwise(F.concat(F.array_join(F.transform("_cuts", piece), ""), rest))
    holds_value = F.coalesce(source.rlike(HOLDS_VALUE), F.lit(False))
    joined = known.where(holds_value).join(cuts.withColumnRenamed("id", "_id"), F.col("text_id") == F.col("_id"), "left")
    changed = joined.select(*(clean.alias(c) if c == text else c for c in plain.columns))
    return changed.union(plain.where(~holds_value)).toDF(*docs.columns)
