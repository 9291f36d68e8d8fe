"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that its predecessor
kept. Between stages the documents are written as Parquet and read back, so a lost
executor never sends a stage back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import columns, language, line_dedup, near_duplicates, packing, personal_data, tokens
from wattline.llm.batches import small_batches
from wattline.sources import workspace
from wattline.sources.tables import read_table

#: Texts of which noise explains more than this are in none of the learned languages.
MOST_NOISE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters, missing texts, and those in none of the languages that labels name.

    The kept documents are written here, where small batches go to the Python workers.
    These outlive the stage, and would keep the memory of large ones from the next.
    """
    model = language.train(docs)
    found = columns.set_aside(docs, "text").withColumn("_found", language.identify(F.col("text"), model))
    known = (F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.noise") <= MOST_NOISE)
    kept, folder = found.where(known if model.languages else F.lit(True)).drop("_found"), workspace.new_run_dir(spark, "languages")
    with small_batches(spark):
        kept.write.parquet(folder)
    return spark.read.parquet(folder).toDF(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    plain = columns.set_aside(docs, "doc_id", "text")
    cleaned = line_dedup.remove_repeats(plain).where("removed_chunks = 0 OR trim(text) != ''")
    return _measured(cleaned.select(plain.columns).toDF(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    others = near_duplicates.groups(docs).where("NOT kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a general name in place of personal data and of words that give it away."""
    return _measured(personal_data.sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences: one row per piece, with its place and checksum."""
    pieces = packing.cut(docs, tokens.default_tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs, folder = read_table(spark, tables_dir, "documents"), workspace.new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
