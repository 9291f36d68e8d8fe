"""Corpus jobs over a folder of tables.

Each job applies one operator, with its production settings, to a whole table
and returns a digest of what the operator made: ids, counts and checksums in
place of texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (
    fingerprints,
    html_text,
    language,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    phrases,
    pieces,
    resampling,
    substrings,
    token_store,
    tokens,
    vector_search,
)
from wattline.sources import workspace
from wattline.sources.tables import read_table


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare it with both the copy and the next document."""
    return fingerprints.compare_with_next(read_table(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages that other documents have as well: every document's remaining text, and how many chunks went."""
    cleaned = line_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_chunks", F.char_length("text").alias("n_chars"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that have at least 85% of their three-word shingles in common."""
    return near_duplicates.groups(read_table(spark, tables_dir, "documents"), width=3, percent=85)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2,048: one row per piece, with its place and checksum."""
    pieces = packing.cut(read_table(spark, tables_dir, "documents"), tokens.default_tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and read them back: one row per document, with its place and checksum."""
    folder = workspace.new_run_dir(spark, "token-ids")
    token_store.write(read_table(spark, tables_dir, "documents"), folder, tokens.default_tokenizer())
    return token_store.read(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that has not seen a third of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages", "found.shares")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document: counts by kind, a digest of the patterns' spans, and all spans."""
    found = personal_data.report(read_table(spark, tables_dir, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_term")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by inner product of whole-number components, to every fiftieth vector."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").where(usable).select("vec_id", scaled.alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into pieces and decode it again: number and checksum of its ids, and whether the text came back."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", pieces.encode_checked(F.col("text"), pieces.default_model()).alias("found"))
    n_pieces = (F.length("found.ids") / 4).cast("long")
    return found.select("doc_id", n_pieces.alias("n_pieces"), F.crc32("found.ids").alias("ids_crc32"), "found.restored")


def remove_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every run of 13 words that an earlier document has too: words before, words removed, and a digest of the rest."""
    cleaned = substrings.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents so that their words are distributed like the benchmark's."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
