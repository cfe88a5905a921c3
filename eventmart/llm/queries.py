"""The corpus operators applied to whole table folders, with production settings.

Every function takes ``(spark, data_dir)``, the folder with one Parquet table per name, and
returns a DataFrame that covers the whole table.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventmart.llm import boilerplate, extract, language, minhash, mixing, neighbours, packing, periods, substrings, \
    warc, winnow
from eventmart.llm.storage import stored
from eventmart.sources.workspace import scratch_path


@F.arrow_udf(StringType())
def _word_digest(text: pa.Array) -> pa.Array:
    """SHA-256 of the words of each text joined by single spaces; null counts as empty."""
    return pa.array([hashlib.sha256(b" ".join((t or b"").split())).hexdigest()
                     for t in text.cast(pa.binary()).to_pylist()], pa.string())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeated 35-word passages, digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return substrings.remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", _word_digest("text").alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the smallest document id of its group of near-duplicates."""
    return minhash.near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document: its tokens and its place in a sequence of 1,024 tokens."""
    return packing.pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: predicted language and score, and whether it was held out of training.

    A third of the documents, by a checksum of their ids, never reaches the model.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit(*language.training_rows(documents.where(~held_out)))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             language.predicted(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def mixing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its topic and tokens, its chance to stay in the mixture, and the draw."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    described = stored(mixing.with_topic(documents).select("doc_id", "source", "lang", "topic", "tokens"), "topics")
    return mixing.mixed(described)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: size, digest and kind of its archive record, as read back from the archives."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    index = stored(warc.write_archives(pages, scratch_path(spark, "archives")), "archive-index")
    return warc.read_archives(index).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text and the number of characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract.extract_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: its links at cosine 0.9 or more, their component, and whether it is kept."""
    return neighbours.near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its periodic runs, the longest one, and digests of all."""
    found = documents.select("doc_id", periods.periodic_runs("text").alias("f")).select("doc_id", "f.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"], r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"),
        F.lit("\n"))), "")
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    (-F.col("longest.n")).alias("length"), F.col("longest.period").alias("period"),
                    F.expr("-1000 * longest.n div longest.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def documents_by_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: measures of repetition and symbols, and whether it passes the quality rules."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return boilerplate.apply_line_rules(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def compared_fingerprints(documents: DataFrame) -> DataFrame:
    """Per document: fingerprints of ``text`` and ``edited``, and how alike the first is to the second and to ``next``."""
    marked = documents.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), winnow.fingerprint("text").alias("own"),
        winnow.fingerprint("edited").alias("other"), winnow.fingerprint("next").alias("following"))
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", winnow.as_text("own").alias("fingerprint"),
        winnow.as_text("other").alias("edited_fingerprint"), winnow.likeness("own", "other").alias("near_edited"),
        winnow.likeness("own", "following").alias("near_next"))
