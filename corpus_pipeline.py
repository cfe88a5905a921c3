"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` with the columns of the documents table and
returns a DataFrame that is written before the next stage reads it. All stages but the last
return the same columns again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import language, minhash, mixing, packing, substrings
from eventmart.llm.storage import stored

#: Rows and bytes that Python workers get at once. Documents can be long, and executors hold several batches.
BATCH_ROWS = 1000
BATCH_BYTES = 4 << 20

#: A text with a smaller share of known letter trigrams is in no language of the corpus.
LEAST_KNOWN = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out texts in unknown languages or without letters; fill in missing languages.

    Where no document has a language, nothing can be learned and all of them stay. Limits the
    batches of the session's Python workers, for this stage and the following ones.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    model = language.fit(*language.training_rows(docs))
    if not model.labels:
        return docs
    found = docs.withColumn("__found", language.predicted(F.col("text"), model))
    return (found.where((F.col("__found.lang") != language.UNDETERMINED)
                        & (F.col("__found.known") >= LEAST_KNOWN))
            .withColumn("lang", F.coalesce("lang", "__found.lang")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id.

    Rows are numbered first, because ids can repeat or be null. A null id comes last.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = minhash.near_duplicates(rows, id="__row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")
    kept = (rows.select("__row", "doc_id").join(groups, "__row").groupBy("group_id").agg(first)
            .select(F.col("first.__row").alias("__row")))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that documents share; leave out documents of which nothing remains."""
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"))
    cut = substrings.remove_repeats(rows).where("n_removed = 0 or n_removed < n_words")
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*[new.get(c, F.col("__row").getField(c)).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents towards even shares of sources, languages and topics."""
    rows = docs.select("text", "source", "lang", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"))
    described = stored(mixing.with_topic(rows).drop("text"), "topics")
    return mixing.mixed(described).where("kept").select("__row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("identify language", identify_language),
    ("drop near-duplicates", drop_near_duplicates),
    ("remove repeated passages", remove_repeated_passages),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``, each written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
