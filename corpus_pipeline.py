"""From raw documents to token ids: the corpus operators in the order a training set needs.

Each stage takes ``(spark, docs, tables_dir)`` and gets all documents that the stage before
it kept.  All but the last return documents with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import bpe, jobs, quality, simhash, substrings, tiling
from tripmart.session import new_workspace


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(spark, tables_dir)
    return quality.with_scores(docs, model).where("quality_ok = 1").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id."""
    return simhash.keep_first_of_group(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS).select(docs.columns)


def fresh_words(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand elsewhere too; every document stays."""
    left = substrings.without_repeats(docs).withColumnRenamed("kept_text", "text")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(dict(docs.dtypes)["n_chars"]))
    return left.select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return tiling.with_leaks(docs, jobs.read(spark, tables_dir, "benchmark")).where(F.size("leaks") == 0).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every remaining document."""
    return bpe.with_token_ids(docs, jobs.tokenizer_path())


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("repeated_passages", fresh_words),
    ("decontamination", uncontaminated),
    ("encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each reading what the one before stored."""
    docs, folder = jobs.read(spark, tables_dir, "documents"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
