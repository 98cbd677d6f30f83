"""The corpus operators applied to the tables of one folder.

Each job takes ``(spark, tables_dir)`` and returns its full result.  ``documents`` has
``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``, ``pages`` has ``page_id``,
``url`` and ``html``, ``benchmark`` has ``item_id`` and ``text``, and ``embeddings`` has
``vec_id``, ``embedding`` and ``label``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import bpe, licenses, main_text, merkle, quality, simhash, substrings, tiling, token_counts, token_files, vector_codes, vectors, warc, whitening
from tripmart.session import new_workspace

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SHINGLE_WORDS = 3
MAX_BITS = 2
TOKEN_LIMIT = 1024
#: Embeddings are measured in steps of one part in this many.
VECTOR_SCALE = 1024
VECTOR_OFFSET = 100_000
COMPONENTS = 8


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy of it."""
    return merkle.edit_report(read(spark, tables_dir, "documents"))


def whole_records(found: DataFrame) -> DataFrame:
    """The records read from archives that were just written; a damaged stretch is an error, not a lost page."""
    damage = F.raise_error(F.lit("an archive that was just written can't be read back whole"))
    return found.where(F.when(F.col("kind") == "record", F.lit(True)).otherwise(damage.cast("boolean")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives and read the archives back."""
    archives = warc.write_archives(read(spark, tables_dir, "pages"), new_workspace(spark, "warc"))
    return whole_records(warc.read_archives(archives)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BPE token ids of every document, as digests of the ids and of the decoded text."""
    return bpe.with_token_ids(read(spark, tables_dir, "documents"), tokenizer_path()).drop("token_ids")


def held_out() -> F.Column:
    """Documents whose labels are kept for testing: a fifth, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def quality_model(spark: SparkSession, tables_dir: str) -> tuple:
    """The quality model, trained on labelled documents that are not held out."""
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out() & F.col("label").isNotNull())
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("source"))
    return quality.fit(docs.join(labels.distinct(), "doc_id").select("source", "text", "label"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.with_scores(docs, quality_model(spark, tables_dir)).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), F.col("quality_ok").alias("predicted")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.with_main_text(read(spark, tables_dir, "pages"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every document contains a test item, and which."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return tiling.with_leaks(docs, read(spark, tables_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere too."""
    return substrings.without_repeats(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("kept_text")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to sequence files and read the files back."""
    docs = read(spark, tables_dir, "documents")
    return token_files.read_documents(token_files.write_tokens(docs, tokenizer_path(), END_ID, new_workspace(spark, "tokens")))


def counted_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.with_token_counts(read(spark, tables_dir, "documents"), tokenizer_path(), TOKEN_LIMIT)


def stored_vectors(spark: SparkSession, tables_dir: str, offset: int = 0) -> DataFrame:
    """Embeddings as whole numbers, stored once for all passes over them."""
    path = new_workspace(spark, "vectors")
    found = vectors.whole_numbers(read(spark, tables_dir, "embeddings"), "embedding", VECTOR_SCALE, offset)
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the main components, each of variance one.

    ``deviation`` is a vector's squared distance from the mean, times the squared number of
    vectors; it is NULL where that doesn't fit a long.
    """
    rows = stored_vectors(spark, tables_dir, VECTOR_OFFSET)
    model = whitening.fit(rows, COMPONENTS)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    n, sums = F.lit(model.rows).cast("bigint"), F.array(*[F.lit(int(s)).cast("bigint") for s in model.sums])

    def add_square(total: F.Column, x: F.Column) -> F.Column:
        return F.try_add(total, F.try_multiply(x, x))

    apart = F.zip_with("embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    measured = rows.select("vec_id", "embedding", F.aggregate(apart, F.lit(0).cast("bigint"), add_square).alias("deviation"))
    return (
        whitening.with_whitened(measured, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
            F.get(explained, F.col("place")).alias("explained"), F.lit(whitening.identity_error(rows, model)).alias("identity_error"),
        )
    )


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes of every embedding, with their errors added up by label."""
    coded, books = vector_codes.fit_codes(stored_vectors(spark, tables_dir), "vec_id", "embedding")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same_label")
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256")
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document mentions."""
    return licenses.license_mentions(read(spark, tables_dir, "documents"))
