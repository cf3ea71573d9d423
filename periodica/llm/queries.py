"""Ready jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.llm import (
    hard_negatives,
    language,
    leaks,
    lengths,
    lexical_search,
    mixing,
    near_duplicates,
    packing,
    repeats,
    token_files,
    top_k,
    vector_duplicates,
)
from periodica.session import new_work_dir, written

END_OF_TEXT = 2


def vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 1024 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), vocabulary(), 1024, END_OF_TEXT)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, quantiles and truncated totals of the documents for every context limit."""
    return lengths.context_limits(lengths.length_histogram(read(spark, folder, "documents"), vocabulary()))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token-id files and read back from them."""
    target = f"{new_work_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(read(spark, folder, "documents"), target, vocabulary(), END_OF_TEXT)
    return token_files.read_token_files(spark, target)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of all words takes of every document."""
    docs = read(spark, folder, "documents")
    sized = written(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"), mixing.draw("doc_id", 0).alias("draw")),
        "mixing",
    )
    plan = written(mixing.mixing_plan(sized).withColumnRenamed("source", "plan_source"), "mixing-plan")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id", "size", "source_size", "target", mixing.taken_words().alias("taken")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the three quarters not held out."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.learn_languages(docs.filter(~F.coalesce(held_out, F.lit(False))))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        F.coalesce(F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles overlap by 80 % or more."""
    found = near_duplicates.near_duplicates(read(spark, folder, "documents"), width=2, threshold=80)
    return found.drop("text_hash")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that repeat anywhere."""
    return repeats.repeat_digests(read(spark, folder, "documents"), 400)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return top_k.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more."""
    return vector_duplicates.near_duplicate_vectors(read(spark, folder, "embeddings"), 0.9)


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth vector."""
    return hard_negatives.hard_negatives(embeddings, F.col("vec_id") % 50 == 0)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for the words of every benchmark item."""
    return lexical_search.ranked_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), 10)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten successive words of a benchmark item."""
    found = leaks.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"), 10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
