"""From raw documents to packed training sequences, stage by stage.

Each stage reads what its predecessor kept, written as Parquet, and all but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.llm import language, mixing, near_duplicates, packing, queries, repeats
from periodica.session import written

# A passage of more than 50 words is longer than this in the languages at hand.
PASSAGE_BYTES = 250


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; the others go."""
    return language.keep_identified(docs, language.learn_languages(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 % or more."""
    return near_duplicates.drop_near_duplicates(docs, width=5, threshold=80)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that occur in several places; lengths follow."""
    return repeats.remove_repeats(docs, PASSAGE_BYTES).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources repeated or sampled to their target weights."""
    return mixing.mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_documents(docs, queries.vocabulary(), 1024, queries.END_OF_TEXT)


STAGES = [
    ("language", identified),
    ("near_duplicates", without_near_duplicates),
    ("repeats", without_repeats),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
