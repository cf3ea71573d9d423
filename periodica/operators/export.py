"""Flat and child-table views of the enriched catalogue, and content keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.functions import prefixed_key
from periodica.operators.rankings import distinct_records
from periodica.operators.triples import content_columns, content_key


def flatten_entities(enriched: DataFrame) -> DataFrame:
    """Enriched journals as flat text: lists joined, categories as ``name (quartile)``."""
    entry = F.transform(
        "categories",
        lambda e: F.when(
            e["quartile"].isNull(), e["category"]
        ).otherwise(F.concat(e["category"], F.lit(" ("), e["quartile"], F.lit(")"))),
    )
    return enriched.select(
        "journal_ids",
        "title",
        F.array_join("languages", ", ").alias("languages"),
        "publisher",
        "seal",
        "license",
        "apc",
        F.array_join(entry, "; ").alias("categories"),
        F.array_join("areas", "; ").alias("areas"),
    )


def journal_children_categories(enriched: DataFrame) -> DataFrame:
    """One row per journal and own category entry, with the journal's quartile."""
    return enriched.select("journal_ids", F.inline("categories"))


def journal_children_areas(enriched: DataFrame) -> DataFrame:
    return enriched.select("journal_ids", F.explode("areas").alias("area"))


def category_quartile_counts(children: DataFrame) -> DataFrame:
    """Journals per category text and own quartile (null a value of its own).

    A profile lists each category text once, so rows per journal are distinct and a
    plain count is the number of distinct journals.
    """
    return children.groupBy("category", "quartile").agg(
        F.count("*").alias("journals")
    )


def record_keys(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Content keys of every line (``journal-``) and every distinct record (``cat-``).

    A line's key hashes the same content as its triple subject; a record's key hashes
    its identifiers, categories (ids and quartiles, in order) and areas.
    """
    journal_part = lines.select("line_id", *content_columns()).select(
        F.lit("journal").alias("kind"),
        F.col("line_id").alias("source_id"),
        F.concat(F.lit("journal-"), content_key()).alias("record_key"),
    )
    record_part = distinct_records(records).select(
        F.lit("ranking").alias("kind"),
        F.col("record_id").alias("source_id"),
        ranking_record_key().alias("record_key"),
    )
    return journal_part.unionByName(record_part)


def ranking_record_key() -> F.Column:
    return prefixed_key("cat-", F.col("identifiers"), F.col("categories"), F.col("areas"))
