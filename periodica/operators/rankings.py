"""Ranking records: flattening, per-journal profiles and the category and area lists.

Only ``flatten_rankings`` needs redelivered records removed; the profile, category
and area aggregations give the same result whether a copy is counted once or twice,
so they skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.schemas import PROFILE_CATEGORIES


def with_both_lists(records: DataFrame) -> DataFrame:
    """Records that flatten to at least one row: non-empty categories and areas."""
    return records.filter((F.size("categories") > 0) & (F.size("areas") > 0))


def record_journal_ids() -> F.Column:
    """The record's identifiers joined with ", " in the given order; null gives ""."""
    return F.coalesce(F.array_join("identifiers", ", "), F.lit(""))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``record_id``; copies of a record are identical in every column."""
    return records.dropDuplicates(["record_id"])


def flatten_rankings(records: DataFrame, **others: F.Column) -> DataFrame:
    """One row per record, category position and area position (categories x areas).

    A record with an empty or null list gives no rows. Values are kept as given.
    ``others`` are further columns, computed from the record.
    """
    return flattened(distinct_records(records), **others)


def flattened(records: DataFrame, **others: F.Column) -> DataFrame:
    """As ``flatten_rankings``, with the rows of a redelivered record as often as it came."""
    base = with_both_lists(records).select(
        *[c.alias(name) for name, c in others.items()],
        "record_id",
        "feed",
        record_journal_ids().alias("journal_ids"),
        F.posexplode("categories").alias("category_pos", "c"),
        "areas",
    )
    return base.select(
        *others,
        "record_id",
        "category_pos",
        F.posexplode("areas").alias("area_pos", "area"),
        "feed",
        "journal_ids",
        F.col("c.id").alias("category"),
        F.col("c.quartile").alias("quartile"),
    ).select(
        *others,
        "record_id",
        "category_pos",
        "area_pos",
        "feed",
        "journal_ids",
        "category",
        "quartile",
        "area",
    )


def journal_profiles(records: DataFrame) -> DataFrame:
    """Per feed and id string: each category with its last quartile, and the set of areas.

    "Last" is the largest ``(record_id, category_pos)``, even when its quartile is
    null. Categories and areas are folded separately from the record's own lists, so
    the categories x areas product of ``flatten_rankings`` is never built.
    """
    base = with_both_lists(records).select(
        "feed", record_journal_ids().alias("journal_ids"), "record_id", "categories", "areas"
    ).filter(F.col("journal_ids") != "")
    cats = base.select(
        "feed",
        "journal_ids",
        F.lit(0).alias("kind"),
        F.posexplode("categories").alias("category_pos", "c"),
        "record_id",
    ).select(
        "feed",
        "journal_ids",
        "kind",
        F.col("c.id").alias("name"),
        F.struct(
            "record_id", "category_pos", F.col("c.quartile").alias("quartile")
        ).alias("last"),
    )
    areas = base.select(
        "feed",
        "journal_ids",
        F.lit(1).alias("kind"),
        F.explode("areas").alias("name"),
        F.lit(None).cast(cats.schema["last"].dataType).alias("last"),
    )
    items = cats.unionByName(areas).groupBy("feed", "journal_ids", "kind", "name").agg(
        F.max("last").alias("last")
    )
    folded = items.groupBy("feed", "journal_ids").agg(
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("kind") == 0,
                    F.struct(
                        F.col("name").alias("category"),
                        F.col("last.quartile").alias("quartile"),
                    ),
                )
            )
        ).alias("categories"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == 1, F.col("name")))).alias("areas"),
    )
    return folded.select(
        "feed",
        "journal_ids",
        F.col("categories").cast(PROFILE_CATEGORIES).alias("categories"),
        "areas",
    )


def quartile_summary(quartiles: F.Column) -> F.Column:
    """1 to 3 distinct quartiles sorted and joined with ", "; none or 4 and more: null."""
    return F.when(F.size(quartiles).between(1, 3), F.array_join(quartiles, ", "))


def all_categories(records: DataFrame, ranking_ranks: DataFrame) -> DataFrame:
    """Distinct categories (equal ignoring case) with a quartile summary.

    The spelling is the smallest across all feeds; the summary comes from the feed
    with the smallest ``source_rank`` that has the name. The state per category is a
    handful of quartile texts, so skewed names cost nothing extra.
    """
    cats = (
        with_both_lists(records)
        .select("feed", F.explode("categories").alias("c"))
        .join(ranking_ranks, "feed")
        .select(
            "source_rank",
            F.col("c.id").alias("category"),
            F.col("c.quartile").alias("quartile"),
        )
    )
    per_feed = cats.groupBy(F.lower("category").alias("name_key"), "source_rank").agg(
        F.min("category").alias("spelling"),
        F.array_sort(F.collect_set("quartile")).alias("quartiles"),
    )
    per_name = per_feed.groupBy("name_key").agg(
        F.min("spelling").alias("category"),
        F.min_by("quartiles", "source_rank").alias("quartiles"),
    )
    return per_name.select("category", quartile_summary(F.col("quartiles")).alias("quartile"))


def all_areas(records: DataFrame) -> DataFrame:
    """Distinct areas (equal ignoring case), each under its smallest spelling."""
    areas = with_both_lists(records).select(F.explode("areas").alias("area"))
    return areas.groupBy(F.lower("area").alias("name_key")).agg(F.min("area").alias("area")).select(
        "area"
    )


def union_classification_sources(profiles: DataFrame, ranking_ranks: DataFrame) -> DataFrame:
    """One profile per id string, whole, from the feed with the smallest source_rank."""
    best = (
        profiles.join(ranking_ranks, "feed")
        .groupBy("journal_ids")
        .agg(F.min(F.struct("source_rank", "feed", "categories", "areas")).alias("b"))
    )
    return best.select(
        "journal_ids",
        F.col("b.feed").alias("feed"),
        F.col("b.categories").alias("categories"),
        F.col("b.areas").alias("areas"),
    )


def assignments(records: DataFrame, ranking_ranks: DataFrame) -> DataFrame:
    """Flattened rows of all feeds with the ``source_rank`` of their feed."""
    return flatten_rankings(records).join(ranking_ranks, "feed")
