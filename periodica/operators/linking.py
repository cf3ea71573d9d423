"""Linking catalogue journals to ranking profiles by ISSN.

Both rules are equi-joins on exploded id tokens, never a theta join:

- exact: the journal's candidates (the whole id string, then each id) are compared
  with the profile's whole id string; the smallest ``source_rank``, then the earliest
  candidate, wins. Journal ``A, B`` links ``A, B``, ``A`` or ``B`` but not ``B, A``.
- any id: profiles sharing at least one stripped id with the journal; exact links are
  kept, other journals take the smallest ``source_rank``, then the smallest id string.

A journal's own columns travel with its candidates, so one join and one aggregation give
the journals with their links, and the catalogue is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.functions import split_list
from periodica.operators.catalogue import JOURNAL_COLUMNS
from periodica.schemas import PROFILE_CATEGORIES

ENRICHED_COLUMNS = [*JOURNAL_COLUMNS, "categories", "areas", "profile_ids"]

# What a journal takes over from its profile.
PROFILE = ["profile_ids", "categories", "areas"]


def empty_categories() -> F.Column:
    return F.array().cast(PROFILE_CATEGORIES)


def empty_areas() -> F.Column:
    return F.array().cast("array<string>")


def linked_journals(
    catalogue: DataFrame, profiles: DataFrame, ranking_ranks: DataFrame, shared: bool = False
) -> DataFrame:
    """Every catalogue journal with its chosen profile ``exact`` (null without one).

    With ``shared``, ``any_id`` is the best profile that has any id of the journal. Both
    are structs of ``source_rank, profile_ids, categories, areas, feed`` and others.
    """
    whole, ids = F.array("profile_ids"), split_list("profile_ids")
    ranked = profiles.withColumnRenamed("journal_ids", "profile_ids").join(ranking_ranks, "feed").select(
        F.struct("source_rank", "profile_ids", "categories", "areas", "feed").alias("p"),
        F.explode(F.array_distinct(F.concat(whole, ids)) if shared else whole).alias("candidate"),
    )
    own = [c for c in catalogue.columns if c != "journal_ids"]
    candidates = catalogue.select("*", F.posexplode(F.concat(F.array("journal_ids"), "ids")).alias("pos", "candidate"))
    hits = candidates.join(ranked, "candidate", "left")
    links = [
        F.min(
            F.when(
                F.col("candidate") == F.col("p.profile_ids"),
                F.struct("p.source_rank", "pos", "p.profile_ids", "p.categories", "p.areas", "p.feed"),
            )
        ).alias("exact")
    ]
    if shared:
        has_id = (F.col("pos") > 0) & F.array_contains(split_list("p.profile_ids"), F.col("candidate"))
        links.append(F.min(F.when(has_id, F.col("p"))).alias("any_id"))
    return hits.groupBy("journal_ids").agg(*[F.first(c).alias(c) for c in own], *links)


def _attached(linked: DataFrame, profile_ids: F.Column, categories: F.Column, areas: F.Column, *others: F.Column) -> DataFrame:
    return linked.select(
        *JOURNAL_COLUMNS,
        F.coalesce(categories, empty_categories()).alias("categories"),
        F.coalesce(areas, empty_areas()).alias("areas"),
        profile_ids.alias("profile_ids"),
        *others,
    )


def enrich_journals(catalogue: DataFrame, profiles: DataFrame, ranking_ranks: DataFrame) -> DataFrame:
    """Every catalogue journal with the categories and areas of its exact link."""
    linked = linked_journals(catalogue, profiles, ranking_ranks)
    return _attached(linked, *[F.col(f"exact.{c}") for c in PROFILE])


def enrich_journals_with_feeds(catalogue: DataFrame, profiles: DataFrame, ranking_ranks: DataFrame) -> DataFrame:
    """As ``enrich_journals``, with the feeds that supplied the journal and its profile."""
    linked = linked_journals(catalogue, profiles, ranking_ranks)
    feeds = F.col("feed"), F.col("exact.feed").alias("ranking_feed")
    return _attached(linked, *[F.col(f"exact.{c}") for c in PROFILE], *feeds)


def enrich_journals_any_id(
    catalogue: DataFrame, profiles: DataFrame, ranking_ranks: DataFrame
) -> DataFrame:
    """Every catalogue journal, linked exactly where possible, else by a shared id."""
    linked = linked_journals(catalogue, profiles, ranking_ranks, shared=True)
    return _attached(linked, *[F.coalesce(f"exact.{c}", f"any_id.{c}") for c in PROFILE])


def journals_without_profile(linked: DataFrame) -> DataFrame:
    """Journals without an exact link, with the profile a shared-id link would give.

    Takes the result of ``linked_journals`` with ``shared`` set.
    """
    unlinked = linked.filter(F.col("exact").isNull())
    return unlinked.select("journal_ids", "title", F.col("any_id.profile_ids").alias("any_id_profile"))


def link_coverage(linked: DataFrame) -> DataFrame:
    """One row: catalogue size and the journals each rule links.

    Takes the result of ``linked_journals`` with ``shared`` set.
    """
    return linked.agg(
        F.count("*").alias("journals"),
        F.count("exact").alias("linked_exact"),
        F.count(F.coalesce("exact.profile_ids", "any_id.profile_ids")).alias("linked_any_id"),
    )


def unmatched_ranking_profiles(union_profiles: DataFrame, enriched: DataFrame) -> DataFrame:
    """Combined profiles that no journal links to exactly."""
    linked = enriched.select(F.col("profile_ids").alias("journal_ids")).filter(
        F.col("journal_ids").isNotNull()
    )
    return union_profiles.join(linked, "journal_ids", "left_anti").select(
        "journal_ids", "feed", F.size("categories").alias("categories")
    )
