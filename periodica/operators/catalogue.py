"""The merged journal catalogue: one row per valid id string across all feeds.

The winning line of an id string is the one of the feed with the smallest
``source_rank``, then the smallest ``line_id``; its languages are those of its
within-feed group (see ``merge_languages``). Lines of other feeds are dropped first, most
of them before the one shuffle that all steps share.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodica.functions import split_list
from periodica.operators.cleaning import (
    GROUP_ATTRIBUTES,
    entries_to_languages,
    merge_language_groups,
)

CATALOGUE_COLUMNS = [
    "journal_ids",
    "ids",
    "title",
    "languages",
    "publisher",
    "seal",
    "license",
    "apc",
    "feed",
]

# The columns the searches over the catalogue return.
JOURNAL_COLUMNS = ["journal_ids", "title", "languages", "publisher", "seal", "license", "apc"]


def ranked_valid_lines(clean: DataFrame, feed_ranks: DataFrame) -> DataFrame:
    """Cleaned lines with valid ids and their feed's ``source_rank``.

    Lines of feeds missing from ``feed_ranks`` are dropped by the (broadcast) join.
    """
    return clean.filter(F.col("ids_valid")).join(feed_ranks, "feed", "inner")


def best_feed_only(rows: DataFrame, *within: str) -> DataFrame:
    """The rows of each id string that come from its feed of the smallest ``source_rank``.

    Spark also applies the rank before the shuffle, so a task sends only the rows of the
    best feed it has seen of an id string. Rows dealt by ``within``, columns that follow from
    the id string, are not shuffled again.
    """
    place = F.rank().over(Window.partitionBy(*within, "journal_ids").orderBy("source_rank"))
    return rows.withColumn("place", place).filter(F.col("place") == 1).drop("place")


def catalogue_groups(clean: DataFrame, feed_ranks: DataFrame) -> DataFrame:
    """Within-feed groups of each id string's best feed, with its ``source_rank``."""
    return merge_language_groups(best_feed_only(ranked_valid_lines(clean, feed_ranks)), ["source_rank"])


def winners_from_groups(groups: DataFrame, *others: Column, within: Iterable[str] = ()) -> DataFrame:
    """Per id string, the group with the smallest ``(source_rank, first_line_id)``.

    ``others`` are further aggregates over the id string's groups; for ``within``, which is
    kept, see ``best_feed_only``.
    """
    best = groups.groupBy(*within, "journal_ids").agg(
        F.min(
            F.struct(
                "source_rank",
                "first_line_id",
                "feed",
                *[c for c in GROUP_ATTRIBUTES if c != "journal_ids"],
                "entries",
            )
        ).alias("w"),
        *others,
    )
    return best.select(
        "journal_ids",
        split_list("journal_ids").alias("ids"),
        F.col("w.title").alias("title"),
        entries_to_languages("w.entries").alias("languages"),
        F.col("w.publisher").alias("publisher"),
        F.col("w.seal").alias("seal"),
        F.col("w.license").alias("license"),
        F.col("w.apc").alias("apc"),
        F.col("w.feed").alias("feed"),
        *[c for c in best.columns if c not in ("journal_ids", "w")],
    )


def catalogue_journals(clean: DataFrame, feed_ranks: DataFrame) -> DataFrame:
    """One row per valid ``journal_ids`` with the attributes of its winning line."""
    return winners_from_groups(catalogue_groups(clean, feed_ranks))
