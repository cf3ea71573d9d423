"""Cleaning of directory lines and the within-feed merge of their languages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.functions import blank_as_empty, combine_ids, is_issn_list, split_list, yes_flag

# Attributes that make two lines of one feed the same journal version; lines equal in
# all of them are merged and their languages pooled.
GROUP_ATTRIBUTES = ["journal_ids", "title", "publisher", "seal", "license", "apc"]


def clean_journals(lines: DataFrame) -> DataFrame:
    """One cleaned row per directory line.

    ``journal_ids`` joins the stripped non-empty ISSNs, print first; ``languages`` is
    the comma list cut and stripped (order and repeats kept, ``""`` gives ``[""]``);
    ``seal`` and ``apc`` are true exactly for ``yes`` in any case; ``ids_valid`` tests
    the id string against the ISSN list pattern. Null texts count as ``""``.
    """
    journal_ids = combine_ids("issn", "eissn")
    return lines.select(
        "line_id",
        "feed",
        journal_ids.alias("journal_ids"),
        blank_as_empty("title").alias("title"),
        split_list(blank_as_empty("languages")).alias("languages"),
        blank_as_empty("publisher").alias("publisher"),
        yes_flag("seal").alias("seal"),
        blank_as_empty("license").alias("license"),
        yes_flag("apc").alias("apc"),
        F.coalesce(is_issn_list(journal_ids), F.lit(False)).alias("ids_valid"),
    )


def merge_language_groups(clean: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Group lines of a feed equal in the journal attributes; keep first language positions.

    Returns one row per group with ``entries``: each distinct language with the
    ``(line_id, pos)`` of its first occurrence, sorted, plus ``first_line_id`` and
    ``lines``.
    """
    keys = ["feed", *(extra_keys or []), *GROUP_ATTRIBUTES]
    # A line's list is de-duplicated first (keeping first occurrences, so positions
    # keep their order); each language then occurs once per line.
    parts = clean.select(*keys, "line_id", F.posexplode(F.array_distinct("languages")).alias("pos", "language"))
    return first_languages(parts, keys)


def first_languages(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, its languages by first occurrence, from rows of ``line_id, pos, language``.

    The first aggregation is per group *and* language, so a group's rows are combined
    before any shuffle and no task ever holds a whole group's lines: the state per group
    is bounded by its number of distinct languages. A language's first occurrence is the
    smallest line id with that line's position: plain numeric aggregates, which run as
    hash aggregation.
    """
    per_language = parts.groupBy(*keys, "language").agg(
        F.min("line_id").alias("first_line"),
        F.min_by("pos", "line_id").alias("first_pos"),
        F.count_if(F.col("pos") == 0).alias("n_lines"),
    )
    return per_language.groupBy(*keys).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("first_line").alias("line_id"),
                    F.col("first_pos").alias("pos"),
                    F.col("language").alias("language"),
                )
            )
        ).alias("entries"),
        F.min("first_line").alias("first_line_id"),
        F.sum("n_lines").alias("lines"),
    )


def entries_to_languages(entries: str = "entries"):
    return F.transform(F.col(entries), lambda e: e["language"])


def merge_languages(clean: DataFrame) -> DataFrame:
    """Per feed, one row per group of lines equal in ids and attributes.

    ``languages`` are the distinct parts of the group's lists in line order, first
    occurrence kept; ``first_line_id`` is the group's smallest line id and ``lines``
    its number of lines, repeats included.
    """
    groups = merge_language_groups(clean)
    return groups.select(
        "feed",
        *GROUP_ATTRIBUTES,
        entries_to_languages().alias("languages"),
        "first_line_id",
        F.col("lines").cast("bigint").alias("lines"),
    )
