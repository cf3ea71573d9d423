"""Searches over the catalogue and over the classification tables.

Catalogue searches run on the merged catalogue, so each journal is tested on its
winning attributes. Searches over assignments filter first and remove duplicates last, so
they take rows of redelivered records as well. All tests are column expressions: Catalyst evaluates them right
after the scan, inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.functions import contains_any, lowered_terms, matches_any_like, stripped_terms
from periodica.operators.catalogue import JOURNAL_COLUMNS


def journals_with_title(catalogue: DataFrame, text: str) -> DataFrame:
    """Journals whose lower-cased title contains ``text`` lower-cased ("" matches all)."""
    cond = F.lower("title").contains(F.lit(text.lower()))
    return catalogue.filter(cond).select(*JOURNAL_COLUMNS)


def journals_published_by(catalogue: DataFrame, text: str) -> DataFrame:
    """Journals whose lower-cased publisher contains ``text`` lower-cased."""
    cond = F.lower("publisher").contains(F.lit(text.lower()))
    return catalogue.filter(cond).select(*JOURNAL_COLUMNS)


def license_test(licenses: Iterable[str] | None) -> F.Column:
    """Licence contains any stripped, lower-cased term; no terms pass everything."""
    return contains_any("license", stripped_terms(licenses))


def journals_with_license(catalogue: DataFrame, licenses: Iterable[str] | None) -> DataFrame:
    return catalogue.filter(license_test(licenses)).select(*JOURNAL_COLUMNS)


def journals_with_apc(catalogue: DataFrame) -> DataFrame:
    return catalogue.filter(F.col("apc")).select(*JOURNAL_COLUMNS)


def journals_with_seal(catalogue: DataFrame) -> DataFrame:
    return catalogue.filter(F.col("seal")).select(*JOURNAL_COLUMNS)


ASSIGNMENT_VALUE_COLUMNS = ("category", "area", "journal_ids")


def assignments_by_value(flat: DataFrame, column: str, value: str) -> DataFrame:
    """Distinct assignment rows whose ``column`` equals ``value`` ignoring case."""
    if column not in ASSIGNMENT_VALUE_COLUMNS:
        raise ValueError(f"column must be one of {ASSIGNMENT_VALUE_COLUMNS}")
    return (
        flat.filter(F.lower(column) == F.lit(value.lower()))
        .select("feed", "journal_ids", "category", "quartile", "area")
        .distinct()
    )


def categories_with_quartile(
    flat: DataFrame, categories: DataFrame, quartiles: Iterable[str] | None
) -> DataFrame:
    """Categories with a row in one of the quartiles, each with its full summary."""
    qs = sorted({q for q in (quartiles or ()) if q is not None})
    if not qs:
        return categories
    hits = (
        flat.filter(F.col("quartile").isin(*qs))
        .select(F.lower("category").alias("name_key"))
        .distinct()
    )
    return categories.join(hits, F.lower(categories["category"]) == hits["name_key"], "left_semi")


def category_area_pairs_by_area(flat: DataFrame, patterns: Iterable[str] | None) -> DataFrame:
    """Distinct (area, category) of rows whose area matches a LIKE pattern."""
    return flat.filter(matches_any_like("area", patterns)).select("area", "category").distinct()


def category_area_pairs_by_category(flat: DataFrame, patterns: Iterable[str] | None) -> DataFrame:
    """Distinct (area, category) of rows whose category matches a LIKE pattern."""
    return flat.filter(matches_any_like("category", patterns)).select("area", "category").distinct()


def categories_in_areas(flat: DataFrame, categories: DataFrame, areas: Iterable[str] | None) -> DataFrame:
    """Catalogue categories that occur in a row with one of the named areas."""
    names = lowered_terms(areas)
    if not names:
        return categories
    hits = (
        flat.filter(F.lower("area").isin(*names))
        .select(F.lower("category").alias("name_key"))
        .distinct()
    )
    return categories.join(hits, F.lower(categories["category"]) == hits["name_key"], "left_semi")


def areas_of_categories(flat: DataFrame, areas: DataFrame, categories: Iterable[str] | None) -> DataFrame:
    """Catalogue areas that occur in a row with one of the named categories."""
    names = lowered_terms(categories)
    if not names:
        return areas
    hits = (
        flat.filter(F.lower("category").isin(*names))
        .select(F.lower("area").alias("name_key"))
        .distinct()
    )
    return areas.join(hits, F.lower(areas["area"]) == hits["name_key"], "left_semi")
