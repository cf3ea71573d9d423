"""Jobs over the ranking files: flattening, profiles, category and area listings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from periodica.operators import filters, rankings
from periodica.plans.catalog import Catalog

# ------------------------------------------------------------------ reference SQL

FLATTEN_RANKINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM ranking_records ORDER BY record_id),
c AS (
  SELECT record_id, feed, coalesce(array_to_string(identifiers, ', '), '') AS journal_ids,
         unnest(categories) AS cat, generate_subscripts(categories, 1) - 1 AS category_pos, areas
  FROM r WHERE len(categories) > 0 AND len(areas) > 0
),
a AS (SELECT *, unnest(areas) AS area, generate_subscripts(areas, 1) - 1 AS area_pos FROM c)
SELECT record_id, CAST(category_pos AS INTEGER) AS category_pos, CAST(area_pos AS INTEGER) AS area_pos,
       feed, journal_ids, cat.id AS category, cat.quartile AS quartile, area
FROM a
"""

JOURNAL_PROFILES_SQL = f"""
WITH f AS ({FLATTEN_RANKINGS_SQL}),
nz AS (SELECT * FROM f WHERE journal_ids <> ''),
last AS (
  SELECT feed, journal_ids, category, quartile FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, journal_ids, category
                                 ORDER BY record_id DESC, category_pos DESC) AS rn
    FROM nz
  ) WHERE rn = 1
),
cats AS (
  SELECT feed, journal_ids,
         list({{'category': category, 'quartile': quartile}} ORDER BY category) AS categories
  FROM last GROUP BY feed, journal_ids
),
ars AS (
  SELECT feed, journal_ids, list_sort(list_distinct(list(area))) AS areas
  FROM nz GROUP BY feed, journal_ids
)
SELECT cats.feed, cats.journal_ids, cats.categories, ars.areas
FROM cats JOIN ars ON ars.feed = cats.feed AND ars.journal_ids = cats.journal_ids
"""

ALL_CATEGORIES_SQL = f"""
WITH f AS ({FLATTEN_RANKINGS_SQL}),
cc AS (
  SELECT fr.source_rank, f.category, f.quartile, lower(f.category) AS k
  FROM f JOIN feeds fr ON fr.feed = f.feed AND fr.kind = 'rankings'
),
spell AS (SELECT k, min(category) AS category, min(source_rank) AS first_rank FROM cc GROUP BY k),
qs AS (
  SELECT cc.k, list_sort(list_distinct(list(cc.quartile))) AS q
  FROM cc JOIN spell ON spell.k = cc.k AND cc.source_rank = spell.first_rank
  GROUP BY cc.k
)
SELECT spell.category,
       CASE WHEN len(qs.q) BETWEEN 1 AND 3 THEN array_to_string(qs.q, ', ') END AS quartile
FROM spell JOIN qs ON qs.k = spell.k
"""

ALL_AREAS_SQL = f"""
WITH f AS ({FLATTEN_RANKINGS_SQL})
SELECT min(area) AS area FROM f GROUP BY lower(area)
"""

UNION_CLASSIFICATION_SOURCES_SQL = f"""
WITH p AS ({JOURNAL_PROFILES_SQL}),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.journal_ids ORDER BY fr.source_rank) AS rn
  FROM p JOIN feeds fr ON fr.feed = p.feed AND fr.kind = 'rankings'
)
SELECT journal_ids, feed, categories, areas FROM ranked WHERE rn = 1
"""


def flatten_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, category and area; redelivered records once."""
    return Catalog(spark, folder).flat


def journal_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and id string: categories with last quartile, and areas."""
    return Catalog(spark, folder).profiles


def all_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct categories with the quartile summary of the first feed having them."""
    return Catalog(spark, folder).categories


def all_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct subject areas across feeds."""
    return Catalog(spark, folder).areas


def union_classification_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per id string, whole, from the highest-precedence feed."""
    c = Catalog(spark, folder)
    return rankings.union_classification_sources(c.profiles, c.ranking_ranks)


# ------------------------------------------------------------------ classification searches

VALUE_COLUMN = "category"
VALUE_TEXT = "oncology"
ASSIGNMENTS_BY_VALUE_SQL = f"""
WITH f AS ({FLATTEN_RANKINGS_SQL})
SELECT DISTINCT feed, journal_ids, category, quartile, area FROM f WHERE lower({VALUE_COLUMN}) = '{VALUE_TEXT}'
"""


def assignments_by_value(
    spark: SparkSession, folder: str, column: str = VALUE_COLUMN, value: str = VALUE_TEXT
) -> DataFrame:
    """Distinct assignment rows whose category, area or id string equals ``value``."""
    return filters.assignments_by_value(Catalog(spark, folder).assigned, column, value)


QUARTILES = ("Q1",)
CATEGORIES_WITH_QUARTILE_SQL = f"""
WITH f AS ({FLATTEN_RANKINGS_SQL})
SELECT * FROM ({ALL_CATEGORIES_SQL})
WHERE lower(category) IN (SELECT lower(category) FROM f WHERE quartile IN ('Q1'))
"""


def categories_with_quartile(
    spark: SparkSession, folder: str, quartiles: Iterable[str] | None = QUARTILES
) -> DataFrame:
    """Categories with an assignment in one of the quartiles, with full summaries."""
    c = Catalog(spark, folder)
    return filters.categories_with_quartile(c.assigned, c.categories, quartiles)


AREA_PATTERNS = ("medic%", "%science%")
CATEGORY_AREA_PAIRS_BY_AREA_SQL = f"""
WITH f AS ({FLATTEN_RANKINGS_SQL})
SELECT DISTINCT area, category FROM f WHERE lower(area) LIKE 'medic%' OR lower(area) LIKE '%science%'
"""


def category_area_pairs_by_area(
    spark: SparkSession, folder: str, patterns: Iterable[str] | None = AREA_PATTERNS
) -> DataFrame:
    """Distinct (area, category) pairs for areas matching a LIKE pattern."""
    return filters.category_area_pairs_by_area(Catalog(spark, folder).assigned, patterns)


CATEGORY_PATTERNS = ("%(miscellaneous)", "hematology")
CATEGORY_AREA_PAIRS_BY_CATEGORY_SQL = f"""
WITH f AS ({FLATTEN_RANKINGS_SQL})
SELECT DISTINCT area, category FROM f
WHERE lower(category) LIKE '%(miscellaneous)' OR lower(category) LIKE 'hematology'
"""


def category_area_pairs_by_category(
    spark: SparkSession, folder: str, patterns: Iterable[str] | None = CATEGORY_PATTERNS
) -> DataFrame:
    """Distinct (area, category) pairs for categories matching a LIKE pattern."""
    return filters.category_area_pairs_by_category(Catalog(spark, folder).assigned, patterns)


AREA_NAMES = ("medicine", "Environmental Science")
CATEGORIES_IN_AREAS_SQL = f"""
WITH f AS ({FLATTEN_RANKINGS_SQL})
SELECT * FROM ({ALL_CATEGORIES_SQL})
WHERE lower(category) IN (
  SELECT lower(category) FROM f WHERE lower(area) IN ('medicine', 'environmental science'))
"""


def categories_in_areas(
    spark: SparkSession, folder: str, areas: Iterable[str] | None = AREA_NAMES
) -> DataFrame:
    """Categories assigned together with one of the named areas."""
    c = Catalog(spark, folder)
    return filters.categories_in_areas(c.assigned, c.categories, areas)


CATEGORY_NAMES = ("oncology", "Law (miscellaneous)")
AREAS_OF_CATEGORIES_SQL = f"""
WITH f AS ({FLATTEN_RANKINGS_SQL})
SELECT * FROM ({ALL_AREAS_SQL})
WHERE lower(area) IN (
  SELECT lower(area) FROM f WHERE lower(category) IN ('oncology', 'law (miscellaneous)'))
"""


def areas_of_categories(
    spark: SparkSession, folder: str, categories: Iterable[str] | None = CATEGORY_NAMES
) -> DataFrame:
    """Areas assigned together with one of the named categories."""
    c = Catalog(spark, folder)
    return filters.areas_of_categories(c.assigned, c.areas, categories)
