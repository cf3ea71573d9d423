"""Jobs over the linked catalogue: enrichment, coverage, exports and combined searches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.operators import export, linking, mashups, quality, rankings
from periodica.plans.catalog import Catalog
from periodica.plans.journals import CATALOGUE_JOURNALS_SQL, strip_sql
from periodica.plans.rankings import (
    ALL_CATEGORIES_SQL,
    JOURNAL_PROFILES_SQL,
    UNION_CLASSIFICATION_SOURCES_SQL,
)
from periodica.session import new_work_dir
from periodica.sources.sinks import write_new

# ------------------------------------------------------------------ reference SQL

_LINK_BASE_SQL = f"""
cat AS ({CATALOGUE_JOURNALS_SQL}),
rp AS (
  SELECT p.*, fr.source_rank FROM ({JOURNAL_PROFILES_SQL}) p
  JOIN feeds fr ON fr.feed = p.feed AND fr.kind = 'rankings'
),
cand AS (
  SELECT journal_ids, unnest(list_prepend(journal_ids, ids)) AS candidate,
         generate_subscripts(list_prepend(journal_ids, ids), 1) AS pos
  FROM cat
),
hits AS (
  SELECT cand.journal_ids, rp.journal_ids AS profile_ids, rp.categories, rp.areas,
         row_number() OVER (PARTITION BY cand.journal_ids ORDER BY rp.source_rank, cand.pos) AS rn
  FROM cand JOIN rp ON rp.journal_ids = cand.candidate
  WHERE cand.candidate <> ''
),
best AS (SELECT * FROM hits WHERE rn = 1),
jt AS (SELECT journal_ids, unnest(list_distinct(ids)) AS tok FROM cat),
pt AS (
  SELECT rp.*, unnest(list_distinct(list_transform(string_split(rp.journal_ids, ','),
                                                   lambda x: {strip_sql("x")}))) AS tok
  FROM rp
),
ahits AS (
  SELECT jt.journal_ids, pt.journal_ids AS profile_ids, pt.categories, pt.areas,
         row_number() OVER (PARTITION BY jt.journal_ids ORDER BY pt.source_rank, pt.journal_ids) AS rn
  FROM jt JOIN pt ON pt.tok = jt.tok
  WHERE jt.tok <> ''
),
abest AS (SELECT * FROM ahits WHERE rn = 1)
"""

ENRICH_JOURNALS_SQL = f"""
WITH {_LINK_BASE_SQL}
SELECT cat.journal_ids, cat.title, cat.languages, cat.publisher, cat.seal, cat.license, cat.apc,
       coalesce(best.categories, []) AS categories, coalesce(best.areas, []) AS areas,
       best.profile_ids
FROM cat LEFT JOIN best ON best.journal_ids = cat.journal_ids
"""

ENRICH_JOURNALS_ANY_ID_SQL = f"""
WITH {_LINK_BASE_SQL}
SELECT cat.journal_ids, cat.title, cat.languages, cat.publisher, cat.seal, cat.license, cat.apc,
       CASE WHEN best.profile_ids IS NOT NULL THEN best.categories ELSE coalesce(abest.categories, []) END AS categories,
       CASE WHEN best.profile_ids IS NOT NULL THEN best.areas ELSE coalesce(abest.areas, []) END AS areas,
       coalesce(best.profile_ids, abest.profile_ids) AS profile_ids
FROM cat LEFT JOIN best ON best.journal_ids = cat.journal_ids
         LEFT JOIN abest ON abest.journal_ids = cat.journal_ids
"""

JOURNALS_WITHOUT_PROFILE_SQL = f"""
SELECT e.journal_ids, e.title, a.profile_ids AS any_id_profile
FROM ({ENRICH_JOURNALS_SQL}) e JOIN ({ENRICH_JOURNALS_ANY_ID_SQL}) a ON a.journal_ids = e.journal_ids
WHERE e.profile_ids IS NULL
"""

LINK_COVERAGE_SQL = f"""
SELECT count(*) AS journals, count(e.profile_ids) AS linked_exact, count(a.profile_ids) AS linked_any_id
FROM ({ENRICH_JOURNALS_SQL}) e JOIN ({ENRICH_JOURNALS_ANY_ID_SQL}) a ON a.journal_ids = e.journal_ids
"""

UNMATCHED_RANKING_PROFILES_SQL = f"""
SELECT u.journal_ids, u.feed, CAST(len(u.categories) AS INTEGER) AS categories
FROM ({UNION_CLASSIFICATION_SOURCES_SQL}) u
WHERE u.journal_ids NOT IN (SELECT profile_ids FROM ({ENRICH_JOURNALS_SQL}) WHERE profile_ids IS NOT NULL)
"""

FLATTEN_ENTITIES_SQL = f"""
SELECT journal_ids, title, array_to_string(languages, ', ') AS languages, publisher, seal, license, apc,
       array_to_string(list_transform(categories, lambda x: CASE WHEN x.quartile IS NULL THEN x.category
                                                              ELSE x.category || ' (' || x.quartile || ')' END), '; ') AS categories,
       array_to_string(areas, '; ') AS areas
FROM ({ENRICH_JOURNALS_SQL})
"""

JOURNAL_CHILDREN_CATEGORIES_SQL = f"""
SELECT journal_ids, x.category AS category, x.quartile AS quartile
FROM (SELECT journal_ids, unnest(categories) AS x FROM ({ENRICH_JOURNALS_SQL}))
"""

JOURNAL_CHILDREN_AREAS_SQL = f"""
SELECT journal_ids, unnest(areas) AS area FROM ({ENRICH_JOURNALS_SQL})
"""

CATEGORY_QUARTILE_COUNTS_SQL = f"""
SELECT category, quartile, count(DISTINCT journal_ids) AS journals
FROM ({JOURNAL_CHILDREN_CATEGORIES_SQL}) GROUP BY category, quartile
"""

BUILD_ENRICHED_CATALOGUE_SQL = ENRICH_JOURNALS_SQL

SEARCH_COLUMNS_SQL = "journal_ids, title, languages, publisher, seal, license, apc, categories, areas"


def _category_match_sql(names: tuple[str, ...], quartile_test: str) -> str:
    """Journal ids with an entry whose category is a target name and passes the test."""
    lowered = ", ".join(f"'{n.lower()}'" for n in names)
    return f"""
    SELECT DISTINCT journal_ids FROM (SELECT journal_ids, unnest(categories) AS x FROM e)
    WHERE lower(x.category) IN (SELECT lower(category) FROM ({ALL_CATEGORIES_SQL})
                                WHERE lower(category) IN ({lowered}))
      AND ({quartile_test})
    """


J6_CATEGORIES = ("Oncology", "hematology")
J6_QUARTILES = ("Q1",)
JOURNALS_IN_CATEGORIES_WITH_QUARTILE_SQL = f"""
WITH e AS ({ENRICH_JOURNALS_SQL})
SELECT {SEARCH_COLUMNS_SQL} FROM e
WHERE journal_ids IN ({_category_match_sql(J6_CATEGORIES, "x.quartile IS NULL OR x.quartile IN ('Q1')")})
"""

J7_AREAS = ("Medicine",)
J7_LICENSES = ("CC BY-NC",)
JOURNALS_IN_AREAS_WITH_LICENSE_SQL = f"""
WITH e AS ({ENRICH_JOURNALS_SQL})
SELECT {SEARCH_COLUMNS_SQL} FROM e
WHERE contains(lower(license), 'cc by-nc')
  AND len(list_filter(areas, lambda a: lower(a) = 'medicine')) > 0
"""

DIAMOND_AREAS = ("Medicine",)
DIAMOND_CATEGORIES = ("Oncology",)
DIAMOND_QUARTILES = ("Q1", "Q2")
DIAMOND_JOURNALS_SQL = f"""
WITH e AS ({ENRICH_JOURNALS_SQL})
SELECT {SEARCH_COLUMNS_SQL} FROM e
WHERE NOT apc
  AND len(list_filter(areas, lambda a: lower(a) = 'medicine')) > 0
  AND journal_ids IN ({_category_match_sql(DIAMOND_CATEGORIES, "x.quartile IS NULL OR x.quartile IN ('Q1', 'Q2')")})
"""

RUN_SEARCH_REQUESTS_SQL = f"""
WITH e AS ({ENRICH_JOURNALS_SQL}),
known AS (SELECT DISTINCT lower(category) AS k FROM ({ALL_CATEGORIES_SQL})),
rq AS (
  SELECT request_id, kind,
         list_distinct(list_transform(coalesce(categories, []::VARCHAR[]), lambda x: lower(x))) AS cats,
         coalesce(quartiles, []::VARCHAR[]) AS qs,
         list_transform(coalesce(areas, []::VARCHAR[]), lambda x: lower(x)) AS ars,
         list_transform(coalesce(licenses, []::VARCHAR[]), lambda x: lower({strip_sql("x")})) AS lics
  FROM search_requests
),
rq2 AS (
  SELECT *,
    len(qs) = 0 OR len(list_filter(qs, lambda q: q NOT IN ('Q1', 'Q2', 'Q3', 'Q4'))) > 0 AS q_loose,
    len(list_distinct(list_filter(qs, lambda q: q IN ('Q1', 'Q2', 'Q3', 'Q4')))) = 4 AS q_all
  FROM rq
),
ent AS (SELECT journal_ids, unnest(categories) AS x FROM e),
targets AS (
  SELECT request_id, name FROM (SELECT request_id, unnest(cats) AS name FROM rq2)
  WHERE name IN (SELECT k FROM known)
),
cat_hits AS (
  SELECT rq2.request_id, rq2.kind, ent.journal_ids, ent.x.quartile AS quartile, rq2.qs, rq2.q_loose, rq2.q_all
  FROM rq2 JOIN ent ON len(rq2.cats) = 0
  UNION ALL
  SELECT rq2.request_id, rq2.kind, ent.journal_ids, ent.x.quartile, rq2.qs, rq2.q_loose, rq2.q_all
  FROM rq2 JOIN targets ON targets.request_id = rq2.request_id
           JOIN ent ON lower(ent.x.category) = targets.name
),
area_hits AS (
  SELECT rq2.request_id, rq2.kind, e.journal_ids, e.license, e.apc, rq2.lics
  FROM rq2 JOIN e ON (len(rq2.ars) = 0 AND len(e.areas) > 0)
                  OR len(list_filter(e.areas, lambda a: list_contains(rq2.ars, lower(a)))) > 0
)
SELECT DISTINCT request_id, journal_ids FROM cat_hits
WHERE kind = 'categories_with_quartile' AND (q_loose OR q_all OR quartile IS NULL OR list_contains(qs, quartile))
UNION
SELECT DISTINCT request_id, journal_ids FROM area_hits
WHERE kind = 'areas_with_license'
  AND (len(lics) = 0 OR len(list_filter(lics, lambda t: contains(lower(license), t))) > 0)
UNION
SELECT DISTINCT c.request_id, c.journal_ids FROM cat_hits c
JOIN area_hits a ON a.request_id = c.request_id AND a.journal_ids = c.journal_ids
WHERE c.kind = 'diamond' AND NOT a.apc AND (c.q_loose OR c.quartile IS NULL OR list_contains(c.qs, c.quartile))
"""


# ------------------------------------------------------------------ linking


def enrich_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue journal with the categories and areas of its exact link."""
    return Catalog(spark, folder).enriched_exact


def enrich_journals_any_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue journal, linked exactly where possible, else by a shared ISSN."""
    return Catalog(spark, folder).enriched_any


def journals_without_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Journals no profile links to exactly, with the shared-ISSN profile if any."""
    return linking.journals_without_profile(Catalog(spark, folder).linked)


def link_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue size and the journals each linking rule connects."""
    return linking.link_coverage(Catalog(spark, folder).linked)


def unmatched_ranking_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Combined ranking profiles that no journal links to exactly."""
    c = Catalog(spark, folder)
    union = rankings.union_classification_sources(c.profiles, c.ranking_ranks)
    return linking.unmatched_ranking_profiles(union, c.enriched_exact)


# ------------------------------------------------------------------ exports


# CSV settings of the flat export, used for writing and reading it back.
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def flatten_entities(
    spark: SparkSession, folder: str, out: str | None = None, fmt: str = "csv"
) -> DataFrame:
    """Write the enriched catalogue as flat text rows to ``out``; return what was written.

    CSV writes null as ``\\N`` so that it stays apart from an empty text, and values
    with commas, quotes or line breaks are quoted.
    """
    flat = export.flatten_entities(Catalog(spark, folder).enriched_exact)
    target = out or new_work_dir(spark, "flat-export")
    options = CSV_EXPORT_OPTIONS if fmt == "csv" else {}
    write_new(flat, f"{target}/journals", fmt, **options)
    reader = spark.read.schema(flat.schema).format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(f"{target}/journals")


def journal_children_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each enriched journal's categories with its own quartile, keyed by journal."""
    return export.journal_children_categories(Catalog(spark, folder).enriched_exact)


def journal_children_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Each enriched journal's areas, keyed by journal."""
    return export.journal_children_areas(Catalog(spark, folder).enriched_exact)


def category_quartile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched journals per category and own quartile."""
    children = export.journal_children_categories(Catalog(spark, folder).enriched_exact)
    return export.category_quartile_counts(children)


def build_enriched_catalogue(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the enriched catalogue and the report of lines left out for invalid ids.

    ``out/enriched`` holds one row per valid id string; ``out/rejected_lines`` the
    lines whose ids fail the ISSN pattern, with all their reasons.
    """
    c = Catalog(spark, folder)
    target = out or new_work_dir(spark, "enriched")
    write_new(c.enriched_exact, f"{target}/enriched")
    rejected = quality.validate_journal_rows(c.clean).filter(
        F.array_contains("reasons", "bad_ids")
    )
    write_new(rejected, f"{target}/rejected_lines")
    schema = c.enriched_exact.schema
    return spark.read.schema(schema).parquet(f"{target}/enriched")


# ------------------------------------------------------------------ combined searches


def journals_in_categories_with_quartile(
    spark: SparkSession,
    folder: str,
    categories: Iterable[str] | None = J6_CATEGORIES,
    quartiles: Iterable[str] | None = J6_QUARTILES,
    link: str = "exact",
) -> DataFrame:
    """Journals with one entry that is a named category in the given quartiles."""
    enriched = Catalog(spark, folder, link).enriched
    return mashups.journals_in_categories_with_quartile(enriched, categories, quartiles)


def journals_in_areas_with_license(
    spark: SparkSession,
    folder: str,
    areas: Iterable[str] | None = J7_AREAS,
    licenses: Iterable[str] | None = J7_LICENSES,
    link: str = "exact",
) -> DataFrame:
    """Journals with one of the licences that are in at least one named area."""
    enriched = Catalog(spark, folder, link).enriched
    return mashups.journals_in_areas_with_license(enriched, areas, licenses)


def diamond_journals(
    spark: SparkSession,
    folder: str,
    *,
    areas: Iterable[str] | None = DIAMOND_AREAS,
    categories: Iterable[str] | None = DIAMOND_CATEGORIES,
    quartiles: Iterable[str] | None = DIAMOND_QUARTILES,
    link: str = "exact",
) -> DataFrame:
    """Journals without APC, in a named area, with a named category in the quartiles."""
    enriched = Catalog(spark, folder, link).enriched
    return mashups.diamond_journals(enriched, areas=areas, categories=categories, quartiles=quartiles)


def run_search_requests(spark: SparkSession, folder: str, link: str = "exact") -> DataFrame:
    """All stored search requests answered: ``request_id, journal_ids`` per match."""
    c = Catalog(spark, folder, link)
    return mashups.run_search_requests(c.tables.search_requests, c.enriched)
