"""Jobs resolving batches of lookup keys against the catalogue and the rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.operators import lookups, rankings
from periodica.plans.catalog import Catalog
from periodica.plans.journals import CATALOGUE_JOURNALS_SQL, ISSN_LIST, strip_sql
from periodica.plans.linked import ENRICH_JOURNALS_SQL
from periodica.plans.rankings import ALL_AREAS_SQL, ALL_CATEGORIES_SQL, JOURNAL_PROFILES_SQL
from periodica.sources.tables import Tables

# ------------------------------------------------------------------ reference SQL

IS_ISSN_SQL = f"regexp_full_match(lookup_key, '{ISSN_LIST}')"
NORMALIZED_SQL = r"regexp_replace(lookup_key, '\s*,\s*', ', ', 'g')"
KEY_PARTS_SQL = f"list_transform(string_split(lookup_key, ','), lambda x: {strip_sql('x')})"

CLASSIFY_IDENTIFIERS_SQL = f"""
SELECT key_id,
       CASE WHEN lookup_key IS NULL THEN NULL WHEN {IS_ISSN_SQL} THEN 'issn' ELSE 'name' END AS kind,
       CASE WHEN {IS_ISSN_SQL} THEN {NORMALIZED_SQL} ELSE lookup_key END AS normalized
FROM lookup_keys
"""

_TOKENS_SQL = f"""
cat AS ({CATALOGUE_JOURNALS_SQL}),
tok AS (SELECT journal_ids, unnest(list_distinct(list_prepend(journal_ids, ids))) AS tok FROM cat)
"""

LOOKUP_JOURNALS_SQL = f"""
WITH {_TOKENS_SQL},
k AS (
  SELECT key_id, list_prepend({strip_sql("lookup_key")}, {KEY_PARTS_SQL}) AS c
  FROM lookup_keys WHERE lookup_key IS NOT NULL
),
cand AS (SELECT key_id, unnest(c) AS cand, generate_subscripts(c, 1) - 1 AS pos FROM k)
SELECT cand.key_id, tok.journal_ids, CAST(min(cand.pos) AS INTEGER) AS pos
FROM cand JOIN tok ON tok.tok = cand.cand
WHERE cand.cand <> ''
GROUP BY cand.key_id, tok.journal_ids
"""

LOOKUP_JOURNAL_FIRST_SQL = f"""
WITH {_TOKENS_SQL},
lj AS ({LOOKUP_JOURNALS_SQL}),
b AS (SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY pos, journal_ids) AS rn FROM lj)
SELECT b.key_id, k.lookup_key, c.journal_ids, c.title, c.publisher, c.license, c.apc
FROM b JOIN lookup_keys k ON k.key_id = b.key_id JOIN cat c ON c.journal_ids = b.journal_ids
WHERE b.rn = 1
"""

LOOKUP_JOURNALS_PARTIAL_SQL = f"""
WITH cat AS ({CATALOGUE_JOURNALS_SQL}),
k AS (SELECT key_id, lower({strip_sql("lookup_key")}) AS f FROM lookup_keys WHERE lookup_key IS NOT NULL)
SELECT k.key_id, cat.journal_ids FROM k JOIN cat ON contains(lower(cat.journal_ids), k.f)
WHERE k.f <> ''
"""

FIRST_RANKINGS_FEED_SQL = (
    "(SELECT feed FROM feeds WHERE kind = 'rankings' ORDER BY source_rank, feed LIMIT 1)"
)


def _first_feed_only(sql: str) -> str:
    return sql.replace(
        "FROM ranking_records",
        f"FROM (SELECT * FROM ranking_records WHERE feed = {FIRST_RANKINGS_FEED_SQL})",
    )


_ISSN_CANDIDATES_SQL = f"""
issn AS (SELECT key_id, lookup_key FROM lookup_keys WHERE {IS_ISSN_SQL}),
icand AS (
  SELECT key_id, unnest(c) AS cand, generate_subscripts(c, 1) AS pos
  FROM (SELECT key_id, list_prepend({NORMALIZED_SQL}, {KEY_PARTS_SQL}) AS c FROM issn)
),
names AS (
  SELECT key_id, lower(lookup_key) AS nk FROM lookup_keys
  WHERE lookup_key IS NOT NULL AND NOT {IS_ISSN_SQL}
)
"""

LOOKUP_CLASSIFICATION_SQL = f"""
WITH p AS ({_first_feed_only(JOURNAL_PROFILES_SQL)}),
ac AS ({_first_feed_only(ALL_CATEGORIES_SQL)}),
aa AS ({_first_feed_only(ALL_AREAS_SQL)}),
{_ISSN_CANDIDATES_SQL},
ph AS (
  SELECT key_id, cand, row_number() OVER (PARTITION BY key_id ORDER BY pos) AS rn
  FROM icand JOIN p ON p.journal_ids = icand.cand
)
SELECT key_id, 'profile' AS entity_type, cand AS value, CAST(NULL AS VARCHAR) AS quartile FROM ph WHERE rn = 1
UNION ALL
SELECT n.key_id, CASE WHEN ac.category IS NOT NULL THEN 'category' ELSE 'area' END,
       coalesce(ac.category, aa.area), CASE WHEN ac.category IS NOT NULL THEN ac.quartile END
FROM names n LEFT JOIN ac ON lower(ac.category) = n.nk LEFT JOIN aa ON lower(aa.area) = n.nk
WHERE ac.category IS NOT NULL OR aa.area IS NOT NULL
"""

RESOLVE_ENTITIES_SQL = f"""
WITH {_TOKENS_SQL},
e AS ({ENRICH_JOURNALS_SQL}),
ac AS ({ALL_CATEGORIES_SQL}),
aa AS ({ALL_AREAS_SQL}),
{_ISSN_CANDIDATES_SQL},
jh AS (
  SELECT icand.key_id, tok.journal_ids, min(icand.pos) AS pos
  FROM icand JOIN tok ON tok.tok = icand.cand WHERE icand.cand <> ''
  GROUP BY icand.key_id, tok.journal_ids
),
jb AS (
  SELECT key_id, journal_ids FROM (
    SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY pos, journal_ids) AS rn FROM jh
  ) WHERE rn = 1
)
SELECT k.key_id,
       CASE WHEN jb.journal_ids IS NOT NULL THEN 'journal' WHEN ac.category IS NOT NULL THEN 'category'
            WHEN aa.area IS NOT NULL THEN 'area' END AS entity_type,
       e.journal_ids, e.title, e.categories, e.areas,
       CASE WHEN jb.journal_ids IS NULL THEN ac.category END AS category,
       CASE WHEN jb.journal_ids IS NULL AND ac.category IS NOT NULL THEN ac.quartile END AS quartile,
       CASE WHEN jb.journal_ids IS NULL AND ac.category IS NULL THEN aa.area END AS area
FROM lookup_keys k
LEFT JOIN jb ON jb.key_id = k.key_id
LEFT JOIN e ON e.journal_ids = jb.journal_ids
LEFT JOIN names n ON n.key_id = k.key_id
LEFT JOIN ac ON lower(ac.category) = n.nk
LEFT JOIN aa ON lower(aa.area) = n.nk
"""


# ------------------------------------------------------------------ jobs


def classify_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Each lookup key as an ISSN list (spacing normalized) or a name."""
    return lookups.classify_identifiers(Tables(spark, folder).lookup_keys)


def lookup_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue journal each key's id string or ids hit, with the first position."""
    c = Catalog(spark, folder)
    return lookups.lookup_journals(c.tables.lookup_keys, c.catalogue)


def lookup_journal_first(spark: SparkSession, folder: str) -> DataFrame:
    """The single best catalogue journal per key."""
    c = Catalog(spark, folder)
    return lookups.lookup_journal_first(c.tables.lookup_keys, c.catalogue)


def lookup_journals_partial(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue journals whose id string contains a key as a fragment."""
    c = Catalog(spark, folder)
    return lookups.lookup_journals_partial(c.tables.lookup_keys, c.catalogue)


def lookup_classification(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    """Keys resolved within one ranking feed (default: the one consulted first)."""
    c = Catalog(spark, folder)
    name = feed if feed is not None else c.tables.first_feed("rankings")
    records = c.records_of(name)
    one_rank = c.ranking_ranks.filter(F.col("feed") == name)
    return lookups.lookup_classification(
        c.tables.lookup_keys,
        rankings.journal_profiles(records),
        rankings.all_categories(records, one_rank),
        rankings.all_areas(records),
    )


def resolve_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Each key resolved to its enriched journal, else its category, else its area."""
    c = Catalog(spark, folder)
    return lookups.resolve_entities(
        c.tables.lookup_keys, c.catalogue, c.enriched_exact, c.categories, c.areas
    )
