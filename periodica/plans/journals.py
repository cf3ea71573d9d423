"""Jobs over the directory dumps: cleaning, the merged catalogue and its searches.

Each job takes a session and the folder holding the input tables. The ``*_SQL``
constants state the same results in plain SQL over the input tables (as named
views); the tests compare each job with its statement.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from periodica.operators import catalogue as cat
from periodica.operators import cleaning, filters, history, profiling, quality
from periodica.plans.catalog import Catalog
from periodica.sources.tables import Tables

# ------------------------------------------------------------------ reference SQL

STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
ISSN_LIST = r"^[0-9]{4}-[0-9]{3,4}X?(\s*,\s*[0-9]{4}-[0-9]{3,4}X?)*$"
MISSING_LIST = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')"


def strip_sql(x: str) -> str:
    return STRIP.format(x=x)


CLEAN_JOURNALS_SQL = f"""
SELECT line_id, feed, journal_ids, title, languages, publisher, seal, license, apc,
       coalesce(regexp_full_match(journal_ids, '{ISSN_LIST}'), false) AS ids_valid
FROM (
  SELECT line_id, feed,
    array_to_string(list_filter([{strip_sql("coalesce(issn, '')")}, {strip_sql("coalesce(eissn, '')")}],
                                lambda x: x <> ''), ', ') AS journal_ids,
    coalesce(title, '') AS title,
    list_transform(string_split(coalesce(languages, ''), ','), lambda x: {strip_sql("x")}) AS languages,
    coalesce(publisher, '') AS publisher,
    coalesce(lower(seal) = 'yes', false) AS seal,
    coalesce(license, '') AS license,
    coalesce(lower(apc) = 'yes', false) AS apc
  FROM journal_rows
)
"""

MERGE_LANGUAGES_SQL = f"""
WITH c AS ({CLEAN_JOURNALS_SQL}),
parts AS (
  SELECT feed, journal_ids, title, publisher, seal, license, apc, line_id,
         unnest(languages) AS language, generate_subscripts(languages, 1) AS pos
  FROM c
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY feed, journal_ids, title, publisher, seal, license, apc, language
    ORDER BY line_id, pos) AS rn
  FROM parts
)
SELECT feed, journal_ids, title, publisher, seal, license, apc,
       list(language ORDER BY line_id, pos) FILTER (WHERE rn = 1) AS languages,
       min(line_id) AS first_line_id,
       count(DISTINCT line_id) AS lines
FROM ranked
GROUP BY feed, journal_ids, title, publisher, seal, license, apc
"""

CATALOGUE_JOURNALS_SQL = f"""
WITH c AS ({CLEAN_JOURNALS_SQL}),
m AS ({MERGE_LANGUAGES_SQL}),
v AS (
  SELECT c.*, f.source_rank,
         row_number() OVER (PARTITION BY c.journal_ids ORDER BY f.source_rank, c.line_id) AS rn
  FROM c JOIN feeds f ON f.feed = c.feed AND f.kind = 'journals'
  WHERE c.ids_valid
)
SELECT v.journal_ids,
       list_transform(string_split(v.journal_ids, ','), lambda x: {strip_sql("x")}) AS ids,
       v.title, m.languages, v.publisher, v.seal, v.license, v.apc, v.feed
FROM v JOIN m
  ON m.feed = v.feed AND m.journal_ids = v.journal_ids AND m.title = v.title
 AND m.publisher = v.publisher AND m.seal = v.seal AND m.license = v.license AND m.apc = v.apc
WHERE v.rn = 1
"""

JOURNAL_COLUMNS_SQL = "journal_ids, title, languages, publisher, seal, license, apc"


def _catalogue_filter_sql(where: str) -> str:
    return f"SELECT {JOURNAL_COLUMNS_SQL} FROM ({CATALOGUE_JOURNALS_SQL}) WHERE {where}"


# ------------------------------------------------------------------ cleaning


def clean_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Every directory line cleaned: id string, languages, flags and id validity."""
    return cleaning.clean_journals(Tables(spark, folder).journal_rows)


def merge_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a feed equal in ids and attributes merged, languages pooled."""
    return cleaning.merge_languages(Catalog(spark, folder).clean)


def catalogue_journals(spark: SparkSession, folder: str) -> DataFrame:
    """The merged catalogue: one row per valid id string, highest-precedence feed wins."""
    return Catalog(spark, folder).catalogue.select(*cat.CATALOGUE_COLUMNS)


# ------------------------------------------------------------------ catalogue searches

TITLE_TEXT = "studies"
JOURNALS_WITH_TITLE_SQL = _catalogue_filter_sql(f"contains(lower(title), '{TITLE_TEXT}')")


def journals_with_title(spark: SparkSession, folder: str, text: str = TITLE_TEXT) -> DataFrame:
    """Catalogue journals whose title contains ``text``, ignoring case."""
    return filters.journals_with_title(Catalog(spark, folder).catalogue, text)


PUBLISHER_TEXT = "press"
JOURNALS_PUBLISHED_BY_SQL = _catalogue_filter_sql(f"contains(lower(publisher), '{PUBLISHER_TEXT}')")


def journals_published_by(
    spark: SparkSession, folder: str, text: str = PUBLISHER_TEXT
) -> DataFrame:
    """Catalogue journals whose publisher contains ``text``, ignoring case."""
    return filters.journals_published_by(Catalog(spark, folder).catalogue, text)


LICENSE_TERMS = ("CC BY-NC", " own ")
JOURNALS_WITH_LICENSE_SQL = _catalogue_filter_sql(
    "contains(lower(license), 'cc by-nc') OR contains(lower(license), 'own')"
)


def journals_with_license(
    spark: SparkSession, folder: str, licenses: Iterable[str] | None = LICENSE_TERMS
) -> DataFrame:
    """Catalogue journals whose licence contains any of the terms, ignoring case."""
    return filters.journals_with_license(Catalog(spark, folder).catalogue, licenses)


JOURNALS_WITH_APC_SQL = _catalogue_filter_sql("apc")


def journals_with_apc(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue journals that charge an article processing charge."""
    return filters.journals_with_apc(Catalog(spark, folder).catalogue)


JOURNALS_WITH_SEAL_SQL = _catalogue_filter_sql("seal")


def journals_with_seal(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue journals holding the directory's seal."""
    return filters.journals_with_seal(Catalog(spark, folder).catalogue)


# ------------------------------------------------------------------ history and checks

JOURNAL_ATTRIBUTE_HISTORY_SQL = f"""
WITH c AS ({CLEAN_JOURNALS_SQL}),
first_lines AS (
  SELECT c.*, f.delivered_at,
         row_number() OVER (PARTITION BY c.journal_ids, c.feed ORDER BY c.line_id) AS rn
  FROM c JOIN feeds f ON f.feed = c.feed AND f.kind = 'journals'
  WHERE c.ids_valid
),
per_feed AS (SELECT * FROM first_lines WHERE rn = 1),
marked AS (
  SELECT *, CASE WHEN lag({{'t': title, 'l': languages, 'p': publisher, 's': seal, 'li': license, 'a': apc}})
                   OVER w IS NOT DISTINCT FROM {{'t': title, 'l': languages, 'p': publisher, 's': seal, 'li': license, 'a': apc}}
              THEN 0 ELSE 1 END AS starts
  FROM per_feed
  WINDOW w AS (PARTITION BY journal_ids ORDER BY delivered_at, feed)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY journal_ids ORDER BY delivered_at, feed
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version_no
  FROM marked
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY journal_ids, version_no ORDER BY delivered_at, feed) AS vr,
         count(*) OVER (PARTITION BY journal_ids, version_no) AS dumps
  FROM numbered
)
SELECT journal_ids, CAST(version_no AS INTEGER) AS version_no, feed AS first_feed,
       timezone('UTC', delivered_at) AS valid_from, CAST(dumps AS INTEGER) AS dumps,
       title, languages, publisher, seal, license, apc
FROM firsts WHERE vr = 1
"""


def journal_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per id string, the runs of successive dumps with unchanged attributes."""
    c = Catalog(spark, folder)
    return history.journal_attribute_history(c.clean, c.tables.feeds)


DUMP_CHANGES_SQL = rf"""
WITH c AS ({CLEAN_JOURNALS_SQL}),
presence AS (SELECT DISTINCT feed, journal_ids FROM c WHERE ids_valid),
dumps AS (
  SELECT feed, delivered_at,
         lag(feed) OVER (PARTITION BY regexp_replace(feed, '-\d{{4}}(-w\d+)?$', '')
                         ORDER BY delivered_at, feed) AS previous
  FROM feeds WHERE kind = 'journals'
)
SELECT d.feed, timezone('UTC', d.delivered_at) AS delivered_at,
       (SELECT count(*) FROM presence p WHERE p.feed = d.feed) AS journals,
       (SELECT count(*) FROM presence p WHERE p.feed = d.feed AND p.journal_ids NOT IN
          (SELECT journal_ids FROM presence q WHERE q.feed IS NOT DISTINCT FROM d.previous)) AS added,
       (SELECT count(*) FROM presence q WHERE d.previous IS NOT NULL AND q.feed = d.previous AND q.journal_ids NOT IN
          (SELECT journal_ids FROM presence p WHERE p.feed = d.feed)) AS dropped
FROM dumps d
"""


def dump_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump: journals listed, added since the previous dump and dropped from it."""
    c = Catalog(spark, folder)
    return history.dump_changes(c.clean, c.tables.feeds)


REPEATED_JOURNAL_LINES_SQL = """
SELECT line_id, feed, first_line_id FROM (
  SELECT line_id, feed,
         min(line_id) OVER (PARTITION BY feed, title, issn, eissn, languages, publisher, seal, license, apc,
                                         apc_amount, keywords, journal_url, country, added_on,
                                         last_updated) AS first_line_id
  FROM journal_rows
) WHERE line_id > first_line_id
"""


def repeated_journal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeating an earlier line of the same dump in every column but the id."""
    return quality.repeated_journal_lines(Tables(spark, folder).journal_rows)


# ------------------------------------------------------------------ profiling


def _feed_lines(spark: SparkSession, folder: str, feed: str | None) -> DataFrame:
    tables = Tables(spark, folder)
    name = feed if feed is not None else tables.first_feed("journals")
    return Catalog(spark, folder).lines_of([name])


FIRST_JOURNALS_FEED_SQL = (
    "(SELECT feed FROM feeds WHERE kind = 'journals' ORDER BY source_rank, feed LIMIT 1)"
)

_PROFILE_CELLS = ", ".join(
    f"{{'column_name': '{c}', 'value': CASE WHEN {c} IS NULL OR {c} IN {MISSING_LIST} THEN NULL ELSE {c} END}}"
    for c in profiling.PROFILED_COLUMNS
)

PROFILE_JOURNAL_FEED_SQL = f"""
WITH lines AS (SELECT * FROM journal_rows WHERE feed = {FIRST_JOURNALS_FEED_SQL}),
cells AS (SELECT unnest([{_PROFILE_CELLS}], recursive := true) FROM lines),
counts AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY column_name, value),
tops AS (
  SELECT column_name, value, n,
         row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn
  FROM counts WHERE value IS NOT NULL
)
SELECT c.column_name,
       CAST(sum(c.n) AS BIGINT) AS rows,
       CAST(coalesce(sum(c.n) FILTER (WHERE c.value IS NOT NULL), 0) AS BIGINT) AS non_missing,
       CAST(count(c.value) AS BIGINT) AS distinct_values,
       any_value(t.value) AS top_value,
       CAST(coalesce(any_value(t.n), 0) AS BIGINT) AS top_count
FROM counts c LEFT JOIN tops t ON t.column_name = c.column_name AND t.rn = 1
GROUP BY c.column_name
"""


def profile_journal_feed(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    """Column profile of one dump (default: the dump consulted first)."""
    return profiling.profile_journal_feed(_feed_lines(spark, folder, feed))


EXACT_TITLE = "Annals of Cardiology"
JOURNALS_WITH_EXACT_TITLE_SQL = f"""
SELECT line_id, feed, title, issn, eissn, publisher FROM journal_rows WHERE title = '{EXACT_TITLE}'
"""


def journals_with_exact_title(
    spark: SparkSession, folder: str, title: str = EXACT_TITLE
) -> DataFrame:
    """Directory lines whose title equals ``title`` exactly."""
    return profiling.journals_with_exact_title(Tables(spark, folder).journal_rows, title)


DISTINCT_PUBLISHERS_SQL = f"""
SELECT DISTINCT CASE WHEN publisher IS NULL OR publisher IN {MISSING_LIST} THEN NULL ELSE publisher END AS publisher
FROM journal_rows WHERE feed = {FIRST_JOURNALS_FEED_SQL}
"""


def distinct_publishers(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    """Distinct publishers of one dump, all missing values as one null."""
    return profiling.distinct_publishers(_feed_lines(spark, folder, feed))


PUBLISHER_COUNTS_SQL = f"""
SELECT publisher, count(*) AS lines FROM journal_rows
WHERE feed = {FIRST_JOURNALS_FEED_SQL} AND publisher IS NOT NULL AND publisher NOT IN {MISSING_LIST}
GROUP BY publisher ORDER BY lines DESC, publisher
"""


def publisher_counts(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    """Lines per publisher of one dump, most frequent first."""
    return profiling.publisher_counts(_feed_lines(spark, folder, feed))


PUBLISHER_JOURNALS_PER_DUMP_SQL = f"""
WITH c AS ({CLEAN_JOURNALS_SQL})
SELECT j.feed, j.publisher, count(*) AS lines,
       count(DISTINCT CASE WHEN c.ids_valid THEN c.journal_ids END) AS journals
FROM journal_rows j JOIN c ON c.line_id = j.line_id
WHERE j.publisher IS NOT NULL AND j.publisher NOT IN {MISSING_LIST}
GROUP BY j.feed, j.publisher
"""


def publisher_journals_per_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump and publisher: lines and distinct valid journals, over all dumps."""
    return profiling.publisher_journals_per_dump(Tables(spark, folder).journal_rows)


def approx_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of all dumps with sketched distinct counts."""
    return profiling.approx_profile_columns(Tables(spark, folder).journal_rows)


def approx_distinct_journals_per_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump, valid lines and a sketched count of distinct journals."""
    return profiling.approx_distinct_journals_per_feed(Tables(spark, folder).journal_rows)
