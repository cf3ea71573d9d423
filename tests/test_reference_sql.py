"""Every job with a reference SQL statement returns exactly what the statement returns.

Both run over the same input tables: the job on Spark, the statement on DuckDB with
the tables as views. Rows are compared as multisets, columns by name and order.
"""

from __future__ import annotations

import pytest
from support import data_dir, diff, spark_rows, sql_connection, sql_rows

from periodica.plans import journals, linked, loads, lookups, rankings

PAIRS = [
    (journals, "clean_journals", "CLEAN_JOURNALS_SQL"),
    (journals, "merge_languages", "MERGE_LANGUAGES_SQL"),
    (journals, "catalogue_journals", "CATALOGUE_JOURNALS_SQL"),
    (journals, "journals_with_title", "JOURNALS_WITH_TITLE_SQL"),
    (journals, "journals_published_by", "JOURNALS_PUBLISHED_BY_SQL"),
    (journals, "journals_with_license", "JOURNALS_WITH_LICENSE_SQL"),
    (journals, "journals_with_apc", "JOURNALS_WITH_APC_SQL"),
    (journals, "journals_with_seal", "JOURNALS_WITH_SEAL_SQL"),
    (journals, "journal_attribute_history", "JOURNAL_ATTRIBUTE_HISTORY_SQL"),
    (journals, "dump_changes", "DUMP_CHANGES_SQL"),
    (journals, "publisher_journals_per_dump", "PUBLISHER_JOURNALS_PER_DUMP_SQL"),
    (journals, "repeated_journal_lines", "REPEATED_JOURNAL_LINES_SQL"),
    (journals, "profile_journal_feed", "PROFILE_JOURNAL_FEED_SQL"),
    (journals, "journals_with_exact_title", "JOURNALS_WITH_EXACT_TITLE_SQL"),
    (journals, "distinct_publishers", "DISTINCT_PUBLISHERS_SQL"),
    (journals, "publisher_counts", "PUBLISHER_COUNTS_SQL"),
    (rankings, "flatten_rankings", "FLATTEN_RANKINGS_SQL"),
    (rankings, "journal_profiles", "JOURNAL_PROFILES_SQL"),
    (rankings, "all_categories", "ALL_CATEGORIES_SQL"),
    (rankings, "all_areas", "ALL_AREAS_SQL"),
    (rankings, "union_classification_sources", "UNION_CLASSIFICATION_SOURCES_SQL"),
    (rankings, "assignments_by_value", "ASSIGNMENTS_BY_VALUE_SQL"),
    (rankings, "categories_with_quartile", "CATEGORIES_WITH_QUARTILE_SQL"),
    (rankings, "category_area_pairs_by_area", "CATEGORY_AREA_PAIRS_BY_AREA_SQL"),
    (rankings, "category_area_pairs_by_category", "CATEGORY_AREA_PAIRS_BY_CATEGORY_SQL"),
    (rankings, "categories_in_areas", "CATEGORIES_IN_AREAS_SQL"),
    (rankings, "areas_of_categories", "AREAS_OF_CATEGORIES_SQL"),
    (linked, "enrich_journals", "ENRICH_JOURNALS_SQL"),
    (linked, "enrich_journals_any_id", "ENRICH_JOURNALS_ANY_ID_SQL"),
    (linked, "journals_without_profile", "JOURNALS_WITHOUT_PROFILE_SQL"),
    (linked, "link_coverage", "LINK_COVERAGE_SQL"),
    (linked, "unmatched_ranking_profiles", "UNMATCHED_RANKING_PROFILES_SQL"),
    (linked, "flatten_entities", "FLATTEN_ENTITIES_SQL"),
    (linked, "journal_children_categories", "JOURNAL_CHILDREN_CATEGORIES_SQL"),
    (linked, "journal_children_areas", "JOURNAL_CHILDREN_AREAS_SQL"),
    (linked, "category_quartile_counts", "CATEGORY_QUARTILE_COUNTS_SQL"),
    (linked, "build_enriched_catalogue", "BUILD_ENRICHED_CATALOGUE_SQL"),
    (linked, "journals_in_categories_with_quartile", "JOURNALS_IN_CATEGORIES_WITH_QUARTILE_SQL"),
    (linked, "journals_in_areas_with_license", "JOURNALS_IN_AREAS_WITH_LICENSE_SQL"),
    (linked, "diamond_journals", "DIAMOND_JOURNALS_SQL"),
    (linked, "run_search_requests", "RUN_SEARCH_REQUESTS_SQL"),
    (lookups, "classify_identifiers", "CLASSIFY_IDENTIFIERS_SQL"),
    (lookups, "lookup_journals", "LOOKUP_JOURNALS_SQL"),
    (lookups, "lookup_journal_first", "LOOKUP_JOURNAL_FIRST_SQL"),
    (lookups, "lookup_journals_partial", "LOOKUP_JOURNALS_PARTIAL_SQL"),
    (lookups, "lookup_classification", "LOOKUP_CLASSIFICATION_SQL"),
    (lookups, "resolve_entities", "RESOLVE_ENTITIES_SQL"),
    (loads, "validate_journal_rows", "VALIDATE_JOURNAL_ROWS_SQL"),
    (loads, "validate_ranking_records", "VALIDATE_RANKING_RECORDS_SQL"),
    (loads, "issn_clusters", "ISSN_CLUSTERS_SQL"),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return sql_connection(folder)


@pytest.mark.parametrize("module,job,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_equals_reference_sql(spark, folder, con, module, job, sql):
    df = getattr(module, job)(spark, folder)
    got = spark_rows(df)
    cols, want = sql_rows(con, getattr(module, sql))
    assert list(df.columns) == cols
    assert got == want, diff(got, want)
