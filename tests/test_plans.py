"""Physical plans: no Python UDF, no cartesian product, filters and columns reach the scan."""

from __future__ import annotations

import pytest
from support import data_dir

from periodica.plans import journals, linked, lookups, rankings

JOBS = [
    journals.catalogue_journals,
    journals.journals_with_title,
    journals.journal_attribute_history,
    journals.profile_journal_feed,
    journals.repeated_journal_lines,
    rankings.all_categories,
    rankings.journal_profiles,
    rankings.categories_in_areas,
    linked.enrich_journals,
    linked.enrich_journals_any_id,
    linked.run_search_requests,
    linked.diamond_journals,
    lookups.lookup_journals_partial,
    lookups.resolve_entities,
    lookups.lookup_classification,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian_product(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, op


def test_exact_title_search_pushes_its_filter_into_the_scan(spark):
    df = journals.journals_with_exact_title(spark, data_dir("sf0.001"), title="Annals of Cardiology")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(title), EqualTo(title,Annals of Cardiology)]" in text
    assert "ReadSchema: struct<line_id:bigint,feed:string,title:string,issn:string,eissn:string,publisher:string>" in text


def test_catalogue_reads_only_the_columns_it_needs(spark):
    text = plan_text(journals.catalogue_journals(spark, data_dir("sf0.001")))
    assert "apc_amount" not in text and "keywords" not in text and "journal_url" not in text


def test_catalogue_shuffles_lines_once(spark):
    text = plan_text(journals.catalogue_journals(spark, data_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning") == 1
    assert "Partial" in text[text.index("Exchange hashpartitioning") :]  # lines of worse feeds go before it


@pytest.mark.parametrize("job", [linked.enrich_journals, linked.enrich_journals_any_id, linked.link_coverage, linked.journals_without_profile])
def test_linking_reads_the_lines_once(spark, job):
    scans = [line for line in plan_text(job(spark, data_dir("sf0.001"))).splitlines() if "FileScan" in line]
    assert sum("eissn#" in line for line in scans) == 1


@pytest.mark.parametrize(
    "job", [rankings.assignments_by_value, rankings.category_area_pairs_by_area, rankings.category_area_pairs_by_category]
)
def test_assignment_searches_remove_duplicates_last(spark, job):
    assert plan_text(job(spark, data_dir("sf0.001"))).count("Exchange") == 1
