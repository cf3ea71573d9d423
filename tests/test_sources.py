"""Questions to chosen sources equal the jobs over all feeds where all are chosen."""

from __future__ import annotations

import pytest
from support import data_dir, spark_rows

from periodica.plans import journals, linked, lookups, rankings
from periodica.plans.sources import Sources, ask_chosen_sources


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def everything(spark, folder):
    return Sources(spark, folder, None, None)


QUESTIONS = {
    journals.journals_with_title: lambda s: s.journals_with_title(journals.TITLE_TEXT),
    journals.journals_published_by: lambda s: s.journals_published_by(journals.PUBLISHER_TEXT),
    journals.journals_with_apc: lambda s: s.journals_with_apc(),
    journals.journals_with_seal: lambda s: s.journals_with_seal(),
    rankings.all_categories: lambda s: s.all_categories(),
    rankings.all_areas: lambda s: s.all_areas(),
    rankings.categories_with_quartile: lambda s: s.categories_with_quartile(rankings.QUARTILES),
    rankings.categories_in_areas: lambda s: s.categories_in_areas(rankings.AREA_NAMES),
    rankings.areas_of_categories: lambda s: s.areas_of_categories(rankings.CATEGORY_NAMES),
    linked.journals_in_categories_with_quartile: lambda s: s.journals_in_categories_with_quartile(linked.J6_CATEGORIES, linked.J6_QUARTILES),
    linked.journals_in_areas_with_license: lambda s: s.journals_in_areas_with_license(linked.J7_AREAS, linked.J7_LICENSES),
    linked.diamond_journals: lambda s: s.diamond_journals(linked.DIAMOND_AREAS, linked.DIAMOND_CATEGORIES, linked.DIAMOND_QUARTILES),
}


@pytest.mark.parametrize("job", QUESTIONS, ids=[j.__name__ for j in QUESTIONS])
def test_all_feeds_answer_as_the_job(spark, folder, everything, job):
    assert spark_rows(QUESTIONS[job](everything)) == spark_rows(job(spark, folder))


def test_single_keys_are_looked_up_as_stored_ones(spark, folder, everything):
    keys = spark.read.parquet(f"{folder}/lookup_keys.parquet").filter("lookup_key is not null").orderBy("key_id").limit(40).collect()
    stored = {r.key_id: r for r in lookups.resolve_entities(spark, folder).collect()}
    found = everything.lookup(*[k.lookup_key for k in keys]).collect()
    assert len(found) == len(keys) and any(r.entity_type == "journal" for r in found)
    for r in found:
        assert r[1:] == stored[keys[r.key_id].key_id][1:]
