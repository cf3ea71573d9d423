"""Laws the jobs obey, checked on the small test folders."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from support import data_dir, spark_rows, sql_connection, sql_rows

from periodica.operators import export, mashups, triples
from periodica.operators.catalogue import catalogue_journals
from periodica.operators.cleaning import clean_journals
from periodica.plans import journals, linked, loads, lookups
from periodica.plans.catalog import Catalog
from periodica.schemas import SEARCH_REQUESTS
from periodica.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_triples_round_trip(spark, folder):
    lines = Tables(spark, folder).journal_rows
    t = triples.journals_to_triples(lines)
    per_subject = t.groupBy("subject").count()
    assert per_subject.filter("count <> 8").count() == 0
    back = spark_rows(triples.triples_to_journals(t).drop("subject"))
    _, content = sql_rows(sql_connection(folder), loads.TRIPLES_TO_JOURNALS_CONTENT_SQL)
    assert back == content


def test_loading_twice_equals_loading_once(spark, folder, tmp_path):
    lines = Tables(spark, folder).journal_rows
    table = str(tmp_path / "t")
    once = spark_rows(loads.load_triples(lines, table))
    feeds = [r["feed"] for r in lines.select("feed").distinct().collect()][:3]
    again = spark_rows(loads.load_triples(lines.filter(F.col("feed").isin(*feeds)), table))
    assert once == again
    assert once == spark_rows(triples.journals_to_triples(lines))


def test_a_load_adds_what_a_stored_subject_lacks(spark, folder, tmp_path):
    lines, table = Tables(spark, folder).journal_rows, str(tmp_path / "t")
    whole = triples.journals_to_triples(lines)
    some = whole.filter("predicate like '%e' or crc32(subject) % 3 = 0").withColumn("feed", F.lit("a"))
    some.write.partitionBy("feed").parquet(table)
    assert spark_rows(loads.load_triples(lines, table)) == spark_rows(whole)


def test_loading_shuffles_no_single_triples(spark, folder, tmp_path):
    lines = Tables(spark, folder).journal_rows
    stored = loads.load_triples(lines.filter("line_id % 3 = 0"), str(tmp_path / "t")).hint("merge")
    plan = triples.missing_triples(lines, stored)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("predicate" in line for line in shuffles)


def test_loading_keeps_equal_lines_once_without_sorting_them(spark, folder):
    lines = Tables(spark, folder).journal_rows
    plan = triples.distinct_content(lines)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_a_load_stores_shared_content_under_the_first_feed_by_name(spark, folder, tmp_path):
    line = Tables(spark, folder).journal_rows.filter("feed is not null").limit(1)
    feeds = F.explode(F.array(*map(F.lit, ("b", "c", "a")), F.lit(None)))
    loads.load_triples(line.withColumn("feed", feeds), str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert [r["feed"] for r in stored.select("feed").collect()] == ["a"] * 8


def test_a_load_that_stops_while_writing_is_completed_by_the_next(spark, folder, tmp_path):
    lines, table = Tables(spark, folder).journal_rows, str(tmp_path / "t")
    loads.load_triples(lines.filter("line_id % 3 = 0"), table)
    before = spark_rows(loads.stored_triples(spark, table))
    # Made up for this test: some lines stop the task that writes them.
    stopping = lines.repartition(8).withColumn("title", F.expr("if(line_id % 500 = 499, raise_error('stopped'), title)"))
    with pytest.raises(Exception, match="stopped"):
        loads.load_triples(stopping, table)
    assert spark_rows(loads.stored_triples(spark, table)) == before
    assert spark_rows(loads.load_triples(lines, table)) == spark_rows(triples.journals_to_triples(lines))


def test_ranking_load_replaces_the_table(spark, folder, tmp_path):
    path = str(tmp_path / "a")
    feeds = [r["feed"] for r in Tables(spark, folder).feeds.filter("kind = 'rankings'").collect()]
    first = {r["record_id"] for r in loads.load_ranking_feed(spark, folder, feed=feeds[0], table_path=path).collect()}
    second = loads.load_ranking_feed(spark, folder, feed=feeds[1], table_path=path)
    assert first and first.isdisjoint({r["record_id"] for r in second.collect()})
    assert spark_rows(second) == spark_rows(
        loads.load_ranking_feed(spark, folder, feed=feeds[1], table_path=str(tmp_path / "b"))
    )
    assert loads.load_ranking_feed(spark, folder, feed="no such feed", table_path=path).isEmpty()


def test_exact_links_are_kept_by_the_wider_rule(spark, folder):
    c = Catalog(spark, folder)
    exact = {r["journal_ids"]: r["profile_ids"] for r in c.enriched_exact.collect()}
    wide = {r["journal_ids"]: r["profile_ids"] for r in c.enriched_any.collect()}
    assert exact.keys() == wide.keys()
    for k, v in exact.items():
        if v is not None:
            assert wide[k] == v
    cov = linked.link_coverage(spark, folder).first()
    assert cov["linked_exact"] <= cov["linked_any_id"] <= cov["journals"]


def test_diamond_is_within_the_category_search(spark, folder):
    e = Catalog(spark, folder).enriched
    for cats, qs in [(["Oncology"], ["Q1"]), ([], ["Q2", "Q3"]), (["Hematology", "law"], [])]:
        d = {r["journal_ids"] for r in mashups.diamond_journals(e, areas=[], categories=cats, quartiles=qs).collect()}
        j6 = {r["journal_ids"] for r in mashups.journals_in_categories_with_quartile(e, cats, qs).collect()}
        assert d <= j6


def test_stored_requests_match_one_search_at_a_time(spark, folder):
    """The join-based batch answers equal the per-request filters (brute force)."""
    c = Catalog(spark, folder)
    e = c.enriched
    requests = c.tables.search_requests.collect()
    batch = Counter((r["request_id"], r["journal_ids"]) for r in linked.run_search_requests(spark, folder).collect())
    want: Counter = Counter()
    for r in requests:
        if r["kind"] == "categories_with_quartile":
            hits = mashups.journals_in_categories_with_quartile(e, r["categories"], r["quartiles"])
        elif r["kind"] == "areas_with_license":
            hits = mashups.journals_in_areas_with_license(e, r["areas"], r["licenses"])
        elif r["kind"] == "diamond":
            hits = mashups.diamond_journals(e, areas=r["areas"], categories=r["categories"], quartiles=r["quartiles"])
        else:
            continue
        want.update((r["request_id"], h["journal_ids"]) for h in hits.select("journal_ids").collect())
    assert batch == want


def test_answers_for_a_popular_name_are_spread_over_tasks(spark):
    """Made-up journals of one category; one request id comes twice with different names."""
    entries = "array(named_struct('category', 'Law', 'quartile', 'Q1'), named_struct('category', 'Ethics', 'quartile', null))"
    journals = spark.range(2000).selectExpr("cast(id as string) journal_ids", "'CC BY' license", "false apc", f"{entries} categories", "array('Arts') areas")
    kind = "categories_with_quartile"
    asked = [(1, kind, ["law", "ethics"], ["Q1"], None, None), (2, kind, ["law"], ["Q2"], None, None)]
    asked += [(i, kind, [name], None, None, None) for i in (3, None) for name in ("law", "ethics")]
    found = mashups.run_search_requests(spark.createDataFrame(asked, SEARCH_REQUESTS), journals)
    assert Counter(r["request_id"] for r in found.collect()) == {1: 2000, 3: 2000, None: 2000}
    per_task = found.filter("request_id = 1").groupBy(F.spark_partition_id()).count()
    assert per_task.agg(F.max("count")).first()[0] < 400


def test_odd_requests(spark, folder):
    """Made-up requests: unknown kind, null lists, invalid quartiles, blank licences."""
    c = Catalog(spark, folder)
    reqs = spark.createDataFrame(
        [
            (1, "unknown", ["Oncology"], ["Q1"], None, None),
            (2, "categories_with_quartile", None, None, None, None),
            (3, "categories_with_quartile", ["ONCOLOGY", "oncology"], ["Q1", "Q2", "Q3", "Q4"], None, None),
            (4, "diamond", ["Oncology"], ["Q1", "Q2", "Q3", "Q4"], [], None),
            (5, "areas_with_license", None, None, ["medicine"], ["  cc by  ", ""]),
            (6, "areas_with_license", None, None, [None], [None]),
            (7, "areas_with_license", None, None, ["medicine"], ["\u00a0cc by"]),
            (8, "diamond", [None], [None], ["medicine", None], None),
        ],
        SEARCH_REQUESTS,
    )
    got = Counter((r["request_id"], r["journal_ids"]) for r in mashups.run_search_requests(reqs, c.enriched).collect())
    e = c.enriched
    want: Counter = Counter()
    want.update((2, r["journal_ids"]) for r in mashups.journals_in_categories_with_quartile(e, None, None).collect())
    want.update((3, r["journal_ids"]) for r in mashups.journals_in_categories_with_quartile(e, ["oncology"], ["Q1", "Q2", "Q3", "Q4"]).collect())
    want.update((4, r["journal_ids"]) for r in mashups.diamond_journals(e, areas=[], categories=["Oncology"], quartiles=["Q1", "Q2", "Q3", "Q4"]).collect())
    want.update((5, r["journal_ids"]) for r in mashups.journals_in_areas_with_license(e, ["medicine"], ["  cc by  ", ""]).collect())
    want.update((6, r["journal_ids"]) for r in mashups.journals_in_areas_with_license(e, [None], [None]).collect())
    want.update((7, r["journal_ids"]) for r in mashups.journals_in_areas_with_license(e, ["medicine"], ["\u00a0cc by"]).collect())
    want.update((8, r["journal_ids"]) for r in mashups.diamond_journals(e, areas=["medicine", None], categories=[None], quartiles=[None]).collect())
    assert got == want and {6, 8} <= {request for request, _ in got}


def test_results_do_not_depend_on_partitioning(spark, folder):
    t = Tables(spark, folder)
    ranks = t.feed_ranks("journals")
    base = spark_rows(catalogue_journals(clean_journals(t.journal_rows), ranks))
    shuffled = t.journal_rows.repartition(13, F.rand(7))
    assert spark_rows(catalogue_journals(clean_journals(shuffled), ranks)) == base


def test_children_counts_add_up(spark, folder):
    e = Catalog(spark, folder).enriched
    children = export.journal_children_categories(e)
    total = export.category_quartile_counts(children).agg(F.sum("journals")).first()[0] or 0
    assert total == children.count()


def test_approximate_counts_are_close(spark, folder):
    con = sql_connection(folder)
    approx = {r["column_name"]: r for r in journals.approx_profile_columns(spark, folder).collect()}
    for col in approx:
        exact = con.sql(
            f"SELECT count(DISTINCT {col}) FROM journal_rows WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"{journals.MISSING_LIST}"
        ).fetchall()[0][0]
        est = approx[col]["approx_distinct"]
        if exact < 20:
            assert abs(est - exact) <= 0.5, col
        else:
            assert abs(est - exact) <= 0.05 * exact, col
    per_feed = journals.approx_distinct_journals_per_feed(spark, folder).collect()
    _, exact_rows = sql_rows(
        con,
        f"SELECT feed, count(*), count(DISTINCT journal_ids) FROM ({journals.CLEAN_JOURNALS_SQL}) "
        "WHERE ids_valid GROUP BY feed",
    )
    exact = {r[0]: (r[1], r[2]) for r in exact_rows}
    for r in per_feed:
        lines, distinct = exact[r["feed"]]
        assert r["lines"] == lines
        assert abs(r["approx_journals"] - distinct) <= max(0.05 * distinct, 0.5)


def test_record_keys_follow_content(spark, folder):
    keys = loads.record_keys(spark, folder)
    assert keys.select("kind", "source_id").distinct().count() == keys.count()
    lines = Tables(spark, folder).journal_rows
    content = triples.journal_content(lines).select(*triples.CONTENT_COLUMNS).distinct().count()
    assert keys.filter("kind = 'journal'").select("record_key").distinct().count() == content
    assert keys.filter("kind = 'ranking' AND record_key NOT LIKE 'cat-%'").count() == 0


def test_lookup_first_is_the_smallest_hit(spark, folder):
    hits = lookups.lookup_journals(spark, folder).collect()
    best: dict = {}
    for h in hits:
        cur = best.get(h["key_id"])
        if cur is None or (h["pos"], h["journal_ids"]) < cur:
            best[h["key_id"]] = (h["pos"], h["journal_ids"])
    first = {r["key_id"]: r["journal_ids"] for r in lookups.lookup_journal_first(spark, folder).collect()}
    assert first == {k: v[1] for k, v in best.items()}


def test_unmatched_profiles_are_not_linked(spark, folder):
    c = Catalog(spark, folder)
    linked_ids = {r["profile_ids"] for r in c.enriched_exact.collect() if r["profile_ids"]}
    unmatched = {r["journal_ids"] for r in linked.unmatched_ranking_profiles(spark, folder).collect()}
    assert not (unmatched & linked_ids)
