"""Delivered files, reports and repaired lines against values worked out by hand.

All journals, publishers and ids here are made up for the tests.
"""

from pathlib import Path

from pyspark.sql import functions as F

from periodica.operators import reports, triples

HEADER = {
    "title": "Journal title",
    "issn": "Journal ISSN (print version)",
    "eissn": "Journal EISSN (online version)",
    "languages": "Languages in which the journal accepts manuscripts",
    "publisher": "Publisher",
    "seal": "DOAJ Seal",
    "license": "Journal license",
    "apc": "APC",
}
ENRICHED = (
    "journal_ids string, title string, publisher string, seal boolean, apc boolean, "
    "categories array<struct<category:string,quartile:string>>, areas array<string>, profile_ids string"
)


def csv_text(columns, *records, end="\n"):
    return end.join([",".join(HEADER[c] for c in columns), *records]) + end


def deliver(spark, folder):
    """Two directory files with different columns and two ranking files."""
    full = csv_text(
        list(HEADER), '"One, ""a""\nb\\",0000-0019,,"English, French",P,Yes,CC BY,No', "Bad,12,,,,,,", end="\r\n"
    )
    turned = csv_text(["apc", "title", "eissn"], "Yes,Other title,0000-0019", "No,Two,0000-0027")
    for place, text in (("feed=a/file_id=0", "﻿" + full), ("feed=b 2/file_id=1", turned)):
        (Path(folder) / "csv" / place).mkdir(parents=True)
        (Path(folder) / "csv" / place / "export.csv").write_bytes(text.encode())
    spark.createDataFrame([("a", 1), ("b 2", 2)], "feed string, source_rank int").write.parquet(
        f"{folder}/journal_csv_files.parquet"
    )
    files = "file_id long, feed string, file_name string, source_rank int, content string"
    first = '[{"identifiers": ["0000-0019"],\n "categories": [{"id": "Oncology", "quartile": "Q1"}], "areas": ["Medicine"]}]'
    second = '[{"identifiers":["0000-0027"],"categories":[{"id":"\\u00d6l"}],"areas":["Energy"]}]'
    spark.createDataFrame([(0, "r", "r.json", 1, first), (1, "r", "s.json", 1, second)], files).write.parquet(
        f"{folder}/ranking_json_files.parquet"
    )


def test_statements_escape_four_characters(spark):
    rows = [("s", "p", 'a"b\\n\n\r\té', "string"), ("s", "q", "true", "boolean"), ("s", "t", "urn:x", "iri")]
    found = triples.triples_to_statements(spark.createDataFrame(rows, "subject string, predicate string, object string, datatype string"))
    assert [r.line for r in found.orderBy("predicate").collect()] == [
        '<s> <p> "a\\"b\\\\n\\n\\r\té" .',
        '<s> <q> "true"^^<http://www.w3.org/2001/XMLSchema#boolean> .',
        "<s> <t> <urn:x> .",
    ]


def test_portfolio_joins_spellings(spark):
    rows = [
        ("1", "A", " Ünion", True, False, [("c", "Q1"), ("d", "Q1")], ["x", "y"], "1"),
        ("2", "B", "üNION", False, True, [("c", None)], ["x"], "2"),
        ("3", "C", None, False, False, [], [], None),
    ]
    found = reports.publisher_portfolio(spark.createDataFrame(rows, ENRICHED)).collect()
    assert sorted(map(tuple, found)) == [("", 1, 1, 0, 0, 0), ("Ünion", 2, 1, 1, 1, 2)]


def test_quartile_changes_swap_with_the_years(spark):
    def year(categories, linked="1"):
        rows = [("1", "A", "P", True, True, categories, [], "1"), ("2", "B", "P", True, True, [("z", "Q1")], [], linked)]
        return spark.createDataFrame(rows, ENRICHED)

    earlier, later = year([("a", "Q1"), ("b", None), ("c", "Q2")]), year([("a", "Q2"), ("b", None), ("d", None)], None)
    found = reports.quartile_changes(earlier, later).drop("title").collect()
    assert sorted(tuple(r)[1:] for r in found) == [("a", "changed", "Q1", "Q2"), ("c", "removed", "Q2", None), ("d", "added", None, None)]
    swapped = reports.quartile_changes(later, earlier).drop("title").collect()
    assert sorted((r[1], r[4], r[3]) for r in swapped) == sorted((r[1], r[3], r[4]) for r in found)
    assert reports.quartile_changes(earlier, earlier).isEmpty()


def test_entries_that_share_ids_are_one_journal(spark):
    rows = [("1, 2", ["1", "2"], "Low", "b"), ("2", ["2"], "High", "a"), ("3", ["3"], "Alone", "a")]
    catalogue = spark.createDataFrame(rows, "journal_ids string, ids array<string>, title string, feed string").select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in (("languages", "array<string>"), ("publisher", "string"), ("seal", "boolean"), ("license", "string"), ("apc", "boolean"))]
    )
    links = [("1, 2", "", "", True, True, [("c", "Q1")], ["x"], "1"), ("2", "", "", True, True, [], [], None), ("3", "", "", True, True, [], [], None)]
    clusters = spark.createDataFrame([("1", "1"), ("2", "1"), ("3", "3")], "issn string, cluster string")
    ranks = spark.createDataFrame([("a", 1), ("b", 2)], "feed string, source_rank int")
    found = reports.master_journals(catalogue, spark.createDataFrame(links, ENRICHED), clusters, ranks).orderBy("cluster").collect()
    assert [(r.journal_ids, r.title, r.ids, r.entries, r.areas) for r in found] == [
        ("2", "High", ["1", "2"], 2, ["x"]),
        ("3", "Alone", ["3"], 1, []),
    ]


def test_only_true_issns_are_repaired(spark):
    rows = [
        (1, "f", "0317 8471", None),  # a blank for the hyphen
        (2, "f", "2434561x", "03178471"),  # lower case, no hyphens
        (3, "f", "0317-847", ""),  # valid by pattern: not rejected
        (4, "f", "03178472", ""),  # wrong check character
        (5, "f", None, " "),  # no id at all
        (6, "f", "0317x471", ""),
    ]
    known = spark.createDataFrame([("0317-8471",)], "journal_ids string")
    found = reports.recover_rejected_lines(spark.createDataFrame(rows, "line_id long, feed string, issn string, eissn string"), known)
    assert {r.line_id: (r.repaired_ids, r.in_catalogue) for r in found.collect()} == {
        1: ("0317-8471", True),
        2: ("2434-561X, 0317-8471", False),
        4: (None, False),
        5: (None, False),
        6: (None, False),
    }
