"""Jobs that write tables: validation splits, the triple table, assignments, upserts.

All tables are Parquet folders written by Spark's own committer (see
``periodica.sources.sinks``), so a stopped job leaves no partial output visible, and each
load can simply be run again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodica.operators import cleaning, clusters, export, quality, rankings, triples, upsert
from periodica.plans.catalog import Catalog
from periodica.plans.journals import CLEAN_JOURNALS_SQL, strip_sql
from periodica.plans.rankings import FLATTEN_RANKINGS_SQL
from periodica.schemas import TRIPLES
from periodica.session import new_work_dir
from periodica.sources.sinks import read_parts, read_stored, replace_parts, write_new
from periodica.sources.tables import Tables

# ------------------------------------------------------------------ validation

VALIDATE_JOURNAL_ROWS_SQL = f"""
WITH c AS ({CLEAN_JOURNALS_SQL})
SELECT line_id, feed, len(reasons) = 0 AS valid, reasons
FROM (
  SELECT line_id, feed, list_filter([
    CASE WHEN NOT ids_valid THEN 'bad_ids' END,
    CASE WHEN {strip_sql("title")} = '' THEN 'empty_title' END,
    CASE WHEN len(list_filter(languages, lambda x: x <> '')) = 0 THEN 'empty_languages' END,
    CASE WHEN {strip_sql("license")} = '' THEN 'empty_license' END
  ], lambda r: r IS NOT NULL) AS reasons
  FROM c
)
"""

VALIDATE_RANKING_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (record_id) * FROM ranking_records ORDER BY record_id)
SELECT record_id, feed, len(reasons) = 0 AS valid, reasons FROM (
  SELECT record_id, feed, list_filter([
    CASE WHEN identifiers IS NULL OR len(identifiers) = 0
           OR NOT coalesce(regexp_full_match(array_to_string(identifiers, ', '),
                  '^[0-9]{{4}}-[0-9]{{3,4}}X?(\\s*,\\s*[0-9]{{4}}-[0-9]{{3,4}}X?)*$'), false)
         THEN 'bad_ids' END,
    CASE WHEN len(list_filter(coalesce(categories, []), lambda c: c.quartile IS NOT NULL
                              AND c.quartile NOT IN ('Q1', 'Q2', 'Q3', 'Q4'))) > 0 THEN 'bad_quartile' END,
    CASE WHEN len(list_filter(coalesce(categories, []), lambda c: c.id IS NULL
                              OR {strip_sql("c.id")} = '')) > 0 THEN 'empty_category' END,
    CASE WHEN categories IS NULL OR len(categories) = 0 THEN 'no_categories' END,
    CASE WHEN areas IS NULL OR len(areas) = 0 THEN 'no_areas' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM r
)
"""


def _checked_once(checked: DataFrame, target: str) -> DataFrame:
    """Write checked rows to ``target/valid=true`` and ``target/valid=false``; return the verdicts."""
    write_new(checked, target, part="valid")
    return checked.sparkSession.read.schema(checked.schema).parquet(target).select(checked.columns[0], "feed", "valid", "reasons")


def validate_journal_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check every line; write valid lines and, apart from them, a quarantine with reasons.

    Returns ``line_id, feed, valid, reasons`` read back from the written table.
    """
    checked = quality.validate_journal_rows(Catalog(spark, folder).clean)
    return _checked_once(checked, f"{out or new_work_dir(spark, 'journal-checks')}/lines")


def validate_ranking_records(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Check every distinct record; write valid records and a quarantine with reasons."""
    checked = quality.validate_ranking_records(Tables(spark, folder).ranking_records)
    return _checked_once(checked, f"{out or new_work_dir(spark, 'ranking-checks')}/records")


# ------------------------------------------------------------------ triples


def journals_to_triples(
    spark: SparkSession, folder: str, prefix: str = triples.DEFAULT_SUBJECT_PREFIX
) -> DataFrame:
    """Eight triples per distinct cleaned line content."""
    return triples.journals_to_triples(Tables(spark, folder).journal_rows, prefix)


STORED_TRIPLES = T.StructType([*TRIPLES.fields, T.StructField("feed", T.StringType())])


def load_triples(lines: DataFrame, path: str, prefix: str = triples.DEFAULT_SUBJECT_PREFIX) -> DataFrame:
    """Add the triples of ``lines`` that are not stored at ``path`` yet; return the table after.

    The table has a part for each feed; what several feeds state is in the part of the one
    loaded first. It stays a set: a feed loaded again, repeated lines or a load that is run
    again after a stop add only the missing triples. Batch loads and the stream share one
    table; one writer at a time is assumed.
    """
    spark = lines.sparkSession
    new = triples.missing_triples(lines, read_stored(spark, path, STORED_TRIPLES), prefix)
    # Subjects are hexadecimal digits, which this codec stores in half the space.
    new.write.mode("append").partitionBy("feed").option("compression", "zstd").parquet(path)
    return stored_triples(spark, path)


def stored_triples(spark: SparkSession, path: str) -> DataFrame:
    """All triples loaded so far."""
    return read_stored(spark, path, STORED_TRIPLES).select(*TRIPLES.fieldNames())


def load_journal_catalogue(
    spark: SparkSession,
    folder: str,
    feeds: Iterable[str] | None = None,
    prefix: str = triples.DEFAULT_SUBJECT_PREFIX,
    table_path: str | None = None,
) -> DataFrame:
    """Load directory dumps (default: all) into the triple table at ``table_path``."""
    path = table_path or f"{new_work_dir(spark, 'triples')}/table"
    return load_triples(Catalog(spark, folder).lines_of(feeds), path, prefix)


def triples_to_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Journals read back from a triple table loaded with all directory dumps."""
    return triples.triples_to_journals(load_journal_catalogue(spark, folder))


TRIPLES_TO_JOURNALS_CONTENT_SQL = f"""
SELECT DISTINCT c.journal_ids, c.title, coalesce(j.languages, '') AS languages, c.publisher, c.seal,
       c.license, c.apc
FROM ({CLEAN_JOURNALS_SQL}) c JOIN journal_rows j ON j.line_id = c.line_id
"""


def record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Content keys of every directory line and every distinct ranking record."""
    t = Tables(spark, folder)
    return export.record_keys(t.journal_rows, t.ranking_records)


# ------------------------------------------------------------------ assignments

ASSIGNMENTS = T.StructType(
    [
        T.StructField("internal_id", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("category_pos", T.IntegerType()),
        T.StructField("area_pos", T.IntegerType()),
        T.StructField("journal_ids", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quartile", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)


def replace_assignments(records: DataFrame, path: str) -> DataFrame:
    """Replace the whole assignment table at ``path`` with the flattened ``records``.

    The table is one part, of which readers see the newest load. An empty row goes with
    it: records that flatten to nothing leave an empty table.
    """
    spark = records.sparkSession
    rows = rankings.flatten_rankings(records, internal_id=export.ranking_record_key()).select(*ASSIGNMENTS.fieldNames())
    nothing = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in ASSIGNMENTS])
    replace_parts(rows.unionByName(nothing).withColumn("part", F.lit("current")), path, "part")
    return stored_assignments(spark, path)


def stored_assignments(spark: SparkSession, path: str) -> DataFrame:
    """The assignments of the last load."""
    return read_parts(spark, path, ASSIGNMENTS, "part").filter("record_id is not null")


LOAD_RANKING_FEED_ROWS_SQL = f"""
SELECT record_id, category_pos, area_pos, journal_ids, category, quartile, area
FROM ({FLATTEN_RANKINGS_SQL})
WHERE feed = (SELECT feed FROM feeds WHERE kind = 'rankings' ORDER BY source_rank, feed LIMIT 1)
"""


def load_ranking_feed(
    spark: SparkSession, folder: str, feed: str | None = None, table_path: str | None = None
) -> DataFrame:
    """Load one ranking feed (default: the one consulted first) as the assignment table."""
    t = Tables(spark, folder)
    name = feed if feed is not None else t.first_feed("rankings")
    path = table_path or f"{new_work_dir(spark, 'assignments')}/table"
    return replace_assignments(Catalog(spark, folder).records_of(name), path)


# ------------------------------------------------------------------ catalogue upserts


REJECTED = T.StructType().add("line_id", T.LongType()).add("feed", T.StringType()).add("journal_ids", T.StringType())
REJECTED = REJECTED.add("reasons", T.ArrayType(T.StringType()))


def apply_feed(lines: DataFrame, feed_ranks: DataFrame, path: str) -> None:
    """Merge delivered lines into ``path/catalogue``; write those with invalid ids to ``path/rejected``.

    Both are the same after lines were applied again: rejected lines replace the part of
    their feed.
    """
    clean = cleaning.clean_journals(lines)
    upsert.update_catalogue(clean, feed_ranks, f"{path}/catalogue")
    bad = quality.validate_journal_rows(clean).filter(F.array_contains("reasons", "bad_ids"))
    replace_parts(bad.select(*REJECTED.names), f"{path}/rejected", "feed")


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines left out for their ids, of the last delivery of each feed."""
    return read_parts(spark, f"{path}/rejected", REJECTED, "feed")


def lines_by_feed(lines: DataFrame, names: list[str]) -> DataFrame:
    """The lines of the named feeds, stored apart by the feed's ``place`` in ``names``.

    A filter on ``place`` then reads the lines of one feed instead of all of them.
    """
    spark = lines.sparkSession
    places = spark.createDataFrame([(n, names.index(n)) for n in set(names)], "feed string, place int")
    placed = lines.join(F.broadcast(places), "feed").select(*lines.columns, "place")
    target = write_new(placed, f"{new_work_dir(spark, 'lines-by-feed')}/lines", part="place")
    return spark.read.schema(placed.schema).parquet(target)


def upsert_journal_catalogue(
    spark: SparkSession,
    folder: str,
    order: Iterable[str] | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Apply every journals feed one at a time (default: by delivery time) and return
    the catalogue, which can be read between any two feeds."""
    t = Tables(spark, folder)
    ranks = t.feed_ranks("journals")
    names = list(order) if order is not None else [
        r["feed"]
        for r in t.feeds.filter("kind = 'journals'").orderBy("delivered_at", "feed").collect()
    ]
    path = table_path or new_work_dir(spark, "catalogue-upserts")
    lines = lines_by_feed(t.journal_rows, names)
    for name in names:
        apply_feed(lines.filter(F.col("place") == names.index(name)), ranks, path)
    return upsert.stored_catalogue(spark, f"{path}/catalogue")


# ------------------------------------------------------------------ clusters

ISSN_CLUSTERS_SQL = f"""
WITH RECURSIVE
c AS ({CLEAN_JOURNALS_SQL}),
groups AS (
  SELECT list_transform(string_split(journal_ids, ','), lambda x: {strip_sql("x")}) AS ids FROM c WHERE ids_valid
  UNION ALL
  SELECT list_filter(list_transform(coalesce(identifiers, []), lambda x: {strip_sql("x")}), lambda x: x <> '')
  FROM ranking_records
),
members AS (SELECT row_number() OVER () AS g, ids FROM groups WHERE len(ids) > 0),
node_of AS (SELECT g, unnest(ids) AS node FROM members),
edges AS (SELECT DISTINCT a.node AS a, b.node AS b FROM node_of a JOIN node_of b ON a.g = b.g),
reach(node, lbl) AS (
  SELECT DISTINCT node, node FROM node_of
  UNION
  SELECT e.b, r.lbl FROM reach r JOIN edges e ON e.a = r.node
),
labels AS (SELECT node, min(lbl) AS cluster FROM reach GROUP BY node)
SELECT node AS issn, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM labels
"""


def issn_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each ISSN with the smallest id of its connected component and the component size."""
    c = Catalog(spark, folder)
    return clusters.issn_clusters(clusters.id_groups(c.clean, c.records))
