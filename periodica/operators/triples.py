"""Journals as a triple table and back.

Each distinct cleaned line content becomes one subject with exactly eight triples:
its type and seven attributes. The subject is derived from the content, so reloads and
other files never mix two journals under one subject, and equal lines collapse.
Reading back is one aggregation per subject (no seven-way self-join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodica.functions import blank_as_empty, combine_ids, content_hash, yes_flag

# The vocabulary of the triple table: the type predicate and class, and the attribute
# predicates under https://schema.org/ with the column each one holds.
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SCHEMA = "https://schema.org/"
PERIODICAL = SCHEMA + "Periodical"
ATTRIBUTE_PREDICATES = [
    ("identifier", "journal_ids", "string"),
    ("name", "title", "string"),
    ("inLanguage", "languages", "string"),
    ("publisher", "publisher", "string"),
    ("hasDOAJSeal", "seal", "boolean"),
    ("license", "license", "string"),
    ("hasAPC", "apc", "boolean"),
]

DEFAULT_SUBJECT_PREFIX = "https://example.org/journal/"

CONTENT_COLUMNS = ["journal_ids", "title", "languages", "publisher", "seal", "license", "apc"]


def content_columns() -> list[F.Column]:
    """A raw line's content: cleaned ids, texts, raw languages text and flags."""
    return [
        combine_ids("issn", "eissn").alias("journal_ids"),
        blank_as_empty("title").alias("title"),
        blank_as_empty("languages").alias("languages"),
        blank_as_empty("publisher").alias("publisher"),
        yes_flag("seal").alias("seal"),
        blank_as_empty("license").alias("license"),
        yes_flag("apc").alias("apc"),
    ]


def journal_content(lines: DataFrame) -> DataFrame:
    return lines.select(*content_columns())


def content_key() -> F.Column:
    return content_hash(*[F.col(c) for c in CONTENT_COLUMNS])


def numbered_feeds(lines: DataFrame) -> DataFrame:
    """``feed, feed_number``: the feeds of ``lines`` by name; one row per delivered file."""
    feeds = lines.select("feed").filter("feed is not null").distinct()
    return F.broadcast(feeds.withColumn("feed_number", F.row_number().over(Window.orderBy("feed"))))


def distinct_content(lines: DataFrame) -> DataFrame:
    """Each distinct line content with the ``feed_number`` of the first feed by name that has it.

    The smallest number is kept by hashing, where the smallest name would need all lines sorted.
    """
    content = lines.select("feed", *content_columns()).join(numbered_feeds(lines), "feed", "left")
    return content.groupBy(*CONTENT_COLUMNS).agg(F.min("feed_number").alias("feed_number"))


def journals_to_triples(lines: DataFrame, prefix: str = DEFAULT_SUBJECT_PREFIX) -> DataFrame:
    """Eight triples per distinct line content, under ``prefix`` + content key."""
    content = journal_content(lines).withColumn("subject", F.concat(F.lit(prefix), content_key()))
    return melt_content(content.dropDuplicates(["subject"]))


def missing_triples(lines: DataFrame, stored: DataFrame, prefix: str = DEFAULT_SUBJECT_PREFIX) -> DataFrame:
    """The triples of ``lines`` that ``stored`` lacks, each with the first ``feed`` that has its content.

    Stored triples are compared as one number per subject with a bit for each predicate, so
    neither side is shuffled triple by triple. Subjects meet as the bytes of their content keys.
    """
    predicates = [RDF_TYPE, *[SCHEMA + name for name, _, _ in ATTRIBUTE_PREDICATES]]
    bit = F.coalesce(*[F.when(F.col("predicate") == p, F.lit(1 << i)) for i, p in enumerate(predicates)])
    own = stored.filter(F.startswith("subject", F.lit(prefix)))
    key = F.unhex(F.substring("subject", len(prefix) + 1, 64))
    known = own.groupBy(key.alias("key")).agg(F.bit_or(bit).alias("known"))
    content = distinct_content(lines).withColumn("key", F.unhex(content_key()))
    content = content.join(known, "key", "left").withColumn("known", F.coalesce("known", F.lit(0)))
    incomplete = content.filter(F.col("known") != (1 << len(predicates)) - 1).join(numbered_feeds(lines), "feed_number", "left")
    subjects = incomplete.withColumn("subject", F.concat(F.lit(prefix), F.lower(F.hex("key"))))
    return melt_content(subjects, "feed", "known").filter(F.col("known").bitwiseAND(bit) == 0).drop("known")


def melt_content(distinct: DataFrame, *others: str) -> DataFrame:
    """The eight triples of each ``subject`` row with its content columns; ``others`` are kept."""

    def as_text(col: str, datatype: str) -> F.Column:
        c = F.col(col)
        return F.when(c, "true").otherwise("false") if datatype == "boolean" else c

    facts = [F.struct(F.lit(RDF_TYPE).alias("predicate"), F.lit(PERIODICAL).alias("object"), F.lit("iri").alias("datatype"))]
    facts += [
        F.struct(
            F.lit(SCHEMA + name).alias("predicate"),
            as_text(col, datatype).alias("object"),
            F.lit(datatype).alias("datatype"),
        )
        for name, col, datatype in ATTRIBUTE_PREDICATES
    ]
    return distinct.select("subject", F.inline(F.array(*facts)), *others)


def triples_to_journals(triples: DataFrame) -> DataFrame:
    """One row per typed subject and combination of its attribute values.

    A subject missing any attribute gives no row; repeated values multiply rows.
    """
    aggs = [
        F.max(
            (F.col("predicate") == RDF_TYPE) & (F.col("object") == PERIODICAL)
        ).alias("typed")
    ]
    aggs += [
        F.collect_set(F.when(F.col("predicate") == SCHEMA + name, F.col("object"))).alias(col)
        for name, col, _ in ATTRIBUTE_PREDICATES
    ]
    per_subject = triples.groupBy("subject").agg(*aggs).filter(F.col("typed"))
    rows = per_subject
    for _, col, _ in ATTRIBUTE_PREDICATES:
        rows = rows.withColumn(col, F.explode(col))
    return rows.select(
        "subject",
        "journal_ids",
        "title",
        "languages",
        "publisher",
        (F.col("seal") == "true").alias("seal"),
        "license",
        (F.col("apc") == "true").alias("apc"),
    )


def triples_to_statements(triples: DataFrame) -> DataFrame:
    """Each triple with its object as an N-Triples term and the whole statement ``line``."""
    text = F.col("object")
    for plain, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    quoted = F.concat(F.lit('"'), text, F.lit('"'))
    boolean = F.lit("^^<http://www.w3.org/2001/XMLSchema#boolean>")
    term = (
        F.when(F.col("datatype") == "iri", F.concat(F.lit("<"), "object", F.lit(">")))
        .when(F.col("datatype") == "boolean", F.concat(quoted, boolean))
        .otherwise(quoted)
    )
    line = F.format_string("<%s> <%s> %s .", "subject", "predicate", "object")
    return triples.select("subject", "predicate", term.alias("object")).withColumn("line", line)
