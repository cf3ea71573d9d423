"""Explicit schemas of the raw inputs and the canonical tables.

Inputs are always read with a fixed schema, so a file with a missing or extra field
neither changes column types nor shifts columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Raw directory dump lines: every attribute is the text a CSV reader gets.
JOURNAL_ROWS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", S),
        T.StructField("title", S),
        T.StructField("issn", S),
        T.StructField("eissn", S),
        T.StructField("languages", S),
        T.StructField("publisher", S),
        T.StructField("seal", S),
        T.StructField("license", S),
        T.StructField("apc", S),
        T.StructField("apc_amount", S),
        T.StructField("keywords", S),
        T.StructField("journal_url", S),
        T.StructField("country", S),
        T.StructField("added_on", S),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CATEGORY_ENTRY = T.StructType([T.StructField("id", S), T.StructField("quartile", S)])

# One nested ranking record.
RANKING_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("feed", S),
        T.StructField("identifiers", T.ArrayType(S)),
        T.StructField("categories", T.ArrayType(CATEGORY_ENTRY)),
        T.StructField("areas", T.ArrayType(S)),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# The record as it appears inside a ranking JSON file.
RANKING_JSON = T.StructType(
    [
        T.StructField("identifiers", T.ArrayType(S)),
        T.StructField("categories", T.ArrayType(CATEGORY_ENTRY)),
        T.StructField("areas", T.ArrayType(S)),
    ]
)

FEEDS = T.StructType(
    [
        T.StructField("feed", S),
        T.StructField("kind", S),
        T.StructField("source_rank", T.IntegerType()),
        T.StructField("file_name", S),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

LOOKUP_KEYS = T.StructType(
    [
        T.StructField("key_id", T.LongType()),
        T.StructField("lookup_key", S),
        T.StructField("asked_at", T.TimestampType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", S),
        T.StructField("categories", T.ArrayType(S)),
        T.StructField("quartiles", T.ArrayType(S)),
        T.StructField("areas", T.ArrayType(S)),
        T.StructField("licenses", T.ArrayType(S)),
    ]
)

TABLE_SCHEMAS = {
    "journal_rows": JOURNAL_ROWS,
    "ranking_records": RANKING_RECORDS,
    "feeds": FEEDS,
    "lookup_keys": LOOKUP_KEYS,
    "search_requests": SEARCH_REQUESTS,
}

# A journal's categories with its own quartile in each.
PROFILE_CATEGORIES = T.ArrayType(
    T.StructType([T.StructField("category", S), T.StructField("quartile", S)])
)

TRIPLES = T.StructType(
    [
        T.StructField("subject", S),
        T.StructField("predicate", S),
        T.StructField("object", S),
        T.StructField("datatype", S),
    ]
)

# Header names of a directory CSV export and the column each one becomes.
JOURNAL_CSV_HEADERS = {
    "Journal title": "title",
    "Journal ISSN (print version)": "issn",
    "Journal EISSN (online version)": "eissn",
    "Languages in which the journal accepts manuscripts": "languages",
    "Publisher": "publisher",
    "DOAJ Seal": "seal",
    "Journal license": "license",
    "APC": "apc",
}
