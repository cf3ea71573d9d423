"""Rule checks that split lines and records into valid rows and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.functions import VALID_QUARTILES, content_hash, is_issn_list, strip
from periodica.operators.rankings import distinct_records, record_journal_ids


def _reasons(*checks: tuple[F.Column, str]) -> F.Column:
    return F.array_compact(F.array(*[F.when(bad, F.lit(code)) for bad, code in checks]))


def validate_journal_rows(clean: DataFrame) -> DataFrame:
    """``line_id, feed, valid, reasons`` for every cleaned line.

    Reasons, in order: bad_ids, empty_title, empty_languages, empty_license. The
    publisher is optional and flags never fail.
    """
    reasons = _reasons(
        (~F.col("ids_valid"), "bad_ids"),
        (strip("title") == "", "empty_title"),
        (~F.exists("languages", lambda x: x != ""), "empty_languages"),
        (strip("license") == "", "empty_license"),
    )
    return clean.select("*", reasons.alias("reasons")).select(
        "line_id", "feed", (F.size("reasons") == 0).alias("valid"), "reasons", *[
            c for c in clean.columns if c not in ("line_id", "feed")
        ]
    )


def validate_ranking_records(records: DataFrame) -> DataFrame:
    """``record_id, feed, valid, reasons`` for every distinct record.

    Reasons, in order: bad_ids, bad_quartile, empty_category, no_categories, no_areas.
    """
    valid_q = F.array(*[F.lit(q) for q in VALID_QUARTILES])
    ids = record_journal_ids()
    no_ids = F.coalesce(F.size("identifiers") <= 0, F.lit(True))
    bad_ids = no_ids | ~F.coalesce(is_issn_list(ids), F.lit(False))
    bad_q = F.coalesce(
        F.exists(
            "categories",
            lambda c: c["quartile"].isNotNull() & ~F.array_contains(valid_q, c["quartile"]),
        ),
        F.lit(False),
    )
    empty_cat = F.coalesce(
        F.exists("categories", lambda c: F.coalesce(strip(c["id"]) == "", F.lit(True))),
        F.lit(False),
    )
    no_cats = F.coalesce(F.size("categories") <= 0, F.lit(True))
    no_areas = F.coalesce(F.size("areas") <= 0, F.lit(True))
    reasons = _reasons(
        (bad_ids, "bad_ids"),
        (bad_q, "bad_quartile"),
        (empty_cat, "empty_category"),
        (no_cats, "no_categories"),
        (no_areas, "no_areas"),
    )
    return distinct_records(records).select(
        "record_id",
        "feed",
        (F.size(reasons) == 0).alias("valid"),
        reasons.alias("reasons"),
        "identifiers",
        "categories",
        "areas",
        "received_at",
    )


def repeated_journal_lines(lines: DataFrame) -> DataFrame:
    """Lines that repeat an earlier line of the same feed in every column of the line.

    The line's columns are all but ``line_id`` and the arrival time ``ingested_at``,
    which belongs to the delivery, not to the dumped line: a copy delivered twice
    arrives twice. Lines are grouped by feed and a hash of those columns (nulls and
    empty texts differ); the group minimum is an aggregation with map-side combine,
    so one very large group of copies does not land in a single task.
    """
    others = []
    for field in lines.schema.fields:
        if field.name in ("line_id", "feed", "ingested_at"):
            continue
        c = F.col(field.name)
        # JSON writes timestamps to the millisecond; hash them as exact microseconds.
        if field.dataType.typeName() == "timestamp":
            c = F.unix_micros(c)
        others.append(c.alias(field.name))
    keyed = lines.select("line_id", "feed", content_hash(*others).alias("h"))
    firsts = keyed.groupBy("feed", "h").agg(
        F.min("line_id").alias("first_line_id"), F.count("*").alias("n")
    ).filter(F.col("n") > 1)
    return (
        keyed.join(firsts, ["feed", "h"])
        .filter(F.col("line_id") > F.col("first_line_id"))
        .select("line_id", "feed", "first_line_id")
    )
