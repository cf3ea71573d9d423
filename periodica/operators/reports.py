"""Reports over the linked catalogue: publishers, ranking years, journals, repaired lines."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodica.functions import blank_as_empty, combine_ids, is_issn_list, strip


def publisher_portfolio(enriched: DataFrame) -> DataFrame:
    """Journals, free, sealed and top-ranked ones, and areas per publisher.

    Spellings that differ in case or outer white space are one publisher, named by the
    smallest of them; journals without a publisher are counted under ``""``.
    """
    named = enriched.select("*", strip(blank_as_empty("publisher")).alias("name")).withColumn("key", F.lower("name"))
    counts = named.groupBy("key").agg(
        F.min("name").alias("publisher"),
        F.count("*").alias("journals"),
        F.count_if(~F.col("apc")).alias("without_apc"),
        F.count_if("seal").alias("with_seal"),
        F.count_if(F.exists("categories", lambda c: c["quartile"].eqNullSafe("Q1"))).alias("top_quartile"),
    )
    areas = named.select("key", F.explode("areas").alias("area")).distinct().groupBy("key").agg(F.count("*").alias("areas"))
    return counts.join(areas, "key", "left").select(
        "publisher", "journals", "without_apc", "with_seal", "top_quartile", F.coalesce("areas", F.lit(0)).alias("areas")
    )


def quartile_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Categories that journals linked in both years gained, lost or hold in another quartile."""
    sides = [
        e.filter("profile_ids is not null").select(
            "journal_ids", "title", F.inline("categories")
        ).withColumnRenamed("quartile", f"{name}_quartile").withColumn(f"in_{name}", F.lit(True))
        for name, e in (("earlier", earlier), ("later", later))
    ]
    linked = earlier.filter("profile_ids is not null").select("journal_ids").join(
        later.filter("profile_ids is not null").select("journal_ids"), "journal_ids"
    )
    both = sides[0].join(sides[1].drop("title"), ["journal_ids", "category"], "full").drop("title")
    differs = F.col("in_earlier").isNull() | F.col("in_later").isNull() | ~F.col("earlier_quartile").eqNullSafe(F.col("later_quartile"))
    change = F.when(F.col("in_earlier").isNull(), "added").when(F.col("in_later").isNull(), "removed").otherwise("changed")
    titles = earlier.select("journal_ids", "title")
    return both.filter(differs).join(linked, "journal_ids", "left_semi").join(titles, "journal_ids").select(
        "journal_ids", "category", "title", change.alias("change"), "earlier_quartile", "later_quartile"
    )


def master_journals(catalogue: DataFrame, enriched: DataFrame, clusters: DataFrame, feed_ranks: DataFrame) -> DataFrame:
    """One row per real journal: catalogue entries whose ids are connected, merged.

    Attributes come from the entry of the most trusted feed, categories and areas from
    the first entry in that order that is linked to a ranking profile.
    """
    linked = enriched.select("journal_ids", "categories", "areas", "profile_ids")
    entries = (
        catalogue.join(feed_ranks, "feed")
        .join(linked, "journal_ids")
        .join(clusters.select("issn", "cluster"), F.col("ids")[0] == F.col("issn"))
    )
    place = ["source_rank", "journal_ids"]
    attributes = ["title", "languages", "publisher", "seal", "license", "apc"]
    merged = entries.groupBy("cluster").agg(
        F.min(F.struct(*place, *attributes)).alias("first"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("ids"),
        F.count("*").alias("entries"),
        F.min(F.when(F.col("profile_ids").isNotNull(), F.struct(*place, "categories", "areas"))).alias("ranked"),
    )
    none = {c: F.array().cast(enriched.schema[c].dataType) for c in ("categories", "areas")}
    return merged.select(
        "cluster",
        "first.journal_ids",
        *[f"first.{c}" for c in attributes],
        "ids",
        "entries",
        *[F.coalesce(F.col(f"ranked.{c}"), empty).alias(c) for c, empty in none.items()],
    )


def _repaired(issn: str) -> tuple[Column, Column]:
    """A mistyped ISSN as NNNN-NNNC (empty if blank), and whether it is usable."""
    bare = F.upper(F.regexp_replace(blank_as_empty(issn), r"(?U)[\s-]", ""))
    digits = [F.ascii(F.substring(bare, k + 1, 1)) - 48 for k in range(7)]
    check = F.when(bare.endswith("X"), 10).otherwise(F.ascii(F.substring(bare, 8, 1)) - 48)
    total = reduce(add, [d * (8 - k) for k, d in enumerate(digits)]) + check
    true_issn = bare.rlike(r"\A[0-9]{7}[0-9X]\z") & (total % 11 == 0)
    written = F.when(bare == "", "").otherwise(F.concat_ws("-", F.substring(bare, 1, 4), F.substring(bare, 5, 4)))
    return written, (bare == "") | true_issn


def recover_rejected_lines(lines: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Lines with unusable ids, their repaired ids if any, and whether these are known.

    Only spacing, hyphens and case are mended; the check character must be right.
    """
    rejected = lines.filter(~F.coalesce(is_issn_list(combine_ids("issn", "eissn")), F.lit(False)))
    (issn, issn_ok), (eissn, eissn_ok) = _repaired("issn"), _repaired("eissn")
    ids = combine_ids(issn, eissn)
    tried = rejected.select("line_id", "feed", F.when(issn_ok & eissn_ok & (ids != ""), ids).alias("repaired_ids"))
    known = known_ids.select(F.col("journal_ids").alias("repaired_ids"), F.lit(True).alias("known"))
    found = tried.filter("repaired_ids is not null").join(known, "repaired_ids", "left")
    columns = ["line_id", "feed", "repaired_ids"]
    return found.select(*columns, F.coalesce("known", F.lit(False)).alias("in_catalogue")).unionByName(
        tried.filter("repaired_ids is null").select(*columns, F.lit(False).alias("in_catalogue"))
    )
