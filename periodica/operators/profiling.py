"""Column profiles and simple listings of directory dumps.

Profiles unpivot the text columns into ``(column_name, value)`` rows and aggregate
twice: per value (map-side combined) and per column (14 groups, each holding only a
count, a sum and the current top value). The approximate profiles use HyperLogLog++
sketches, whose state per group is fixed in size whatever the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.functions import combine_ids, is_issn_list, missing
from periodica.operators.cleaning import clean_journals

# The text columns of a directory dump that the profiles cover.
PROFILED_COLUMNS = [
    "feed",
    "title",
    "issn",
    "eissn",
    "languages",
    "publisher",
    "seal",
    "license",
    "apc",
    "apc_amount",
    "keywords",
    "journal_url",
    "country",
    "added_on",
]

# Relative standard deviation asked of the distinct-count sketches; results stay well
# inside 5% of the exact count.
SKETCH_RSD = 0.01


def _melted(lines: DataFrame) -> DataFrame:
    """``column_name, value`` per line and profiled column, missing values as null."""
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(~missing(c), F.col(c)).alias("value"),
            )
            for c in PROFILED_COLUMNS
        ]
    )
    return lines.select(F.inline(cells))


def _column_names(lines: DataFrame) -> DataFrame:
    spark = lines.sparkSession
    return spark.createDataFrame([(c,) for c in PROFILED_COLUMNS], "column_name string")


def profile_journal_feed(lines: DataFrame) -> DataFrame:
    """Per profiled column: rows, non-missing, distinct values and the top value.

    Every line gives one cell per column, missing ones included, so ``rows`` is the
    column's cell count and no separate count of the lines is joined in.
    """
    counts = _melted(lines).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()
    per_column = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(present, F.col("n"))).alias("non_missing"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("neg"), F.col("value")))).alias("top"),
    )
    return (
        F.broadcast(_column_names(lines))
        .join(per_column, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("non_missing", F.lit(0)).cast("bigint").alias("non_missing"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
            F.col("top.value").alias("top_value"),
            F.coalesce(-F.col("top.neg"), F.lit(0)).cast("bigint").alias("top_count"),
        )
    )


def approx_profile_columns(lines: DataFrame) -> DataFrame:
    """Per profiled column: exact rows and non-missing, sketched distinct values."""
    melted = _melted(lines)
    return melted.groupBy("column_name").agg(
        F.count("*").alias("rows"),
        F.count("value").alias("non_missing"),
        F.approx_count_distinct("value", SKETCH_RSD).cast("double").alias("approx_distinct"),
    )


def approx_distinct_journals_per_feed(lines: DataFrame) -> DataFrame:
    """Per feed: valid lines and a sketched count of distinct id strings."""
    clean = clean_journals(lines).filter(F.col("ids_valid"))
    return clean.groupBy("feed").agg(
        F.count("*").alias("lines"),
        F.approx_count_distinct("journal_ids", SKETCH_RSD).cast("double").alias("approx_journals"),
    )


def journals_with_exact_title(lines: DataFrame, title: str) -> DataFrame:
    """Lines whose title equals ``title`` exactly (case, blanks and form count)."""
    return lines.filter(F.col("title") == F.lit(title)).select(
        "line_id", "feed", "title", "issn", "eissn", "publisher"
    )


def distinct_publishers(lines: DataFrame) -> DataFrame:
    """Distinct publisher texts; all missing values become one null row."""
    return lines.select(F.when(~missing("publisher"), F.col("publisher")).alias("publisher")).distinct()


def publisher_counts(lines: DataFrame) -> DataFrame:
    """Lines per non-missing publisher, most frequent first, then by publisher."""
    return (
        lines.filter(~missing("publisher"))
        .groupBy("publisher")
        .agg(F.count("*").alias("lines"))
        .orderBy(F.desc("lines"), F.asc("publisher"))
    )


def publisher_journals_per_dump(lines: DataFrame) -> DataFrame:
    """Per dump and publisher: its lines and its distinct journals with valid ids.

    Publishers are exact texts; missing values are left out. Following a publisher
    over the dumps shows renames (one name fading as another grows) and growth. The
    distinct count is aggregated per (dump, publisher, id string) first, so a
    publisher holding a large share of the lines is combined map-side.
    """
    ids = combine_ids("issn", "eissn")
    valid_ids = F.when(F.coalesce(is_issn_list(ids), F.lit(False)), ids)
    return (
        lines.filter(~missing("publisher"))
        .groupBy("feed", "publisher")
        .agg(
            F.count("*").alias("lines"),
            F.countDistinct(valid_ids).alias("journals"),
        )
    )
