"""Version history of each journal's attributes across successive dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_ATTRIBUTES = ["title", "languages", "publisher", "seal", "license", "apc"]

# The date in the name of a recurring dump, as in directory-2026-w07.
DATE_SUFFIX = r"-\d{4}(-w\d+)?$"


def journal_attribute_history(clean: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per id string and version: a run of dumps with equal attributes.

    Per id string and feed the first line (smallest ``line_id``) gives the attributes.
    Dumps are ordered by ``delivered_at``, then name; a version starts wherever the
    attributes differ from the previous dump that lists the id string. The window is
    partitioned by id string and holds one row per dump listing it, so its size is
    bounded by the number of dumps, not by the data.
    """
    dumps = feeds.filter(F.col("kind") == "journals").select("feed", "delivered_at")
    per_feed = (
        clean.filter(F.col("ids_valid"))
        .groupBy("journal_ids", "feed")
        .agg(F.min(F.struct("line_id", *VERSION_ATTRIBUTES)).alias("a"))
        .join(dumps, "feed")
        .select("journal_ids", "feed", "delivered_at", *[F.col(f"a.{c}").alias(c) for c in VERSION_ATTRIBUTES])
    )
    attrs = F.struct(*VERSION_ATTRIBUTES)
    order = Window.partitionBy("journal_ids").orderBy("delivered_at", "feed")
    marked = per_feed.withColumn(
        "starts",
        F.when(F.lag(attrs).over(order).eqNullSafe(attrs), 0).otherwise(1),
    ).withColumn("version_no", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    versions = marked.groupBy("journal_ids", "version_no").agg(
        F.min(F.struct("delivered_at", "feed", *VERSION_ATTRIBUTES)).alias("v"),
        F.count("*").alias("dumps"),
    )
    return versions.select(
        "journal_ids",
        F.col("version_no").cast("int").alias("version_no"),
        F.col("v.feed").alias("first_feed"),
        F.col("v.delivered_at").alias("valid_from"),
        F.col("dumps").cast("int").alias("dumps"),
        *[F.col(f"v.{c}").alias(c) for c in VERSION_ATTRIBUTES],
    )


def dump_changes(clean: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per dump: journals listed, and journals added or dropped since the previous dump.

    Dumps are ordered by ``delivered_at``, then name, as in the history. Presence is
    one row per (id string, dump); added and dropped are anti joins of a dump's
    presence with its predecessor's on (id string, dump), so no dump is ever compared
    with every other. A dump's predecessor is the one before it in its own series: the
    weekly dumps follow each other, a partner's list is never compared with them.
    """
    dumps = feeds.filter(F.col("kind") == "journals").select("kind", "feed", "delivered_at")
    order = Window.partitionBy(F.regexp_replace("feed", DATE_SUFFIX, "")).orderBy("delivered_at", "feed")
    links = (
        dumps.select(
            "feed",
            "delivered_at",
            F.lag("feed").over(order).alias("previous"),
            F.lead("feed").over(order).alias("following"),
        )
    )
    presence = clean.filter(F.col("ids_valid")).select("feed", "journal_ids").distinct()
    listed = presence.groupBy("feed").agg(F.count("*").alias("journals"))
    with_prev = presence.join(links.select("feed", "previous"), "feed")
    earlier = presence.select(F.col("feed").alias("previous"), "journal_ids")
    added = (
        with_prev.join(earlier, ["previous", "journal_ids"], "left_anti")
        .groupBy("feed")
        .agg(F.count("*").alias("added"))
    )
    following = presence.join(links.select("feed", "following"), "feed").filter(
        F.col("following").isNotNull()
    )
    later = presence.select(F.col("feed").alias("following"), "journal_ids")
    dropped = (
        following.join(later, ["following", "journal_ids"], "left_anti")
        .groupBy(F.col("following").alias("feed"))
        .agg(F.count("*").alias("dropped"))
    )
    return (
        links.select("feed", "delivered_at")
        .join(listed, "feed", "left")
        .join(added, "feed", "left")
        .join(dropped, "feed", "left")
        .select(
            "feed",
            "delivered_at",
            F.coalesce("journals", F.lit(0)).cast("bigint").alias("journals"),
            F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
            F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
        )
    )
