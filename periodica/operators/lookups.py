"""Batch lookups: a table of keys resolved against the catalogue and the rankings.

Every lookup is a join of exploded key candidates with exploded journal tokens on
equality; a single key is the one-row case. The fragment search is an equi-join too: id
strings are indexed by short pieces, a key is joined on the piece it begins with, and the
whole key is compared with what that finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodica.functions import is_issn_list, normalize_issn_list, split_list, strip


def classify_identifiers(keys: DataFrame) -> DataFrame:
    """``issn`` for keys that are an ISSN list (untrimmed), ``name`` otherwise."""
    k = F.col("lookup_key")
    issn = is_issn_list(k)
    return keys.select(
        "key_id",
        F.when(k.isNull(), None).when(issn, "issn").otherwise("name").alias("kind"),
        F.when(issn, normalize_issn_list(k)).otherwise(k).alias("normalized"),
    )


def journal_tokens(catalogue: DataFrame) -> DataFrame:
    """``journal_ids, token``: the whole id string and each of its ids, once each."""
    return catalogue.select(
        "journal_ids",
        F.explode(F.array_distinct(F.concat(F.array("journal_ids"), "ids"))).alias("token"),
    )


def _key_candidates(keys: DataFrame, first: Column) -> DataFrame:
    """``key_id, pos, candidate``: ``first`` at 0, then the stripped comma parts."""
    return keys.filter(F.col("lookup_key").isNotNull()).select(
        "key_id",
        F.posexplode(F.concat(F.array(first), split_list("lookup_key"))).alias("pos", "candidate"),
    ).filter(F.col("candidate") != "")


def _hits(candidates: DataFrame, catalogue: DataFrame) -> DataFrame:
    tokens = journal_tokens(catalogue)
    joined = candidates.join(tokens, candidates["candidate"] == tokens["token"])
    return joined.groupBy("key_id", "journal_ids").agg(F.min("pos").alias("pos"))


def lookup_journals(keys: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every journal holding a key's whole id string or one of its ids; earliest ``pos``."""
    candidates = _key_candidates(keys, strip("lookup_key"))
    return _hits(candidates, catalogue).select(
        "key_id", "journal_ids", F.col("pos").cast("int").alias("pos")
    )


def best_hit(hits: DataFrame) -> DataFrame:
    """Per key, the hit with the smallest ``pos``, then the smallest ``journal_ids``."""
    return hits.groupBy("key_id").agg(F.min(F.struct("pos", "journal_ids")).alias("b")).select(
        "key_id", F.col("b.journal_ids").alias("journal_ids")
    )


def lookup_journal_first(keys: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The single best journal of each key that has a hit."""
    best = best_hit(lookup_journals(keys, catalogue))
    attrs = catalogue.select("journal_ids", "title", "publisher", "license", "apc")
    return (
        best.join(keys.select("key_id", "lookup_key"), "key_id")
        .join(attrs, "journal_ids")
        .select("key_id", "lookup_key", "journal_ids", "title", "publisher", "license", "apc")
    )


# Lengths of the pieces that id strings are indexed by. A key is joined on the longest one
# that it fills: six characters of an ISSN leave few journals, shorter keys are rare.
PIECE_LENGTHS = (6, 3, 2, 1)


def _pieces(text: Column) -> Column:
    """The distinct pieces of ``text`` of each length."""

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))

    return F.array_distinct(F.concat(*map(of_length, PIECE_LENGTHS)))


def lookup_journals_partial(keys: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Journals whose lower-cased id string contains the stripped, lower-cased key."""
    indexed = catalogue.select("journal_ids", F.explode(_pieces(F.lower("journal_ids"))).alias("piece"))
    text = F.lower(strip("lookup_key"))
    length = F.greatest(*[F.when(F.length(text) >= n, n) for n in PIECE_LENGTHS])
    asked = keys.select("key_id", text.alias("fragment"), F.substring(text, F.lit(1), length).alias("piece"))
    found = asked.filter("piece is not null").join(indexed, "piece")
    return found.filter(F.lower("journal_ids").contains(F.col("fragment"))).select("key_id", "journal_ids")


def _issn_candidates(keys: DataFrame) -> DataFrame:
    """Candidates of ISSN keys: the normalized key at 0, then its parts."""
    issn_keys = keys.filter(is_issn_list("lookup_key"))
    return _key_candidates(issn_keys, normalize_issn_list("lookup_key"))


def _name_matches(keys: DataFrame, categories: DataFrame, areas: DataFrame) -> DataFrame:
    """Non-ISSN keys joined to the category, else the area, equal ignoring case."""
    names = keys.filter(
        F.col("lookup_key").isNotNull() & ~F.coalesce(is_issn_list("lookup_key"), F.lit(False))
    ).select("key_id", F.lower("lookup_key").alias("name_key"))
    cats = categories.select(
        F.lower("category").alias("name_key"), "category", F.col("quartile").alias("summary")
    )
    ars = areas.select(F.lower("area").alias("name_key"), "area")
    return names.join(cats, "name_key", "left").join(ars, "name_key", "left")


def lookup_classification(
    keys: DataFrame, profiles: DataFrame, categories: DataFrame, areas: DataFrame
) -> DataFrame:
    """Keys resolved within one ranking feed: profile, category or area."""
    candidates = _issn_candidates(keys)
    prof = profiles.select(F.col("journal_ids").alias("candidate"))
    issn = (
        candidates.join(prof, "candidate")
        .groupBy("key_id")
        .agg(F.min(F.struct("pos", "candidate")).alias("b"))
        .select(
            "key_id",
            F.lit("profile").alias("entity_type"),
            F.col("b.candidate").alias("value"),
            F.lit(None).cast("string").alias("quartile"),
        )
    )
    named = _name_matches(keys, categories, areas).filter(
        F.col("category").isNotNull() | F.col("area").isNotNull()
    )
    by_name = named.select(
        "key_id",
        F.when(F.col("category").isNotNull(), "category").otherwise("area").alias("entity_type"),
        F.coalesce("category", "area").alias("value"),
        F.when(F.col("category").isNotNull(), F.col("summary")).alias("quartile"),
    )
    return issn.unionByName(by_name)


def resolve_entities(
    keys: DataFrame,
    catalogue: DataFrame,
    enriched: DataFrame,
    categories: DataFrame,
    areas: DataFrame,
) -> DataFrame:
    """One row per key: its journal (ISSN keys), else its category, else its area."""
    journal = best_hit(_hits(_issn_candidates(keys), catalogue)).join(
        enriched.select("journal_ids", "title", "categories", "areas"), "journal_ids"
    )
    named = _name_matches(keys, categories, areas)
    out = (
        keys.select("key_id")
        .join(journal.withColumnRenamed("areas", "journal_areas"), "key_id", "left")
        .join(named.select("key_id", "category", "summary", "area"), "key_id", "left")
    )
    entity_type = (
        F.when(F.col("journal_ids").isNotNull(), "journal")
        .when(F.col("category").isNotNull(), "category")
        .when(F.col("area").isNotNull(), "area")
    )
    is_cat = F.col("journal_ids").isNull() & F.col("category").isNotNull()
    is_area = F.col("journal_ids").isNull() & F.col("category").isNull() & F.col("area").isNotNull()
    return out.select(
        "key_id",
        entity_type.alias("entity_type"),
        "journal_ids",
        "title",
        "categories",
        F.col("journal_areas").alias("areas"),
        F.when(is_cat, F.col("category")).alias("category"),
        F.when(is_cat, F.col("summary")).alias("quartile"),
        F.when(is_area, F.col("area")).alias("area"),
    )
