"""The three combined searches over the enriched catalogue.

One parameter set is a filter with ``exists`` over each journal's own arrays: one
narrow pass, no join. A batch of stored requests is answered with one equi-join between
request names and journal entries. Journals are dealt to shares and each share meets every
request, which spreads popular names, and requests without a name list, over many tasks.
Linking happens before any filter, so results carry the whole enriched row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodica.functions import VALID_QUARTILES, lowered_terms, strip
from periodica.operators.catalogue import JOURNAL_COLUMNS
from periodica.operators.filters import license_test

SEARCH_COLUMNS = [*JOURNAL_COLUMNS, "categories", "areas"]

# Journals are dealt to at least this many shares for a batch of requests, and to one more
# for each further REQUESTS_PER_SHARE, as answers grow with both journals and requests.
SHARES = 64
REQUESTS_PER_SHARE = 64

# Quartiles as bits: Q1 to Q4, none given, and any other value.
NO_QUARTILE, OTHER_QUARTILE, ANY_QUARTILE = 16, 32, 63


def quartile_filter(quartiles: Iterable[str] | None, all_four_is_off: bool) -> list[str] | None:
    """The quartiles to test, or None when the quartile filter is off.

    The filter is off for an empty set, for any value other than exactly Q1-Q4, and
    (where ``all_four_is_off``) for the full set Q1-Q4.
    """
    qs = sorted({q for q in (quartiles or ()) if q is not None})
    if not qs or any(q not in VALID_QUARTILES for q in qs):
        return None
    if all_four_is_off and set(qs) == set(VALID_QUARTILES):
        return None
    return qs


def category_test(
    categories: Iterable[str] | None, quartiles: Iterable[str] | None, all_four_is_off: bool
) -> Column:
    """Some entry is a named category (any, when none are named) in the quartiles.

    A null quartile passes any quartile filter.
    """
    names = lowered_terms(categories)
    qs = quartile_filter(quartiles, all_four_is_off)

    def entry_ok(e: Column) -> Column:
        cond = F.lit(True)
        if names:
            cond = F.lower(e["category"]).isin(*names)
        if qs is not None:
            cond = cond & (e["quartile"].isNull() | e["quartile"].isin(*qs))
        return cond

    return F.coalesce(F.exists("categories", entry_ok), F.lit(False))


def area_test(areas: Iterable[str] | None) -> Column:
    """Some area is one of the names (ignoring case); no names: at least one area."""
    names = lowered_terms(areas)
    if not names:
        return F.coalesce(F.size("areas") > 0, F.lit(False))
    return F.coalesce(F.exists("areas", lambda a: F.lower(a).isin(*names)), F.lit(False))


def journals_in_categories_with_quartile(
    enriched: DataFrame, categories: Iterable[str] | None, quartiles: Iterable[str] | None
) -> DataFrame:
    """Journals with one entry that is both a named category and in the quartiles."""
    return enriched.filter(category_test(categories, quartiles, True)).select(*SEARCH_COLUMNS)


def journals_in_areas_with_license(
    enriched: DataFrame, areas: Iterable[str] | None, licenses: Iterable[str] | None
) -> DataFrame:
    """Journals with one of the licence terms that are in at least one named area."""
    return enriched.filter(license_test(licenses) & area_test(areas)).select(*SEARCH_COLUMNS)


def diamond_journals(
    enriched: DataFrame,
    *,
    areas: Iterable[str] | None,
    categories: Iterable[str] | None,
    quartiles: Iterable[str] | None,
) -> DataFrame:
    """Journals without APC, in a named area, with a named category in the quartiles.

    Unlike the category search, the full set Q1-Q4 keeps the quartile filter on.
    """
    cond = ~F.col("apc") & area_test(areas) & category_test(categories, quartiles, False)
    return enriched.filter(cond).select(*SEARCH_COLUMNS)


# ---------------------------------------------------------------- stored requests


def _normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with lower-cased names and the same rules for odd values as single searches."""
    valid = F.array(*[F.lit(q) for q in VALID_QUARTILES])
    given = lambda c: F.array_compact(F.coalesce(c, F.array().cast("array<string>")))
    r = requests.select(
        "request_id",
        "kind",
        F.array_distinct(F.transform(given("categories"), F.lower)).alias("cats"),
        F.array_distinct(F.transform(given("areas"), F.lower)).alias("area_names"),
        F.array_distinct(F.transform(given("licenses"), lambda t: F.lower(strip(t)))).alias("lics"),
        F.array_distinct(given("quartiles")).alias("qs"),
    )
    invalid = F.exists("qs", lambda q: ~F.array_contains(valid, q))
    all_four = F.size(F.array_intersect("qs", valid)) == len(VALID_QUARTILES)
    off = (F.size("qs") == 0) | invalid | (all_four & (F.col("kind") == "categories_with_quartile"))
    asked = sum((F.array_contains("qs", q).cast("int") * (1 << i) for i, q in enumerate(VALID_QUARTILES)), F.lit(NO_QUARTILE))
    by_area = F.col("kind") == "areas_with_license"
    return r.filter(F.col("kind").isin("categories_with_quartile", "areas_with_license", "diamond")).select(
        "request_id",
        "kind",
        "area_names",
        "lics",
        by_area.alias("by_area"),
        F.when(by_area, F.col("area_names")).otherwise(F.col("cats")).alias("names"),
        F.when(by_area | off, F.lit(ANY_QUARTILE)).otherwise(asked).alias("accepted"),
    )


def _entries(enriched: DataFrame) -> DataFrame:
    """A journal's rows to search: one per category name, one per area, and one without a name for each.

    ``quartiles`` has the bits of the name's quartiles, and ``earlier`` the journal's names
    before it.
    """

    def bit(quartile: Column) -> Column:
        valid = [F.when(quartile == q, F.lit(1 << i)) for i, q in enumerate(VALID_QUARTILES)]
        return F.coalesce(*valid, F.when(quartile.isNull(), F.lit(NO_QUARTILE)), F.lit(OTHER_QUARTILE))

    def bits(entries: Column) -> Column:
        return F.aggregate(entries, F.lit(0), lambda known, e: known.bitwiseOR(bit(e["quartile"])))

    def rows(by_area: bool, names: Column, quartiles, all_quartiles: Column) -> Column:
        entry = lambda name, quartile: F.struct(name.alias("name"), quartile.alias("quartiles"))
        known = F.transform(F.array_compact(F.array_distinct(names)), lambda n: entry(n, quartiles(n)))
        row = lambda name, quartile, earlier: F.struct(F.lit(by_area).alias("by_area"), name.alias("name"), quartile.alias("quartiles"), earlier.alias("earlier"))
        named = F.transform(known, lambda e, i: row(e["name"], e["quartiles"], F.slice(known, F.lit(1), i)))
        unnamed = F.array(row(F.lit(None).cast("string"), all_quartiles, F.slice(known, 1, 0)))
        return F.when(F.size(names) > 0, F.concat(named, unnamed)).otherwise(F.slice(unnamed, 1, 0))

    name_of = lambda e: F.lower(e["category"])
    of_name = lambda n: bits(F.filter("categories", lambda e: name_of(e) == n))
    by_category = rows(False, F.transform("categories", name_of), of_name, bits(F.col("categories")))
    by_area = rows(True, F.col("areas"), lambda _: F.lit(ANY_QUARTILE), F.lit(ANY_QUARTILE))
    base = enriched.select("journal_ids", "license", "apc", "categories", F.transform("areas", F.lower).alias("areas"))
    return base.select("journal_ids", "license", "apc", "areas", F.inline(F.concat(by_category, by_area)))


def run_search_requests(requests: DataFrame, enriched: DataFrame) -> DataFrame:
    """``request_id, journal_ids`` for every stored request and journal it returns.

    A request meets a journal at each name they share, or at its row without a name, and
    counts where the first of these fits. So answers need no shuffle to be distinct, except
    those of a request id that comes more than once.
    """
    shares = max(SHARES, requests.count() // REQUESTS_PER_SHARE)
    key = ["share", "by_area", "name"]
    share = F.pmod(F.xxhash64("journal_ids"), F.lit(shares)).cast("int")
    entries = _entries(enriched).withColumn("name", F.coalesce(F.concat(F.lit("="), "name"), F.lit("")))
    entries = entries.withColumn("share", share).repartition(shares, *key)

    times = F.count(F.lit(1)).over(Window.partitionBy("request_id"))
    req = _normalized_requests(requests).withColumn("times", times)
    keys = F.when(F.size("names") > 0, F.transform("names", lambda n: F.concat(F.lit("="), n))).otherwise(F.array(F.lit("")))

    def answers(asked: DataFrame) -> DataFrame:
        keyed = asked.withColumn("name", F.explode(keys)).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
        fits = lambda quartiles: quartiles.bitwiseAND(F.col("accepted")) != 0
        before = F.exists("earlier", lambda e: F.array_contains("names", e["name"]) & fits(e["quartiles"]))
        first = F.when((F.size("names") > 1) & (F.size("earlier") > 0), ~before).otherwise(True)
        in_area = F.when(F.size("area_names") > 0, F.arrays_overlap("area_names", "areas")).otherwise(F.size("areas") > 0)
        licensed = (F.size("lics") == 0) | F.exists("lics", lambda t: F.lower("license").contains(t))
        rest = F.when(F.col("kind") == "diamond", ~F.col("apc") & in_area).when(F.col("by_area"), licensed).otherwise(True)
        found = entries.join(keyed.repartition(shares, *key), key)
        return found.filter(fits(F.col("quartiles")) & rest & first).select("request_id", "journal_ids")

    return answers(req.filter("times = 1")).union(answers(req.filter("times > 1")).distinct())
