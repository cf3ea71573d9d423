"""``Catalog``: the catalogue's derived tables over one folder of inputs, as lazy plans.

Each property builds a fresh lazy DataFrame; nothing is collected or cached, so a
caller that reuses a table several times may persist it or write it out (see
``build_enriched_catalogue``).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.operators import catalogue as cat
from periodica.operators import cleaning, linking, rankings
from periodica.sources.tables import Tables


class Catalog:
    """Journal and ranking feeds of one folder, linked with ``link`` (exact or any_id).

    ``folder`` may also be a ``Tables`` object, such as ``GivenTables`` of DataFrames.
    """

    def __init__(self, spark: SparkSession, folder: str | Tables, link: str = "exact"):
        if link not in ("exact", "any_id"):
            raise ValueError("link must be 'exact' or 'any_id'")
        self.spark = spark
        self.tables = folder if isinstance(folder, Tables) else Tables(spark, folder)
        self.link = link

    # inputs -----------------------------------------------------------------------
    @property
    def lines(self) -> DataFrame:
        return self.tables.journal_rows

    @property
    def records(self) -> DataFrame:
        return self.tables.ranking_records

    @cached_property
    def journal_ranks(self) -> DataFrame:
        return self.tables.feed_ranks("journals")

    @cached_property
    def ranking_ranks(self) -> DataFrame:
        return self.tables.feed_ranks("rankings")

    def lines_of(self, feeds: Iterable[str] | None) -> DataFrame:
        if feeds is None:
            return self.lines
        return self.lines.filter(F.col("feed").isin(*list(feeds)))

    def records_of(self, feed: str | None) -> DataFrame:
        if feed is None:
            return self.records
        return self.records.filter(F.col("feed") == feed)

    # journals ---------------------------------------------------------------------
    @property
    def clean(self) -> DataFrame:
        return cleaning.clean_journals(self.lines)

    @property
    def catalogue(self) -> DataFrame:
        return cat.catalogue_journals(self.clean, self.journal_ranks)

    # rankings ---------------------------------------------------------------------
    @property
    def flat(self) -> DataFrame:
        return rankings.flatten_rankings(self.records)

    @property
    def assigned(self) -> DataFrame:
        """As ``flat``, with redelivered records repeated: for steps that remove duplicates last."""
        return rankings.flattened(self.records)

    @property
    def profiles(self) -> DataFrame:
        return rankings.journal_profiles(self.records)

    @property
    def categories(self) -> DataFrame:
        return rankings.all_categories(self.records, self.ranking_ranks)

    @property
    def areas(self) -> DataFrame:
        return rankings.all_areas(self.records)

    # linked -----------------------------------------------------------------------
    @property
    def linked(self) -> DataFrame:
        """Journals with the profiles that both linking rules give."""
        return linking.linked_journals(self.catalogue, self.profiles, self.ranking_ranks, shared=True)

    @property
    def enriched(self) -> DataFrame:
        if self.link == "any_id":
            return self.enriched_any
        return linking.enrich_journals(self.catalogue, self.profiles, self.ranking_ranks)

    @property
    def enriched_exact(self) -> DataFrame:
        return linking.enrich_journals(self.catalogue, self.profiles, self.ranking_ranks)

    @property
    def enriched_any(self) -> DataFrame:
        return linking.enrich_journals_any_id(self.catalogue, self.profiles, self.ranking_ranks)
