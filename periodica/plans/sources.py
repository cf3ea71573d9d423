"""Questions to journal and ranking sources that the user chooses."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.functions import split_list
from periodica.operators import filters, linking, lookups, mashups
from periodica.operators.catalogue import JOURNAL_COLUMNS
from periodica.plans.catalog import Catalog
from periodica.session import written
from periodica.sources.tables import GivenTables, Tables

KEYS = "key_id long, lookup_key string"


def chosen_feeds(feeds: DataFrame, kind: str, names: Sequence[str] | None, preferred: Sequence[str] = ()) -> DataFrame:
    """Feeds of a kind ranked by their place in ``names``; all of them, the preferred first, for None.

    A name given twice counts where it comes first; unknown names and those of the other
    kind add nothing.
    """

    def place(of: Sequence[str]) -> Column:
        return F.array_position(F.array(*map(F.lit, of)).cast("array<string>"), F.col("feed"))

    own = feeds.filter(F.col("kind") == kind)
    if names is not None:
        return own.filter(place(names) > 0).withColumn("source_rank", place(names))
    first = place(preferred)
    rank = F.when(first > 0, first - len(preferred) - 1).otherwise(F.col("source_rank"))
    return own.withColumn("source_rank", rank.cast("long"))


class Sources:
    """The catalogue's questions, put to chosen feeds; the first named is consulted first.

    ``None`` stands for all feeds in their own order. The tables that questions read are
    written when first needed, to the shared work folder, and again after the choice of
    sources has changed. Every question returns a DataFrame.
    """

    def __init__(
        self, spark: SparkSession, folder: str, journals: Sequence[str] | None = (), rankings: Sequence[str] | None = (),
        preferred: Sequence[str] = (),
    ):
        self.spark, self.given, self.preferred = spark, Tables(spark, folder), preferred
        self.journals, self.rankings = journals, rankings
        self.tables: dict[str, DataFrame] = {}

    def add_journals(self, *feeds: str) -> Sources:
        """Consult further journal feeds, after those chosen so far."""
        self.journals, self.tables = [*(self.journals or ()), *feeds], {}
        return self

    def add_rankings(self, *feeds: str) -> Sources:
        """Consult further ranking feeds, after those chosen so far."""
        self.rankings, self.tables = [*(self.rankings or ()), *feeds], {}
        return self

    def clear(self) -> Sources:
        """Forget all sources; until others are added, questions have no answers."""
        self.journals, self.rankings, self.tables = [], [], {}
        return self

    @property
    def catalog(self) -> Catalog:
        """The derived tables of the chosen sources: nothing of other feeds is read."""
        journals = chosen_feeds(self.given.feeds, "journals", self.journals, self.preferred)
        rankings = chosen_feeds(self.given.feeds, "rankings", self.rankings, self.preferred)
        frames = {
            "journal_rows": self.given.journal_rows.join(journals.select("feed"), "feed", "left_semi"),
            "ranking_records": self.given.ranking_records.join(rankings.select("feed"), "feed", "left_semi"),
            "feeds": journals.unionByName(rankings),
        }
        return Catalog(self.spark, GivenTables(self.spark, **frames))

    def _stored(self, name: str) -> DataFrame:
        if name not in self.tables:
            c = self.catalog
            df = {
                "journals": lambda: linking.enrich_journals_with_feeds(c.catalogue, c.profiles, c.ranking_ranks),
                "categories": lambda: c.categories,
                "areas": lambda: c.areas,
                "assigned": lambda: c.assigned.select("category", "quartile", "area").distinct(),
            }[name]()
            self.tables[name] = written(df, f"sources-{name}")
        return self.tables[name]

    # journals ---------------------------------------------------------------------
    def enriched(self) -> DataFrame:
        """Every journal with its categories and areas, and the feeds that supplied both."""
        return self._stored("journals")

    def journals_with_title(self, text: str) -> DataFrame:
        return filters.journals_with_title(self.enriched(), text)

    def journals_published_by(self, text: str) -> DataFrame:
        return filters.journals_published_by(self.enriched(), text)

    def journals_with_license(self, licenses: Iterable[str] | None) -> DataFrame:
        return filters.journals_with_license(self.enriched(), licenses)

    def journals_with_apc(self) -> DataFrame:
        return filters.journals_with_apc(self.enriched())

    def journals_with_seal(self) -> DataFrame:
        return filters.journals_with_seal(self.enriched())

    # categories and areas -----------------------------------------------------------
    def all_categories(self) -> DataFrame:
        return self._stored("categories")

    def all_areas(self) -> DataFrame:
        return self._stored("areas")

    def categories_with_quartile(self, quartiles: Iterable[str] | None) -> DataFrame:
        return filters.categories_with_quartile(self._stored("assigned"), self.all_categories(), quartiles)

    def categories_in_areas(self, areas: Iterable[str] | None) -> DataFrame:
        return filters.categories_in_areas(self._stored("assigned"), self.all_categories(), areas)

    def areas_of_categories(self, categories: Iterable[str] | None) -> DataFrame:
        return filters.areas_of_categories(self._stored("assigned"), self.all_areas(), categories)

    # combined searches ----------------------------------------------------------------
    def journals_in_categories_with_quartile(
        self, categories: Iterable[str] | None, quartiles: Iterable[str] | None
    ) -> DataFrame:
        return mashups.journals_in_categories_with_quartile(self.enriched(), categories, quartiles)

    def journals_in_areas_with_license(self, areas: Iterable[str] | None, licenses: Iterable[str] | None) -> DataFrame:
        return mashups.journals_in_areas_with_license(self.enriched(), areas, licenses)

    def diamond_journals(
        self, areas: Iterable[str] | None, categories: Iterable[str] | None, quartiles: Iterable[str] | None
    ) -> DataFrame:
        return mashups.diamond_journals(self.enriched(), areas=areas, categories=categories, quartiles=quartiles)

    # lookups --------------------------------------------------------------------------
    def lookup(self, *keys: str) -> DataFrame:
        """The journal, category or area of each key, an ISSN list or a name; one row a key.

        ``key_id`` is the key's place. A key without a match has null in all other columns.
        """
        asked = self.spark.createDataFrame(list(enumerate(keys)), KEYS)
        catalogue = self.enriched().select("journal_ids", split_list("journal_ids").alias("ids"))
        return lookups.resolve_entities(asked, catalogue, self.enriched(), self.all_categories(), self.all_areas())


def _answers(question: str, found: DataFrame) -> DataFrame:
    """The answers to one question as ``question, answer, answer_type, quartile``."""
    kind = next(k for k in ("journal_ids", "category", "area") if k in found.columns)
    quartile = F.col("quartile") if kind == "category" else F.lit(None).cast("string").alias("quartile")
    return found.select(F.lit(question).alias("question"), F.col(kind).alias("answer"), F.lit(kind.removesuffix("_ids")).alias("answer_type"), quartile)


def ask_chosen_sources(
    spark: SparkSession,
    folder: str,
    journals: Sequence[str] | None = None,
    rankings: Sequence[str] | None = ("ranking-2026", "ranking-2025"),
    *,
    title: str = "law",
    publisher: str = "press",
    licenses: Sequence[str] = ("CC BY-NC",),
    area: str = "Medicine",
    category: str = "Oncology",
    quartile: str = "Q1",
    open_license: str = "CC BY",
) -> DataFrame:
    """All answers that chosen sources give: ``question, answer, answer_type, quartile``.

    A survey of what a set of sources can answer, before it is put to use. Two keys are
    looked up: the area in lower case, and the last id of the first journal. Without
    ``journals``, the partner list comes before all other feeds.
    """
    s = Sources(spark, folder, journals, rankings, ["partner-list"])
    first = s.enriched().agg(F.min("journal_ids")).first()[0]
    entities = s.lookup(area.lower(), *([first.split(",")[-1].strip()] if first else [])).filter("entity_type is not null")
    found = {
        "enrich_journals": s.enriched().select(*JOURNAL_COLUMNS),
        "journals_with_title": s.journals_with_title(title),
        "journals_published_by": s.journals_published_by(publisher),
        "journals_with_license": s.journals_with_license(licenses),
        "journals_with_apc": s.journals_with_apc(),
        "journals_with_seal": s.journals_with_seal(),
        "all_categories": s.all_categories(),
        "all_areas": s.all_areas(),
        "categories_with_quartile": s.categories_with_quartile([quartile]),
        "categories_in_areas": s.categories_in_areas([area]),
        "areas_of_categories": s.areas_of_categories([category]),
        "journals_in_categories_with_quartile": s.journals_in_categories_with_quartile([category], [quartile]),
        "journals_in_areas_with_license": s.journals_in_areas_with_license([area], [open_license]),
        "diamond_journals": s.diamond_journals([area], [category], [quartile]),
    }
    out = entities.select(
        F.lit("resolve_entities").alias("question"),
        F.coalesce("journal_ids", "category", "area").alias("answer"),
        F.col("entity_type").alias("answer_type"),
        "quartile",
    ).distinct()
    for question, df in found.items():
        out = out.unionByName(_answers(question, df))
    return out
