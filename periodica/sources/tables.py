"""Readers for the catalogue's Parquet tables.

A folder holds one Parquet table per input (``journal_rows``, ``ranking_records``,
``feeds``, ``lookup_keys``, ``search_requests``). Each is read with its fixed schema,
so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.schemas import TABLE_SCHEMAS

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


@dataclass
class Tables:
    """The input tables of one catalogue folder."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def journal_rows(self) -> DataFrame:
        return self.read("journal_rows")

    @property
    def ranking_records(self) -> DataFrame:
        return self.read("ranking_records")

    @property
    def feeds(self) -> DataFrame:
        return self.read("feeds")

    @property
    def lookup_keys(self) -> DataFrame:
        return self.read("lookup_keys")

    @property
    def search_requests(self) -> DataFrame:
        return self.read("search_requests")

    def feed_ranks(self, kind: str) -> DataFrame:
        """``feed, source_rank`` of one kind of feed."""
        return self.feeds.filter(F.col("kind") == kind).select("feed", "source_rank")

    def first_feed(self, kind: str) -> str:
        """Name of the feed of a kind that is consulted first (smallest source_rank)."""
        row = (
            self.feeds.filter(F.col("kind") == kind)
            .orderBy("source_rank", "feed")
            .select("feed")
            .first()
        )
        if row is None:
            raise ValueError(f"no feed of kind {kind!r}")
        return row["feed"]


class GivenTables(Tables):
    """Input tables given as DataFrames by name instead of a folder."""

    def __init__(self, spark: SparkSession, **frames: DataFrame):
        super().__init__(spark, "")
        self.frames = frames

    def read(self, name: str) -> DataFrame:
        return self.frames[name]
