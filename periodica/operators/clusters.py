"""Connected components of ISSNs that occur together in a line or a ranking record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.functions import split_list, strip
from periodica.operators.components import connected_components


def id_groups(clean: DataFrame, records: DataFrame) -> DataFrame:
    """``ids``: one array per valid cleaned line and per ranking record."""
    from_lines = clean.filter(F.col("ids_valid")).select(split_list("journal_ids").alias("ids"))
    from_records = records.select(
        F.filter(
            F.transform(F.coalesce("identifiers", F.array().cast("array<string>")), strip),
            lambda x: x.isNotNull() & (x != ""),
        ).alias("ids")
    )
    return from_lines.unionByName(from_records).filter(F.size("ids") > 0)


def _star_edges(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes, and edges joining every id of a group to the group's smallest id."""
    pairs = groups.select(F.array_min("ids").alias("v"), F.explode("ids").alias("u"))
    nodes = pairs.select(F.col("u").alias("node")).distinct()
    edges = pairs.filter(F.col("u") != F.col("v")).distinct()
    return nodes, edges


def issn_clusters(groups: DataFrame) -> DataFrame:
    """``issn, cluster, cluster_size``: each id with its component's smallest id."""
    nodes, edges = _star_edges(groups)
    found = connected_components(edges)
    labels = nodes.join(found, "node", "left").select(
        F.col("node").alias("issn"), F.coalesce("component", "node").alias("cluster")
    )
    sizes = labels.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "cluster").select("issn", "cluster", "cluster_size")
