"""Connected components of a graph given as an edge table.

Every node starts with its own id as label. In each round it takes the smallest label
among its neighbours, then that label's own label, which halves long paths. The graph
and each round's labels are written to the shared work folder, so a lost executor costs
no earlier round; no component is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``u, v``, in either direction).

    ``component`` is the smallest node reachable. Runs until no label changes.
    """
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    graph = written(both.distinct(), "graph")
    labels = written(graph.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("label")), "labels")
    while True:
        offered = graph.join(labels.select(F.col("u").alias("v"), "label"), "v").groupBy("u").agg(
            F.min("label").alias("offer")
        )
        taken = labels.join(offered, "u").select(
            "u", F.least("label", "offer").alias("label"), (F.col("offer") < F.col("label")).alias("changed")
        )
        of_label = labels.select(F.col("u").alias("label"), F.col("label").alias("next"))
        labels = written(
            taken.join(of_label, "label").select("u", F.least("label", "next").alias("label"), "changed"), "labels"
        )
        if labels.filter("changed").isEmpty():
            return labels.select(F.col("u").alias("node"), F.col("label").alias("component"))
        labels = labels.drop("changed")
