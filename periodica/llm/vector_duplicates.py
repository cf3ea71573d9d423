"""Near-duplicate embedding vectors by neighbour-graph refinement (NN-descent).

A first neighbour graph links each vector to the nearest of those that fall on the same
side of random planes. It is refined by comparing every vector's neighbours with each
other. Vectors linked to the same one are at most twice the threshold's angle apart, so
lists only hold neighbours within that angle. Equal vectors are one node with a count.

Edges that reach the threshold connect vectors to components. A list that is full of links
may have left out others, so all vectors with such lists are compared block against block,
which joins components that their lists kept apart. Links are then counted between all
vectors of a component, also in blocks, so the counts are exact however many there are.

More planes are needed to deal out more vectors, and two near ones then meet less often; so
sets of planes are added until a pair at the threshold meets equally often at every size.
After each round, recall is measured on a fixed number of vectors that are compared with
the whole table, each counting the same however many links it has. The links they missed
are added, and further rounds with new planes follow until recall reaches the target.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodica.llm.vectors import by_length, matrix, usable_vectors
from periodica.operators.components import connected_components
from periodica.session import written

PLANE_SETS = 10
NEIGHBOURS = 10
BLOCK_ROWS = 1024
AUDITED = 400
TARGET_RECALL = 0.99

EDGES = "u long, v long, cosine double"


def _grouped(batches: Iterator[pa.RecordBatch], n_keys: int, most: int | None) -> Iterator[tuple[tuple, pa.Table]]:
    """Runs of rows with equal first ``n_keys`` columns, of at most ``most`` rows each."""
    held: list[pa.RecordBatch] = []
    key, size = None, 0
    for batch in batches:
        keys = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[:n_keys]], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            while a < b:
                if held and (tuple(keys[a]) != key or size == most):
                    yield key, pa.Table.from_batches(held)
                    held, size = [], 0
                key = tuple(keys[a])
                step = b - a if most is None else min(b - a, most - size)
                held.append(batch.slice(a, step))
                a, size = a + step, size + step
    if held:
        yield key, pa.Table.from_batches(held)


def _nearest(ids: np.ndarray, unit: np.ndarray, floor: float) -> list[np.ndarray]:
    """Edges from each vector to its nearest among the given ones."""
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -2)
    k = min(NEIGHBOURS, len(ids) - 1)
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), np.int64)
    u = np.repeat(np.arange(len(ids)), k)
    v = near.ravel()
    close = cosines[u, v] >= floor
    return [ids[u[close]], ids[v[close]], cosines[u[close], v[close]]]


def _local_edges(n_keys: int, floor: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the vectors of each run of rows: keys, then ``vec_id``, ``vector``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for _, rows in _grouped(batches, n_keys, BLOCK_ROWS):
            if len(rows) > 1:
                held.append(_nearest(rows.column("vec_id").to_numpy(), matrix(rows.column("vector").combine_chunks()), floor))
            if len(held) == 500:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], ["u", "v", "cosine"])
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], ["u", "v", "cosine"])

    return compare


def _dealt(units: DataFrame, bits: int, seed: int) -> DataFrame:
    """``s, code, place`` and the columns of ``units``, for several sets ``s`` of planes.

    ``code`` is the side of ``bits`` random planes, ``place`` the distance from one more.
    Vectors of different lengths have different sets.
    """

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in (part for whole in batches for part in by_length(whole)):
            x = matrix(batch.column("vector"))
            planes = np.random.default_rng(seed).normal(size=(length, PLANE_SETS, bits + 1))
            seen = np.einsum("nd,dsb->nsb", x, planes, optimize=True)
            codes = ((seen[:, :, :bits] > 0) << np.arange(bits)).sum(axis=2)
            for s in range(PLANE_SETS):
                columns = [pa.array(np.full(len(x), length * PLANE_SETS + s)), pa.array(codes[:, s]), pa.array(seen[:, s, bits])]
                yield pa.RecordBatch.from_arrays([*columns, *batch.columns], ["s", "code", "place", *batch.schema.names])

    keys = StructType().add("s", "long").add("code", "long").add("place", "double")
    return units.mapInArrow(sides, StructType([*keys, *units.schema]))


def _by_planes(units: DataFrame, bits: int, seed: int, floor: float) -> DataFrame:
    """Edges between vectors on the same side of ``bits`` random planes, for several sets."""
    order = ["s", "code", "place"]
    dealt = _dealt(units.select("vec_id", "vector"), bits, seed)
    sorted_rows = dealt.repartitionByRange(*order).sortWithinPartitions(*order).select("s", "code", "vec_id", "vector")
    return sorted_rows.mapInArrow(_local_edges(2, floor), EDGES)


def _best(edges: DataFrame) -> DataFrame:
    """Each vector's neighbour list: its nearest neighbours."""
    ranked = Window.partitionBy("u").orderBy(F.desc("cosine"), "v")
    return edges.distinct().withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= NEIGHBOURS).drop("rank")


def _refined(lists: DataFrame, units: DataFrame, floor: float) -> DataFrame:
    """Edges among the neighbours, in either direction, of each vector."""
    around = lists.select(F.col("u").alias("middle"), F.col("v").alias("vec_id")).union(lists.select("v", "u"))
    own = lists.select(F.col("u").alias("middle"), F.col("u").alias("vec_id"))
    joined = around.union(own).distinct().join(units, "vec_id").select("middle", "vec_id", "vector")
    return joined.repartition("middle").sortWithinPartitions("middle").mapInArrow(_local_edges(1, floor), EDGES)


def _audit(units: DataFrame, components: DataFrame, n: int, seed: int, threshold: float) -> tuple[float, DataFrame]:
    """Recall over audited vectors that have links, and the components ``u, v`` of missed links.

    A vector's recall is the share of its links, by comparison with all rows, that lie
    inside its component.
    """
    audited = units.filter(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(max(1, n // AUDITED))) == 0).collect()
    asked = {
        length: (np.array([r["vec_id"] for r in own]), np.array([r["vector"] for r in own]))
        for length in {len(r["vector"]) for r in audited}
        if (own := [r for r in audited if len(r["vector"]) == length])
    }

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in (part for whole in batches for part in by_length(whole)):
            if length in asked:
                own, (ids, x) = batch.column(0).to_numpy(), asked[length]
                v, u = np.nonzero(matrix(batch.column(1)) @ x.T >= threshold)
                other = own[v] != ids[u]
                yield pa.RecordBatch.from_arrays([pa.array(ids[u][other]), pa.array(own[v][other])], ["asked", "answer"])

    found = units.select("vec_id", "vector").mapInArrow(compare, "asked long, answer long")
    for node, component in (("asked", "u"), ("answer", "v")):
        of = components.select(F.col("node").alias(node), F.col("component").alias(component))
        found = found.join(of, node, "left").withColumn(component, F.coalesce(component, node))
    found = written(found.groupBy("asked", "u", "v").count(), "audit")
    inside = F.sum(F.when(F.col("u") == F.col("v"), F.col("count")).otherwise(0)) / F.sum("count")
    recall = found.groupBy("asked").agg(inside.alias("recall")).agg(F.avg("recall")).first()[0]
    return (1.0 if recall is None else recall), found.filter("u != v").select("u", "v").distinct()


def _meetings(rows: DataFrame, keys: list[str], worthwhile: Column) -> DataFrame:
    """All rows with equal keys, block against block: ``keys, i, j, asks``, other columns.

    Leaves out groups for which the aggregate ``worthwhile`` does not hold.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), worthwhile.alias("worthwhile"))
    columns = [*keys, "i", "j", "asks", *[c for c in rows.columns if c not in keys]]
    rows = rows.join(sizes.filter("worthwhile"), keys)
    rows = rows.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asks = rows.withColumn("i", F.col("own")).withColumn("j", other).withColumn("asks", F.lit(True)).select(*columns)
    answers = rows.withColumn("j", F.col("own")).withColumn("i", other).withColumn("asks", F.lit(False)).select(*columns)
    return asks.union(answers).repartition(*keys, "i", "j").sortWithinPartitions(*keys, "i", "j")


def _bits(n: int) -> int:
    """Planes that deal ``n`` vectors into groups of half a block."""
    return max(1, math.ceil(math.log2(max(2, n / (BLOCK_ROWS / 2)))))


def _searches(bits: int, threshold: float) -> int:
    """Searches after which a pair at the threshold has met with the target recall."""
    together = (1 - math.acos(min(1.0, threshold)) / math.pi) ** bits
    sets = math.log(1 - TARGET_RECALL) / math.log(max(1e-9, 1 - together))
    return math.ceil(sets / PLANE_SETS)


def _links_across(lists: DataFrame, components: DataFrame, units: DataFrame, seed: int, threshold: float) -> DataFrame:
    """``u, v``: components with links between vectors whose lists are full of links.

    Any other vector's list holds all links it was compared for.
    """
    full = lists.filter(F.col("cosine") >= threshold).groupBy("u").count().filter(F.col("count") >= NEIGHBOURS)
    rows = full.join(components, F.col("u") == F.col("node")).join(units, F.col("u") == F.col("vec_id"))
    rows = written(rows.select("vec_id", "vector", "component"), "full-lists")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _grouped(batches, 4, None):
            asks, of = group.column("asks").to_numpy(), group.column("component").to_numpy()
            x = matrix(group.column("vector").combine_chunks())
            u, v = np.nonzero((x[asks] @ x[~asks].T >= threshold) & (of[asks][:, None] < of[~asks]))
            pairs = np.unique(np.stack([of[asks][u], of[~asks][v]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["u", "v"])

    bits, several = _bits(rows.count()), F.min("component") < F.max("component")
    searches = [
        _meetings(_dealt(rows, bits, seed + i).drop("place"), ["s", "code"], several).mapInArrow(compare, "u long, v long")
        for i in range(_searches(bits, threshold))
    ]
    return reduce(DataFrame.union, searches).distinct()


def _joined(components: DataFrame, edges: DataFrame) -> DataFrame:
    """The components after adding edges."""
    edges = written(edges.select("u", "v"), "joined")
    if edges.isEmpty():
        return components
    return connected_components(components.select(F.col("node").alias("u"), F.col("component").alias("v")).union(edges))


def _count_links(units: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """``vec_id, n_links``: links to other nodes' vectors, all of them inside the component."""
    rows = components.join(units, F.col("node") == F.col("vec_id")).select("component", "vec_id", "vector", "copies")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _grouped(batches, 3, None):
            asks, copies = group.column("asks").to_numpy(), group.column("copies").to_numpy()
            ids, x = group.column("vec_id").to_numpy(), matrix(group.column("vector").combine_chunks())
            linked = (x[asks] @ x[~asks].T >= threshold) & (ids[asks][:, None] != ids[~asks])
            yield pa.RecordBatch.from_arrays([pa.array(ids[asks]), pa.array(linked @ copies[~asks])], ["vec_id", "n_links"])

    met = _meetings(rows, ["component"], F.lit(True))
    return met.mapInArrow(count, "vec_id long, n_links long").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: one row per row of ``embeddings``.

    Reads ``vec_id, embedding``. Vectors with a cosine of ``threshold`` or more are
    linked if equally long; ``component_id`` is the smallest id reachable by links. Null, zero and not
    finite vectors, and those without id, link with nothing. Ids are taken to be unique.
    """
    vectors = usable_vectors(embeddings).filter("vec_id is not null")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    units = vectors.withColumn("norm", F.sqrt(squares)).filter("norm > 0").select(
        "vec_id", F.transform("vector", lambda x: x.cast("double") / F.col("norm")).alias("vector")
    )
    members = written(units.dropDuplicates(["vec_id"]), "vectors")
    nodes = members.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    units = written(nodes.select("vec_id", "vector", "copies"), "units")
    n = units.count()
    bits = _bits(n)
    floor = 2 * threshold**2 - 1
    lists, components, seed = None, None, 0
    while True:
        first = seed
        for seed in range(first, first + _searches(bits, threshold)):
            edges = _by_planes(units, bits, seed, floor)
            lists = written(_best(edges if lists is None else edges.union(lists)), "neighbours")
        lists = written(_best(_refined(lists, units, floor).union(lists)), "neighbours")
        links = lists.filter(F.col("cosine") >= threshold).select("u", "v")
        components = connected_components(links) if components is None else _joined(components, links)
        components = _joined(components, _links_across(lists, components, units, first, threshold))
        recall, missed = _audit(units, components, n, seed, threshold)
        components = _joined(components, missed)
        if recall >= TARGET_RECALL:
            break
        seed += 1
    links = _count_links(units, components, threshold)
    of_node = units.join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left").join(links, "vec_id", "left")
    of_node = of_node.select(
        "vector",
        F.coalesce("component", "vec_id").alias("component"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    found = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
    found = found.join(members.join(of_node, "vector").drop("vector"), "vec_id", "left")
    component_id = F.coalesce("component", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
