"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when their sets of word shingles overlap by at least the
threshold (Jaccard similarity). Candidates come from tables of MinHash keys. Instead of
computing fresh hashes for each table, two small collections of keys are computed and
every pair of a left and a right key makes a table: 12 + 12 keys give 144 tables. At a
similarity of 0.8, a pair that shares no table has a chance of 4 in 10,000, at 0.9 of 3
in 10 million. Every candidate is confirmed on the full shingle sets.

Documents with equal sets are one class, so exact copies cost one comparison in all. In
a table's bucket, members are first compared with the most central one of them; only
members that are not yet connected and share rare shingles are then compared with each
other, which finds the same components as comparing all pairs. Before the full sets are fetched, pairs far below the threshold
are put aside by a sketch of 256 one-bit MinHashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodica.llm.shingles import mixed, set_ids, shingle_sets, text_runs
from periodica.operators.components import connected_components
from periodica.session import written

SIDE_KEYS = 12
HASHES_PER_KEY = 3

SKETCH_BITS = 256
# How many standard deviations below its expected agreement a pair's sketch may fall.
SKETCH_SLACK = 4.5

_random = np.random.default_rng(11)
_N_KEY_HASHES = 2 * SIDE_KEYS * HASHES_PER_KEY
_FACTORS = _random.integers(0, 1 << 31, _N_KEY_HASHES + SKETCH_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, len(_FACTORS), dtype=np.uint32)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Left and right keys, and sketches, of non-empty sets: one row each."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), 2 * SIDE_KEYS), dtype=np.uint64)
    bits = np.zeros((len(sets), SKETCH_BITS), dtype=np.uint8)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        least = np.minimum.reduceat((flat ^ shift) * factor, starts)
        if k < _N_KEY_HASHES:
            keys[:, k // HASHES_PER_KEY] = mixed(keys[:, k // HASHES_PER_KEY] * np.uint64(3) + least + np.uint64(1))
        else:
            bits[:, k - _N_KEY_HASHES] = mixed(least.astype(np.uint64)) & np.uint64(1)
    return (keys >> np.uint64(32)).astype(np.uint32).view(np.int32), np.packbits(bits, axis=1).view(np.int64)


def shingle_signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, class, left, right, sketch``: one row per document.

    ``class`` stands for the set itself (null without shingles): documents with equal
    sets have equal classes.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_runs(batch.column(2)):
                sets = shingle_sets(data, bounds, width)
                held = [s for s in sets if len(s)]
                keys, sketches = signatures(held) if held else (np.zeros((0, 2 * SIDE_KEYS), np.int32), np.zeros((0, 4), np.int64))
                at = np.cumsum([bool(len(s)) for s in sets]) - 1
                rows = pa.array([int(i) if len(s) else None for i, s in zip(at, sets)], pa.int32())
                side = []
                for part in (keys[:, :SIDE_KEYS], keys[:, SIDE_KEYS:], sketches):
                    lists = pa.FixedSizeListArray.from_arrays(pa.array(part.ravel()), part.shape[1])
                    side.append(lists.cast(pa.list_(lists.type.value_type)).take(rows))
                own = batch.slice(first, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column(0),
                        own.column(1),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(set_ids(held)).take(rows),
                        *side,
                    ],
                    ["doc_id", "text_hash", "n_shingles", "class", "left", "right", "sketch"],
                )

    schema = "doc_id long, text_hash long, n_shingles long, class long, left array<int>, right array<int>, sketch array<long>"
    return docs.select("doc_id", "text_hash", "text").mapInArrow(sign, schema)


def bucket_groups(classes: DataFrame) -> DataFrame:
    """``bucket, class, n_shingles, first, last, members`` of all buckets with company.

    Buckets with the same members count once. Rows are dealt out by the left key with all
    right keys attached, so the tables of a left key are formed where it already is.
    """
    same = Window.partitionBy("i", "a", "j", "b")
    tables = (
        classes.select("class", "n_shingles", "right", F.posexplode("left").alias("i", "a"))
        .repartition("i", "a")
        .select("class", "n_shingles", "i", "a", F.posexplode("right").alias("j", "b"))
        .select(
            "class",
            "n_shingles",
            F.min("class").over(same).alias("first"),
            F.max("class").over(same).alias("last"),
            F.count("class").over(same).alias("members"),
            F.bit_xor(F.xxhash64("class")).over(same).alias("bucket"),
        )
    )
    return tables.filter("first < last").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``u, v`` whose full sets are similar enough (threshold in percent)."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                both = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * both >= threshold * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    with_sets = pairs.join(sets.select(F.col("class").alias("u"), F.col("shingles").alias("of_u")), "u").join(
        sets.select(F.col("class").alias("v"), F.col("shingles").alias("of_v")), "v"
    )
    return with_sets.select("u", "v", "of_u", "of_v").mapInArrow(similar, "u long, v long")


def likely(pairs: DataFrame, classes: DataFrame, threshold: int) -> DataFrame:
    """The distinct pairs ``u, v`` whose sizes and sketches allow the threshold."""
    expected = (1 + threshold / 100) / 2
    agreeing = SKETCH_BITS * expected - SKETCH_SLACK * math.sqrt(SKETCH_BITS * expected * (1 - expected))
    a, b = (classes.select("class", "n_shingles", "sketch").alias(x) for x in "ab")
    apart = sum((F.bit_count(F.col("a.sketch")[k].bitwiseXOR(F.col("b.sketch")[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
    m, n = F.col("a.n_shingles"), F.col("b.n_shingles")
    able = (100 * F.least(m, n) >= threshold * F.greatest(m, n)) & (apart <= SKETCH_BITS - agreeing)
    known = pairs.filter("u != v").distinct().join(a, F.col("u") == F.col("a.class"))
    return known.join(b, (F.col("v") == F.col("b.class")) & able).select("u", "v")


def bucket_leaders(groups: DataFrame) -> DataFrame:
    """``bucket, leader``: the member that meets most others over all tables.

    Edits scatter the copies of a text over many buckets; the copy nearest to all others
    shares the most buckets with them, so most links of a group lead to it.
    """
    company = groups.groupBy("class").agg(F.sum("members").alias("company"))
    return groups.join(company, "class").groupBy("bucket").agg(F.max(F.struct("company", "class")).alias("leader"))


def _placed(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component."""
    placed = groups.join(joined, F.col("class") == F.col("node"), "left").select(
        "bucket", "class", "n_shingles", F.coalesce("component", "class").alias("component")
    )
    ends = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(ends.filter("low < high").select("bucket"), "bucket")


def _with_leaders(groups: DataFrame, leaders: DataFrame, joined: DataFrame) -> DataFrame:
    """Pairs of a bucket's leader and each member that no link connects with it."""
    placed = written(_placed(groups, joined).join(leaders, "bucket"), "placed")
    own = placed.filter("class = leader.class").select("bucket", F.col("component").alias("of_leader"))
    apart = placed.join(own, "bucket").filter("component != of_leader")
    return apart.select(F.col("leader.class").alias("u"), F.col("class").alias("v"))


def _sharing_rare(members: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """All pairs of ``class, n_shingles, component`` rows that could still be linked.

    Shingles are put in order from the rarest to the most common. Two sets that overlap
    by the threshold have a first common shingle, and neither can have many before it.
    So a set is looked up by its first shingles only, and texts that merely share a
    common passage do not meet.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(x.as_buffer(), dtype=np.int64) for x in batch.column(3)]
            for first in range(len(held)):
                rows = pa.array(np.full(len(held[first]), first))
                columns = [batch.column(k).take(rows) for k in range(3)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(held[first])], ["class", "n", "component", "shingle"])

    shingles = members.join(sets, "class").select("class", "n_shingles", "component", "shingles")
    spelled = shingles.mapInArrow(spread, "class long, n long, component long, shingle long")
    counted = spelled.withColumn("holders", F.count("*").over(Window.partitionBy("shingle")))
    rarest_first = Window.partitionBy("class").orderBy("holders", "shingle")
    left = F.col("n") - F.row_number().over(rarest_first) + 1
    looked_up = written(
        counted.withColumn("left", left).filter((F.col("holders") > 1) & (100 * F.col("left") >= threshold * F.col("n"))),
        "rarest",
    )
    a, b = (looked_up.alias(x) for x in "ab")
    most = F.least("a.left", "b.left")
    able = (100 + threshold) * most >= threshold * (F.col("a.n") + F.col("b.n"))
    apart = (F.col("a.class") < F.col("b.class")) & (F.col("a.component") != F.col("b.component"))
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & apart & able)
    return met.select(F.col("a.class").alias("u"), F.col("b.class").alias("v"))


def near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """Component of every document: ``doc_id, text_hash, n_shingles, component_id, kept``.

    Reads ``doc_id`` and ``text``. Documents without words are linked with nothing.
    ``component_id`` is the smallest id reachable by links (missing ids count last),
    ``kept`` marks the document that has it; ``text_hash`` tells rows with equal ids
    apart. Repeated rows get equal results. An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    signed = written(shingle_signatures(rows, width), "signatures")
    classes = written(
        signed.filter("class is not null")
        .groupBy("class", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min(F.struct("doc_id", "text_hash")).alias("held_by"),
            F.first("left").alias("left"),
            F.first("right").alias("right"),
            F.first("sketch").alias("sketch"),
        ),
        "classes",
    )
    groups = written(bucket_groups(classes), "buckets")
    # The sets of all classes with company, from their texts.
    needed = groups.select("class").distinct().join(classes.select("class", "held_by"), "class")
    found = rows.join(
        needed.select(F.col("held_by.doc_id").alias("d"), F.col("held_by.text_hash").alias("h")),
        F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")),
    ).select("text")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_runs(batch.column(0)):
                sets = shingle_sets(data, bounds, width)
                columns = [pa.array(set_ids(sets)), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["class", "shingles"])

    sets = written(found.mapInArrow(full_sets, "class long, shingles binary").dropDuplicates(["class"]), "sets")

    # Each class against the best leader of its buckets, then against the leaders of all
    # its buckets; members that are still apart meet by their rarest shingles.
    leaders = written(bucket_leaders(groups), "leaders")
    best = groups.join(leaders, "bucket").groupBy("class").agg(F.max("leader").alias("leader"))
    pairs = best.select(F.col("leader.class").alias("u"), F.col("class").alias("v"))
    links = written(confirmed(likely(pairs, classes, threshold), sets, threshold), "links")
    joined = connected_components(links)
    pairs = _with_leaders(groups, leaders, joined)
    links = links.unionByName(written(confirmed(likely(pairs, classes, threshold), sets, threshold), "links"))
    joined = connected_components(links)
    apart = _placed(groups.filter("members > 2"), joined).select("class", "n_shingles", "component").distinct()
    pairs = _sharing_rare(apart, sets, threshold)
    links = links.unionByName(written(confirmed(likely(pairs, classes, threshold), sets, threshold), "links"))
    joined = connected_components(links)

    members = classes.join(joined, F.col("class") == F.col("node"), "left").select(
        "class", "doc_id", F.coalesce("component", "class").alias("component")
    )
    least = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = members.join(least, "component").select("class", "component_id")
    labelled = signed.join(labels, "class", "left")
    component_id = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return labelled.select(
        "doc_id", "text_hash", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """One document of each group of near duplicates; columns as in ``docs``.

    The document with the smallest id stays, once if its row is repeated.
    """
    found = near_duplicates(docs, width, threshold)
    dropped = found.filter("not kept").select(F.xxhash64("doc_id", "text_hash").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"))
    same = Window.partitionBy("key").orderBy("key")
    left = rows.join(dropped, "key", "left_anti").withColumn("copy", F.row_number().over(same))
    return left.filter("copy = 1").select("row.*")
