"""Mixing document sources to target weights by capped water-filling.

Every source gets a share of the wanted total in proportion to its weight, but never
more than a maximum number of epochs over its own text; what a capped source cannot take
is shared among the others by weight until no share is above its cap. A source is then
read whole as often as its share allows, and the rest of the share is a seeded sample:
its documents in the order of a seeded hash, up to the last word that is wanted.

Only the per-source figures, sums over 4096 ranges of the hash and the one range in which
the sample ends are ever ordered, so no source, however large, meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodica.session import written

WORD = r"[^\x20\x09-\x0D]+"
HASH_RANGES_BITS = 12


def word_count(text: Column | str) -> Column:
    """Words of a text: runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(doc_id: Column | str, seed: int) -> Column:
    """A document's place in the seeded order of its source."""
    return F.xxhash64(F.lit(seed), doc_id)


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, epochs: float
) -> DataFrame:
    """``source, source_size, target``: the water-filled shares of ``source, source_size``.

    Sources ordered by code point, null last, take the weights in turn. With sources in
    the order in which they reach their caps, the common level (share per unit of weight)
    is the highest of the levels left after capping each prefix of them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weighed = sizes.select(
        "source",
        "source_size",
        F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(by_name) - 1) % len(weights)].alias("weight"),
        (F.lit(float(epochs)) * F.col("source_size")).alias("cap"),
    )
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(after))
    return levels.select(
        "source",
        "source_size",
        F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def mixing_plan(
    sized: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    epochs: float = 2.0,
) -> DataFrame:
    """How often each source is read: one row per source.

    ``sized`` has ``source, size, draw``. The result has ``source, source_size, target``,
    ``whole`` (full repetitions), ``cut`` (documents drawn below it are taken once more)
    and ``part`` (the fraction taken of a document drawn exactly at ``cut``).
    An empty table gives an empty plan.
    """
    in_range = F.shiftright("draw", 64 - HASH_RANGES_BITS).alias("range")
    ranges = sized.groupBy("source", in_range).agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes, weights, share, epochs).withColumn("whole", whole.cast("long")).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size")
    )
    same = F.col("t.source").eqNullSafe(F.col("r.source"))
    running = Window.partitionBy("source").orderBy("range")
    last = (
        ranges.withColumn("upto", F.sum("range_size").over(running))
        .alias("r")
        .join(targets.alias("t"), same)
        .filter((F.col("upto") - F.col("range_size") < F.col("extra")) & (F.col("extra") <= F.col("upto")))
        .select("r.source", "range", (F.col("extra") - F.col("upto") + F.col("range_size")).alias("wanted"))
    )
    drawn = Window.partitionBy("source").orderBy("draw")
    ends = (
        sized.select("source", "size", "draw", in_range)
        .alias("r")
        .join(last.alias("t"), same & (F.col("r.range") == F.col("t.range")))
        .groupBy("r.source", "draw")
        .agg(F.sum("size").alias("size"), F.first("wanted").alias("wanted"))
        .withColumn("before", F.sum("size").over(drawn) - F.col("size"))
        .filter((F.col("before") < F.col("wanted")) & (F.col("wanted") <= F.col("before") + F.col("size")))
        .select("source", F.col("draw").alias("cut"), ((F.col("wanted") - F.col("before")) / F.col("size")).alias("part"))
    )
    return targets.alias("t").join(ends.alias("r"), same, "left").select(
        "t.source", "source_size", "target", "whole", "cut", F.coalesce("part", F.lit(0.0)).alias("part")
    )


def taken_words(size: Column | str = "size") -> Column:
    """Words taken of a document joined with its source's plan, repetitions counted."""
    size = F.col(size) if isinstance(size, str) else size
    extra = F.when(F.col("draw") < F.col("cut"), size).when(
        F.col("draw") == F.col("cut"), F.floor(size * F.col("part") + 1e-6)
    )
    return (F.col("whole") * size + F.coalesce(extra, F.lit(0))).cast("long")


def mix_documents(docs: DataFrame, seed: int = 0, **plan) -> DataFrame:
    """The documents of the mix, each repeated as its source's share asks.

    Takes and returns the columns of ``docs`` (``doc_id``, ``text``, ``source`` among
    them, others kept as they are). Only whole documents are returned: the one that the
    share would cut is taken if at least half of it is wanted. Sources without words are
    left out, as their share is zero. The sizes are computed from every whole text.
    """
    # Sizes are written, so no text is read again for the plan; the plan is written, so
    # Spark knows its size and joins a small one without moving any text.
    sized = written(docs.select("source", word_count("text").alias("size"), draw("doc_id", seed).alias("draw")), "sizes")
    rows = docs.select(F.struct("*").alias("row"), draw("doc_id", seed).alias("draw"))
    wanted = written(mixing_plan(sized, **plan).withColumnRenamed("source", "plan_source"), "mixing-plan")
    more = F.when((F.col("draw") < F.col("cut")) | ((F.col("draw") == F.col("cut")) & (F.col("part") >= 0.5)), 1)
    copies = (F.col("whole") + F.coalesce(more, F.lit(0))).cast("int")
    return (
        rows.join(wanted, F.col("row.source").eqNullSafe(F.col("plan_source")))
        .select("row", F.explode(F.array_repeat(F.lit(True), copies)).alias("copy"))
        .select("row.*")
    )
