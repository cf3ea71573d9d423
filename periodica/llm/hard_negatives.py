"""Hard negatives for contrastive training, found by the threshold algorithm.

An anchor's positives are its best rows of the same label. Each positive opens a window of
scores somewhat below its own; the best rows of other labels in it are hard negatives.

Candidates are searched in blocks. A block has one list per component, sorted by it. The
lists are read from both ends in step; an anchor counts the upper end where its own
component is positive and the lower one where it is negative. Every row met is scored in
full. The next values of the lists bound the score of all rows not met, and an anchor is
done when this bound is strictly below the k-th score of each of its windows, or below the
window. Blocks of anchors and candidates are joined in parts of even size, and the best of
all blocks are compared at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodica.llm.vectors import by_length, matrix, usable_vectors
from periodica.session import written

CANDIDATE_ROWS = 4096
ANCHOR_ROWS = 1024
BLOCKS_JOINED = 32  # candidate blocks that one part of the join brings to a block of anchors
FIRST_SHARE = 64  # the first stretch of each list is this part of its length

BLOCK = "length long, ids binary, labels binary, vectors binary, positives binary, scores binary"


def exact_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers held as doubles, exact also where doubles are not."""
    largest = np.abs(rows).max(initial=0) * np.abs(others).max(initial=0) * max(1, rows.shape[1])
    if largest < 2**53:
        return rows @ others.T
    return rows.astype(np.int64) @ others.astype(np.int64).T


def best_in_windows(
    rows: np.ndarray, anchors: np.ndarray, able, low: np.ndarray, high: np.ndarray, k: int
) -> tuple[tuple[np.ndarray, ...], int]:
    """The ``k`` best rows of each anchor's windows, and how many rows were met.

    ``able(rows, anchors)`` tells which pairs count, as a matrix. ``low`` and ``high`` bound
    the scores of each window (one column each). Equal scores rank by row. Returns anchor,
    window, row and score of each hit.
    """
    n, lists = len(rows), np.argsort(rows, axis=0)
    components = np.arange(rows.shape[1])
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    met = np.zeros(n, dtype=bool)
    left = np.arange(len(anchors))  # anchors that are not done
    kept = np.zeros((3, 0), dtype=np.int64)
    hits: list[np.ndarray] = [np.zeros((4, 0), dtype=np.int64)]
    read, depth = 0, n // FIRST_SHARE + 1
    while len(left):
        new = np.zeros(n, dtype=bool)
        new[lists[read:depth]] = new[lists[max(0, n - depth) : n - read]] = True
        new = np.flatnonzero(new & ~met)
        met[new] = True
        scores = exact_products(rows[new], anchors[left])
        row, own = np.nonzero(able(new, left) & (scores >= low[left].min(axis=1)) & (scores <= high[left].max(axis=1)))
        found = np.stack([left[own], new[row], scores[row, own].astype(np.int64)])
        kept = np.concatenate([kept, found], axis=1)
        kept = kept[:, np.lexsort((kept[1], -kept[2], kept[0]))]

        over = 2 * depth >= n
        if not over:
            bound = up[left] @ rows[lists[n - 1 - depth, components], components]
            bound += down[left] @ rows[lists[depth, components], components]
        done = np.ones(len(left), dtype=bool)
        useful = np.zeros(kept.shape[1], dtype=bool)
        chosen = []
        for window in range(low.shape[1]):
            inside = (kept[2] >= low[kept[0], window]) & (kept[2] <= high[kept[0], window])
            upto = np.cumsum(inside)
            first = np.searchsorted(kept[0], kept[0])
            place = upto - np.append(0, upto)[first]
            best = inside & (place <= k)
            useful |= best
            chosen.append(best)
            if not over:
                last = np.full(len(anchors), -np.inf)
                full = best & (place == k)
                last[kept[0, full]] = kept[2, full]
                done &= bound < np.maximum(last, low[:, window])[left]
        ended = np.zeros(len(anchors), dtype=bool)
        ended[left[done]] = True
        for window, best in enumerate(chosen):
            own = best & ended[kept[0]]
            hits.append(np.stack([kept[0, own], np.full(own.sum(), window), *kept[1:, own]]))
        left, kept = left[~done], kept[:, useful & ~ended[kept[0]]]
        read, depth = depth, 2 * depth
    return tuple(np.concatenate(hits, axis=1)), int(met.sum())


def _blocks(vectors: DataFrame, rows: int, scale: float) -> DataFrame:
    """Up to ``rows`` equally long vectors a block, in the order of their ids, scaled and rounded down.

    ``vectors`` has ``vec_id, label, vector`` and, for anchors, lists ``positives, scores``.
    """
    lists = [c for c in ("positives", "scores") if c in vectors.columns]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in (part for whole in batches for part in by_length(whole)):
            for a in range(0, len(batch), rows):
                part = batch.slice(a, rows)
                part = part.take(pa.array(np.argsort(part.column("vec_id").to_numpy(), kind="stable")))
                columns = [part.column(k).to_numpy() for k in ("vec_id", "label")]
                columns.append(np.floor(scale * matrix(part.column("vector"))))
                columns += [np.array(part.column(k).to_pylist(), dtype=np.int64) for k in lists]
                packed = [pa.array([c.tobytes()], pa.binary()) for c in columns]
                packed += [pa.nulls(1, pa.binary())] * (5 - len(packed))
                yield pa.RecordBatch.from_arrays([pa.array([length]), *packed], ["length", "ids", "labels", "vectors", "positives", "scores"])

    return vectors.mapInArrow(pack, BLOCK)


def _searched(candidates: DataFrame, anchors: DataFrame, k: int, share: tuple[int, int] | None) -> DataFrame:
    """``anchor_id, positive_id, positive_score, vec_id, score``: the best of each pair of blocks.

    With a ``share``, rows of other labels in each positive's window of scores; without,
    rows of the anchor's label, and no positive.
    """
    numbered = written(anchors.withColumn("asked", F.monotonically_increasing_id()), "anchor-blocks")
    names = numbered.select("asked", "length").collect()  # one small row per thousand anchors
    parts = -(-candidates.count() // BLOCKS_JOINED) or 1
    asked = F.array(*[F.struct(F.lit(r["asked"]).alias("asked"), F.lit(r["length"]).alias("length")) for r in names])
    if not names:
        asked = asked.cast("array<struct<asked:long,length:long>>")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids, labels, own_ids, own_labels = (
                    np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "own_ids", "own_labels")
                )
                rows, own = np.frombuffer(row["vectors"]).reshape(len(ids), -1), np.frombuffer(row["own"]).reshape(len(own_ids), -1)
                if share is None:
                    low, high = np.full((len(own), 1), -np.inf), np.full((len(own), 1), np.inf)
                    able = lambda a, b: (labels[a][:, None] == own_labels[b]) & (ids[a][:, None] != own_ids[b])
                else:
                    positives, scores = (np.frombuffer(row[c], np.int64).reshape(len(own), -1) for c in ("positives", "scores"))
                    low, high = -(-share[0] * scores // 100), share[1] * scores // 100
                    able = lambda a, b: labels[a][:, None] != own_labels[b]
                (anchor, window, found, score), _ = best_in_windows(rows, own, able, low, high, k)
                columns = [own_ids[anchor], ids[found], score]
                if share is not None:
                    columns += [positives[anchor, window], scores[anchor, window]]
                else:
                    columns += [np.zeros_like(score)] * 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["anchor_id", "vec_id", "score", "positive_id", "positive_score"]
                )

    joined = (
        candidates.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)))
        .select("part", "length", "ids", "labels", "vectors", F.explode(F.filter(asked, lambda b: b["length"] == F.col("length"))["asked"]).alias("asked"))
        .join(
            numbered.select(
                "asked", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
                F.col("ids").alias("own_ids"), F.col("labels").alias("own_labels"), F.col("vectors").alias("own"), "positives", "scores",
            ),
            ["asked", "part"],
        )
        .drop("asked", "part", "length")
    )
    return joined.mapInArrow(search, "anchor_id long, vec_id long, score long, positive_id long, positive_score long")


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    share: tuple[int, int] = (50, 95),
    scale: float = 256.0,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has ``vec_id, embedding, label``; anchors are the rows whose ``vec_id``
    meets ``is_anchor``. Components become ``floor(scale * x)`` and a score is the inner
    product with the anchor, which must fit in 64 bits. For each anchor and each of its
    ``positives`` best rows of the same label, the ``negatives`` best rows of other labels
    are returned whose score is between ``share`` percent of the positive's. Equal scores
    rank by ascending id. Pairs without such a row give none.

    Rows with a null id or label and vectors that are null, empty or not finite take no
    part. Of rows that share an id, the one with the smallest label and vector counts. Only
    vectors of equal length are compared. An empty table gives no rows.
    """
    rows = usable_vectors(embeddings, "label").filter("vec_id is not null and label is not null and size(vector) > 0")
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r"))
    one = written(one.select("vec_id", F.xxhash64("r.label").alias("label"), "r.vector"), "vectors")
    candidates = written(_blocks(one, CANDIDATE_ROWS, scale), "candidate-blocks")
    anchors = one.filter(is_anchor)

    same = _ranked(_searched(candidates, _blocks(anchors, ANCHOR_ROWS, scale), positives, None), ["anchor_id"], positives)
    # Fewer positives than asked for are filled up with the last one; repeats end below.
    of_anchor = same.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("p"))
    filled = lambda c: F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.element_at("p", F.least(i, F.size("p")))[c])
    of_anchor = of_anchor.select(F.col("anchor_id").alias("vec_id"), filled("vec_id").alias("positives"), filled("score").alias("scores"))
    asked = anchors.join(written(of_anchor, "positives"), "vec_id")

    found = _searched(candidates, _blocks(asked, ANCHOR_ROWS, scale), negatives, share).distinct()
    best = _ranked(found, ["anchor_id", "positive_id"], negatives)
    return best.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
