"""Exact top-k search by inner product without random access.

For every component, the candidates of a block are read from a list sorted by that
component: from the top for positive query components, from the bottom for negative ones.
After each stretch, every candidate has a lower and an upper bound of its score: what was
read counts as it is, the rest as the least and the most that is left in its list.
Candidates whose upper bound is below the k-th best lower bound cannot qualify. When few
are left, or the lists are read, their final scores are resolved and the k best kept.

Queries and candidates meet block by block; a block's k best per query go on, and the
best of these are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodica.llm.vectors import by_length, matrix, usable_vectors
from periodica.session import written

BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 1024
# Share of the lists that is read before bounds are compared.
STRETCHES = (0.25, 0.5)
FEW = 64


def best_in_block(candidates: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and scores that can be among each query's ``k`` best of the block, ties included."""
    n = len(candidates)
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    lists = np.sort(candidates, axis=0)
    low, high = lists[0], lists[-1]
    open_queries = np.arange(len(queries))
    found: list = [None] * len(queries)
    for share in STRETCHES:
        read = int(n * share)
        if n <= FEW or read < 1 or not len(open_queries):
            break
        u, d = up[:, open_queries], down[:, open_queries]
        top, bottom = lists[n - read], lists[read - 1]  # last values read
        most = np.maximum(candidates, top) @ u + np.minimum(candidates, bottom) @ d
        least = np.where(candidates >= top, candidates, low) @ u + np.where(candidates <= bottom, candidates, high) @ d
        bar = np.partition(least, n - k, axis=0)[n - k]
        able = most >= bar
        done = able.sum(axis=0) <= FEW
        for column in np.flatnonzero(done):
            q, rows = open_queries[column], np.flatnonzero(able[:, column])
            found[q] = rows, candidates[rows] @ queries[q]
        open_queries = open_queries[~done]
    if len(open_queries):  # lists read to their ends: both bounds are the score
        scores = candidates @ queries[open_queries].T
        bar = np.partition(scores, max(0, n - k - 1), axis=0)[max(0, n - k - 1)]
        for column, q in enumerate(open_queries):
            rows = np.flatnonzero(scores[:, column] >= bar[column])
            found[q] = rows, scores[rows, column]
    return found


def _blocks(vectors: DataFrame, scale: float, rows: int) -> DataFrame:
    """``length, ids, vectors``: blocks of up to ``rows`` equally long vectors, scaled and rounded down."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in (part for whole in batches for part in by_length(whole)):
            for a in range(0, len(batch), rows):
                part = batch.slice(a, rows)
                scaled = np.floor(scale * matrix(part.column(1)))
                columns = [[part.column(0).to_numpy(zero_copy_only=False).astype(np.int64).tobytes()], [scaled.tobytes()]]
                packed = [pa.array(c, pa.binary()) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array([length]), *packed], ["length", "ids", "vectors"])

    return vectors.select("vec_id", "vector").mapInArrow(pack, "length long, ids binary, vectors binary")


def top_k(embeddings: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best other vectors.

    Components become ``floor(scale * x)``; the score is their inner product. Queries are
    the rows of ``embeddings`` for which ``is_query`` holds; all rows but the query's own
    id and of the same length are candidates. Ties go to the smaller id. Null ids and vectors that are null or
    not finite take no part; repeated ids count once per different score.
    """
    vectors = usable_vectors(embeddings).filter("vec_id is not null")
    chosen = vectors.filter(is_query)
    groups = -(-chosen.count() // QUERY_BLOCK_ROWS)
    queries = _blocks(chosen.repartition(max(1, groups), "vec_id"), scale, 2 * QUERY_BLOCK_ROWS)
    numbered = F.monotonically_increasing_id().alias("block")
    queries = written(queries.select(numbered, "length", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "queries")
    blocks = queries.select("block", "length").collect()  # block numbers, one per thousands of queries
    if not blocks:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                candidates = np.frombuffer(row["vectors"]).reshape(len(ids), row["length"])
                asked = np.frombuffer(row["queries"]).reshape(len(query_ids), row["length"])
                out: list[list[np.ndarray]] = [[], [], []]
                for query, (rows, scores) in zip(query_ids, best_in_block(candidates, asked, min(k + 1, len(ids)))):
                    other = ids[rows] != query
                    own, scores = ids[rows][other], scores[other]
                    best = np.lexsort((own, -scores))[:k]
                    for column, values in zip(out, (np.full(len(best), query), own[best], scores[best].astype(np.int64))):
                        column.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["query_id", "vec_id", "score"])

    asked = F.array(*[F.struct(F.lit(r["block"]).alias("block"), F.lit(r["length"]).alias("length")) for r in blocks])
    met = (
        _blocks(vectors, scale, BLOCK_ROWS)
        .withColumn("block", F.explode(F.filter(asked, lambda b: b["length"] == F.col("length"))["block"]))
        .join(queries.drop("length"), "block")
        .select("length", "ids", "vectors", "query_ids", "queries")
    )
    best = met.mapInArrow(search, "query_id long, vec_id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
