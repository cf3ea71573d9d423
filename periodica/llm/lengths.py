"""Exact token counts of a corpus under every context limit.

Documents are aggregated by their encoded length. From this histogram, sums over the
suffix of longer documents answer totals, quantiles and truncated totals exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodica.llm.tokens import encoder
from periodica.session import written

# Lengths are summed in blocks of this many, so no window holds all lengths.
BLOCK = 1024


def length_histogram(docs: DataFrame, vocabulary: str, end_ids: int = 1) -> DataFrame:
    """``n_tokens, n_docs``: documents by encoded length, ``end_ids`` included.

    Reads ``text`` of ``docs``; a null text counts as empty. Equal lengths are summed in
    each task before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary)
        for batch in batches:
            sizes = [len(ids) // 4 + end_ids for ids in enc.encode_all(batch.column(0).to_pylist())]
            lengths, n = np.unique(np.array(sizes, dtype=np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(n.astype(np.int64))], ["n_tokens", "n_docs"])

    counted = docs.select("text").mapInArrow(count, "n_tokens long, n_docs long")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per distinct length, taken as a context limit.

    - ``n_docs`` of exactly this length, ``docs_within`` of at most this length and their
      share ``quantile``;
    - ``tokens_within``: tokens of the documents that fit whole;
    - ``truncated_total``: tokens left when every document is cut to the limit;
    - ``total``: tokens of all documents.

    Between two listed limits the truncated total grows linearly, by the number of
    longer documents a token. An empty histogram gives no rows.
    """
    h = written(histogram, "lengths").select("n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"), F.floor(F.col("n_tokens") / BLOCK).alias("block"))
    blocks = h.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(longer), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("block_tokens").over(longer), F.lit(0)).alias("tokens_after"),
        F.sum("block_docs").over(everything).alias("docs"),
        F.sum("block_tokens").over(everything).alias("total"),
    )
    in_block = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = (
        h.withColumn("docs_longer", F.coalesce(F.sum("n_docs").over(in_block), F.lit(0)))
        .withColumn("tokens_longer", F.coalesce(F.sum("tokens").over(in_block), F.lit(0)))
        .join(blocks, "block")
    )
    docs_longer = F.col("docs_longer") + F.col("docs_after")
    tokens_within = F.col("total") - F.col("tokens_longer") - F.col("tokens_after")
    return summed.select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        (F.col("docs") - docs_longer).alias("docs_within"),
        (1 - docs_longer / F.col("docs")).alias("quantile"),
        tokens_within.alias("tokens_within"),
        (tokens_within + docs_longer * F.col("n_tokens")).alias("truncated_total"),
        "total",
    )
