"""Reading tables of embedding vectors into matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame, *others: str) -> DataFrame:
    """``vec_id, vector``: rows whose vector is not null and has only finite components.

    Reads ``vec_id, embedding`` and keeps the columns named in ``others``. Vectors can
    differ in length; see ``by_length``.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), *others)
    return rows.filter(F.forall("vector", finite))


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch apart by the length of their ``vector``: only equally long ones compare."""
    lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        yield length, batch.filter(pa.array(lengths == length))


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector, in double precision; all vectors have the same length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), len(flat) // len(vectors)) if len(vectors) else flat.reshape(0, 1)
