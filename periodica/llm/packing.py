"""Best-fit packing of documents into sequences of a fixed number of tokens.

Each partition encodes its documents and cuts those longer than a sequence. Pieces of
equal length are alike for packing, so only their number per length is collected: at most
as many numbers as a sequence has tokens, however large the table is. Best-fit, largest
first, runs on these counts and gives places for runs of alike pieces. Each piece then
takes the place of its rank among the pieces of its length, so the result is that of
best-fit over the whole table, in whatever way the documents are partitioned.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodica.llm.tokens import encoder
from periodica.session import written

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for ``counts`` pieces of each of the different ``lengths``.

    Largest first, each into the fullest bin it fits. Returns rows of ``length, rank, bin,
    each, offset``: from this rank on, pieces of the length go to the bins from ``bin`` on,
    ``each`` to a bin, the first at ``offset``.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # runs of bins by free tokens
    there = 0  # bit f: there is a bin with f free tokens
    n_bins = 0
    places: list[tuple[int, int, int, int, int]] = []
    order = np.argsort(-lengths)
    for size, count in zip(lengths[order].tolist(), counts[order].tolist()):
        rank = 0
        while rank < count:
            fits = there >> size
            if fits:
                room = size + (fits & -fits).bit_length() - 1
                first, n = free[room].pop()
                if not free[room]:
                    there ^= 1 << room
            else:
                room, first, n = capacity, n_bins, -(-(count - rank) // (capacity // size))
                n_bins += n
            # A bin stays the fullest that fits until no further piece does.
            each = room // size
            whole, rest = min(n, (count - rank) // each), 0
            if whole < n:
                rest = count - rank - whole * each
            used = whole + (rest > 0)
            for b, m, held in ((first, whole, each), (first + whole, used - whole, rest), (first + used, n - used, 0)):
                if m and held:
                    places.append((size, rank, b, held, capacity - room))
                    rank += m * held
                if m and room > held * size:
                    free[room - held * size].append((b, m))
                    there |= 1 << (room - held * size)
    return np.array(places, np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False
) -> DataFrame:
    """Where each piece of each document goes.

    Reads ``doc_id, text``. A document is the ids of its whole text and ``end_id``; null
    text counts as empty. Only documents longer than ``capacity`` are cut, into pieces of
    that many ids, of which the first may be shorter. Returns per piece ``doc_id, piece,
    start`` (ids of the document before it), ``length, ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``sequence_id, offset`` and, if asked for,
    its ``ids``. Repeated rows are packed each on its own. An empty table gives no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, node, end = encoder(vocabulary), TaskContext.get().partitionId(), struct.pack("<I", end_id)
        seen = [0] * (capacity + 1)  # pieces of each length so far
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), enc.encode_all(batch.column(1).to_pylist())):
                ids += end
                n = len(ids) // 4
                first = n % capacity or capacity
                bounds = [0, *range(first, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    own = ids[4 * a : 4 * b]
                    rows.append((doc_id, k, a, b - a, zlib.crc32(own), node, seen[b - a], *([np.frombuffer(own, "<i4")] * with_ids)))
                    seen[b - a] += 1
            columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), piece_types)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "node", "rank", *(["ids"] * with_ids)]
    piece_types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.list_(pa.int32())]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = PIECES + ", node long, rank long" + ", ids array<int>" * with_ids
    pieces = written(rows.mapInArrow(cut, schema), "packing")

    counts = pieces.groupBy("node", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("node", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # one row per length
    plan = best_fit(np.array([r["length"] for r in totals], np.int64), np.array([r["n"] for r in totals], np.int64), capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    # Rows of the plan before each length.
    starts = np.searchsorted(plan[:, 0], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.empty(len(batch), np.int64)
            for size in np.unique(length):
                own = length == size
                a, b = starts[size], starts[size + 1]
                row[own] = a + np.searchsorted(plan[a:b, 1], rank[own], side="right") - 1
            _, first, bins, each, offset = plan[row].T
            sequence, nth = np.divmod(rank - first, each)
            columns = [*[batch.column(c) for c in kept], pa.array(bins + sequence), pa.array(offset + nth * length)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("node", "rank")]
    ranked = pieces.join(before, ["node", "length"]).select(*kept, (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, PIECES + ", ids array<int>" * with_ids + ", sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed sequences, from pieces that carry their ids."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(ordered["ids"]).alias("ids"))
