"""Token-id files: all ids of a corpus in binary shards with compact document boundaries.

A shard holds the ids of consecutive documents, one after the other, as unsigned 16-bit
integers (32-bit for larger vocabularies), followed by the Elias-Fano codes of the
document ends and ids and a small footer. Shards follow ascending document ids. Each
task streams its shard to a file of its own; the manifest, written by Spark once all
shards are complete, names the files that count, so a repeated or lost task leaves no
trace in what readers see. Missing document ids come first.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodica.llm.elias_fano import EliasFano, encode
from periodica.llm.tokens import encoder

MAGIC = b"TOKIDS01"
# Width of an id in bytes, documents without id, smallest id, sizes of the two codes.
FOOTER = "<BQqQQ8s"
READ_BYTES = 8 << 20


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int | None = None
) -> DataFrame:
    """Encode every whole text and write the shards; returns the manifest.

    Reads ``doc_id, text`` of ``docs``. ``folder`` is a new folder that all executors
    share. A null or empty text holds only ``end_id`` (nothing without one). Rows with
    the same id follow each other, ordered by a hash of their text. An id takes 2 bytes,
    or 4 if the vocabulary or ``end_id`` needs them. An empty table gives an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, end = encoder(vocabulary), b"" if end_id is None else struct.pack("<I", end_id)
        width = 2 if max(enc.greatest, end_id or 0) < 1 << 16 else 4
        store, root = _store(folder)
        name = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.ids"
        ends, doc_ids, total, nulls = [], [], 0, 0
        out = None
        for batch in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}")
            for ids in enc.encode_all(batch.column(1).to_pylist()):
                ids += end
                total += len(ids) // 4
                ends.append(total)
                out.write(ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes())
            known = batch.column(0).drop_null()
            nulls += len(batch) - len(known)
            doc_ids.append(known.to_numpy(zero_copy_only=False).astype(np.int64))
        if out is None:
            return
        known_ids = np.concatenate(doc_ids)
        least = int(known_ids[0]) if len(known_ids) else 0
        codes = encode(np.array(ends)), encode((known_ids - least).astype(np.uint64))
        out.write(b"".join(codes) + struct.pack(FOOTER, width, nulls, least, *map(len, codes), MAGIC))
        out.close()
        columns = [TaskContext.get().partitionId()], [name], [len(ends)], [total]
        yield pa.RecordBatch.from_pydict(dict(zip(("shard", "file", "n_docs", "n_tokens"), columns)))

    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sharded = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    manifest = sharded.mapInArrow(write, "shard long, file string, n_docs long, n_tokens long")
    manifest.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(manifest.schema).parquet(f"{folder}/manifest")


class Shard:
    """One open shard: its documents' ends and ids, and the ids of any document."""

    def __init__(self, folder: str, name: str):
        store, root = _store(folder)
        self.file = store.open_input_file(f"{root}/{name}")
        size = self.file.size()
        end = size - struct.calcsize(FOOTER)
        footer = self.file.read_at(size - end, end)
        self.width, self.nulls, self.least, end_bytes, id_bytes, magic = struct.unpack(FOOTER, footer)
        if magic != MAGIC:
            raise ValueError(f"{name} is not a token-id file")
        codes = self.file.read_at(end_bytes + id_bytes, end - end_bytes - id_bytes)
        self.ends = EliasFano(codes[:end_bytes])
        self._ids = codes[end_bytes:]

    def doc_ids(self) -> list[int | None]:
        return [None] * self.nulls + (EliasFano(self._ids).values() + self.least).tolist()

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids from one position of the shard to another."""
        raw = self.file.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(raw, dtype=f"<u{self.width}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        """The ids of the shard's document number ``i``, without reading the others."""
        return self.tokens(self.ends[i - 1] if i else 0, self.ends[i])


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """The documents of a folder of shards, read back from the files.

    ``doc_id, start`` (ids of all documents before it), ``n_tokens, ids_crc32`` (of the
    ids as little-endian unsigned 32-bit integers) and, if asked for, ``ids``.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("shard", "file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(folder, row["file"])
                ends = shard.ends.values()
                starts, doc_ids = np.concatenate([[0], ends[:-1]]), shard.doc_ids()
                a = 0
                while a < len(ends):
                    # As many documents as fit into one read, one at least.
                    b = max(a + 1, int(np.searchsorted(ends, starts[a] + READ_BYTES // shard.width, side="right")))
                    ids = shard.tokens(int(starts[a]), int(ends[b - 1]))
                    cuts = [ids[s - starts[a] : e - starts[a]] for s, e in zip(starts[a:b], ends[a:b])]
                    found = {
                        "doc_id": pa.array(doc_ids[a:b], pa.int64()),
                        "start": pa.array(starts[a:b] + row["start"]),
                        "n_tokens": pa.array(ends[a:b] - starts[a:b]),
                        "ids_crc32": pa.array([zlib.crc32(x) for x in cuts], pa.int64()),
                    }
                    if with_ids:
                        found["ids"] = pa.array([x.astype(np.int32) for x in cuts], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_pydict(found)
                    a = b

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    shards = max(1, manifest.count())
    return placed.repartitionByRange(shards, "shard").mapInArrow(read, schema)
