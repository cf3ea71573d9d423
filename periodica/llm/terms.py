"""Words of texts as numbers of a small vocabulary, and query texts in bounded blocks.

A word is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower
case. Words are found by their 64-bit hashes for a megabyte of text at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.llm.shingles import BYTE_VALUES, running_sums, span_hashes
from periodica.session import written

_INSIDE = np.zeros(256, dtype=bool)
_INSIDE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_VALUES = BYTE_VALUES.copy()
_VALUES[65:91] = _VALUES[97:123]

# Bytes of query text that are held by the driver and sent to the tasks at once.
BLOCK_BYTES = 16 << 20


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all words of a run of texts, and each text's first word."""
    inside = np.concatenate([[False], _INSIDE[data], [False]])
    first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    inner = bounds[1:-1]
    cut = inner[inside[inner] & inside[inner + 1]]  # a word never goes on into the next text
    first[cut] = last[cut] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, span_hashes(running_sums(data, _VALUES), starts, ends), np.searchsorted(starts, bounds)


class Vocabulary:
    """The distinct words of some texts, numbered from 1."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.begins = np.zeros(1 << 16, dtype=bool)
        self.begins[self.hashes >> np.uint64(48)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words that are not in the vocabulary."""
        out = np.zeros(len(hashes), dtype=np.int64)
        if len(self.hashes):
            able = np.flatnonzero(self.begins[hashes >> np.uint64(48)])
            at = np.searchsorted(self.hashes, hashes[able]).clip(max=len(self.hashes) - 1)
            out[able] = np.where(self.hashes[at] == hashes[able], at + 1, 0)
        return out


def query_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """``item_id, text`` of all rows with both, in blocks of about ``block_bytes`` of text.

    The rows go through the driver block by block; a block exceeds the bound by one text
    at most. Repeated rows come once.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            blocks = []
            for length in pc.binary_length(batch.column(1)).to_pylist():
                if size + length > block_bytes and size:
                    block, size = block + 1, 0
                size += length
                blocks.append(block)
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), *batch.columns], ["block", "item_id", "text"])

    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    numbered = written(
        rows.repartition(-(-total // block_bytes) or 1).mapInArrow(number, "block long, item_id string, text string"), "query-texts"
    )
    for row in numbered.select("block").distinct().orderBy("block").collect():
        yield numbered.filter(F.col("block") == row["block"]).drop("block").toArrow()
