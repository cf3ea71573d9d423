"""Passages that occur more than once in a corpus, found with suffix arrays.

A byte is repeated if a string of ``length`` bytes that covers it also starts at another
place of any text. The search goes in three steps:

1. Anchors. In every ``length`` bytes, the string of five eighths of that length with the
   smallest hash is an anchor. Equal strings have equal anchors, so only surroundings of
   anchors that occur more than once can hold repeats.
2. Surroundings that are equal as a whole are repeated as a whole, and one of them
   represents all. This takes care of copied documents.
3. The different surroundings of an anchor are sorted into a suffix array; neighbours
   with a common prefix of ``length`` bytes are repeats.

An anchor with very many different surroundings (a phrase of a third of all documents,
say) is split before step 3: the strings around it are divided by how far before the
anchor they start. Each half shares more bytes, by which its rows are dealt out anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.llm.shingles import BYTE_VALUES, mixed, running_sums, span_hashes, text_runs
from periodica.llm.suffix_arrays import END, repeated_starts
from periodica.session import written

# Different surroundings of one anchor that are sorted together at most.
SORTED_TOGETHER = 400
SYMBOLS_AT_ONCE = 400_000
# A dozen numbers for each byte are held at a time while anchors are chosen.
ANCHORED_AT_ONCE = 1 << 17

SPANS = "key long, single boolean, text_hash long, start long, before int, low int, high int, bytes binary"


def anchor_length(length: int) -> int:
    """Long anchors are rarely shared by chance, short ones are fewer."""
    return max(1, length * 5 // 8)


def _sliding(values: np.ndarray, width: int, smaller: bool) -> np.ndarray:
    """Smallest (or largest) of every ``width`` neighbours, from running extremes of blocks."""
    of = np.minimum if smaller else np.maximum
    n = len(values) - width + 1
    rest = np.full(-len(values) % width, np.uint64(0xFFFFFFFFFFFFFFFF if smaller else 0))
    blocks = np.concatenate([values, rest]).reshape(-1, width)
    ahead = of.accumulate(blocks, axis=1).ravel()
    back = of.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return of(back[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions in a run of texts, their hashes, and the run's running sums."""
    sums = running_sums(data, BYTE_VALUES)
    size = anchor_length(length)
    width = length - size + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), sums
    at = np.arange(len(data) - size + 1)
    hashes = span_hashes(sums, at, at + size) | np.uint64(1)
    least = _sliding(hashes, width, smaller=True)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(least)]
    least[ends < at[: len(least)] + length] = 0  # no string goes beyond its text
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, smaller=False) == hashes)
    return chosen, hashes[chosen], sums


def _anchor_rows(rows: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_runs(batch.column(2), ANCHORED_AT_ONCE):
                at, hashes, sums = anchors(data, bounds, length)
                text = np.searchsorted(bounds, at, side="right") - 1
                starts = np.maximum(bounds[text], at - length + anchor_length(length))
                ends = np.minimum(bounds[text + 1], at + length)
                around = mixed(span_hashes(sums, starts, ends) + (at - starts).astype(np.uint64))
                own = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        pa.array(around.view(np.int64)),
                        batch.column(0).take(own),
                        batch.column(1).take(own),
                        pa.array(starts - bounds[text]),
                        pa.array((at - starts).astype(np.int32)),
                        pa.array((ends - starts).astype(np.int32)),
                    ],
                    ["anchor", "around", "doc_id", "text_hash", "start", "before", "size"],
                )

    schema = "anchor long, around long, doc_id long, text_hash long, start long, before int, size int"
    return rows.mapInArrow(find, schema)


def _cut_spans(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted surroundings, cut from their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_hash, text, spans in zip(*(batch.column(k) for k in range(3))):
                raw = text.as_py().encode()
                found = spans.as_py()
                columns = {k: [s[k] for s in found] for k in ("key", "single", "start", "before")}
                columns["text_hash"] = [text_hash.as_py()] * len(found)
                columns["low"], columns["high"] = [0] * len(found), [length - anchor_length(length)] * len(found)
                columns["bytes"] = [raw[s["start"] : s["start"] + s["size"]] for s in found]
                yield pa.RecordBatch.from_pydict(columns, schema=schema)

    schema = pa.schema(
        [("key", pa.int64()), ("single", pa.bool_()), ("text_hash", pa.int64()), ("start", pa.int64())]
        + [(k, pa.int32()) for k in ("before", "low", "high")]
        + [("bytes", pa.binary())]
    )
    by_text = wanted.groupBy(F.col("held_by.doc_id").alias("d"), F.col("held_by.text_hash").alias("h")).agg(
        F.collect_list(F.struct(F.col("anchor").alias("key"), "single", "held_by.start", "before", "size")).alias("spans")
    )
    texts = rows.join(by_text, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")))
    return texts.select("text_hash", "text", "spans").mapInArrow(cut, SPANS)


def _halves(spans: DataFrame, length: int) -> DataFrame:
    """Spans of crowded anchors, once for each half of the distances their strings start at."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high")))
    size = F.octet_length("bytes")
    part = lambda start, end: F.substring("bytes", start + 1, end - start)
    return (
        spans.withColumn("half", F.explode(halves))
        .filter("half.low <= half.high")
        .withColumn("nearest", F.greatest("half.low", F.col("before") + length - size))
        .withColumn("farthest", F.least("half.high", "before"))
        .filter("nearest <= farthest")
        .select(
            F.xxhash64("key", "half.low", part(F.col("before") - F.col("half.low"), F.col("before") - F.col("half.high") + length)).alias("key"),
            "single",
            "text_hash",
            (F.col("start") + F.col("before") - F.col("farthest")).alias("start"),
            F.col("farthest").alias("before"),
            F.col("half.low").alias("low"),
            F.col("half.high").alias("high"),
            part(F.col("before") - F.col("farthest"), F.col("before") - F.col("nearest") + length).alias("bytes"),
        )
    )


def _sorted_repeats(spans: DataFrame, length: int) -> DataFrame:
    """Repeated stretches ``text_hash, start, end`` of single spans, by suffix arrays."""

    def search(block: list[tuple]) -> pa.RecordBatch:
        """``block`` holds whole groups: (group number, single, text, start, bytes)."""
        symbols = np.concatenate([np.append(np.frombuffer(b[4], np.uint8).astype(np.uint16) + 1, END) for b in block])
        sizes = np.array([len(b[4]) + 1 for b in block])
        starts = np.cumsum(sizes) - sizes
        texts, first = np.array([b[2] for b in block]), np.array([b[3] for b in block]) - starts
        # Surroundings may overlap, so the same byte of a text can occur in several.
        place = np.repeat(texts * 1_000_003 + first, sizes) + np.arange(len(symbols))
        hit = repeated_starts(symbols, np.repeat([b[0] - block[0][0] for b in block], sizes), length, place)
        edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
        begins, ends = edges[::2], edges[1::2] - 1 + length
        of = np.searchsorted(starts, begins, side="right") - 1
        kept = np.array([b[1] for b in block])[of]
        columns = [texts[of][kept], (begins + first[of])[kept], (ends + first[of])[kept]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["text_hash", "start", "end"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple] = []
        last, group, size = None, 0, 0
        seen: set[tuple] = set()
        for batch in batches:
            for key, single, text, start, raw in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if key != last:
                    if size > SYMBOLS_AT_ONCE:
                        yield search(block)
                        block, size = [], 0
                    last, group, seen = key, group + 1, set()
                # A repeated row brings its spans twice. Spans from a text's start may have different ends.
                if (text, start, len(raw)) not in seen:
                    seen.add((text, start, len(raw)))
                    block.append((group, single, text, start, raw))
                    size += len(raw)
        if block:
            yield search(block)

    grouped = spans.select("key", "single", "text_hash", "start", "bytes").repartition("key").sortWithinPartitions("key")
    return grouped.mapInArrow(find, "text_hash long, start long, end long")


def repeated_stretches(rows: DataFrame, length: int) -> DataFrame:
    """``text_hash, start, end``: stretches of bytes covered by repeated strings.

    ``rows`` has ``doc_id, text_hash, text``. Stretches of a text may overlap.
    """
    found = written(_anchor_rows(rows, length), "anchors")
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    # Joined from files, so Spark can split the rows of a very common anchor.
    found = written(found.join(written(shared, "shared-anchors"), "anchor"), "anchors")
    spans = found.groupBy("anchor", "around", "before", "size").agg(
        (F.count("*") == 1).alias("single"), F.min(F.struct("doc_id", "text_hash", "start")).alias("held_by")
    )
    spans = written(spans, "spans")
    stretch = lambda df: df.select("text_hash", "start", (F.col("start") + F.col("size")).alias("end"))
    stretches = [stretch(found.join(spans.filter("not single").select("anchor", "around"), ["anchor", "around"]))]

    mixed_anchors = spans.groupBy("anchor").agg(F.count("*").alias("n"), F.max("single").alias("any")).filter("n > 1 and any")
    left = written(_cut_spans(rows, spans.join(mixed_anchors.select("anchor"), "anchor"), length), "spans")
    while True:
        crowded = left.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > SORTED_TOGETHER).select("key")
        crowded = written(crowded, "crowded")
        if crowded.isEmpty():
            stretches.append(_sorted_repeats(left, length))
            break
        stretches.append(_sorted_repeats(left.join(crowded, "key", "left_anti"), length))
        halves = written(_halves(left.join(crowded, "key"), length), "halves")
        # Equal halves are repeated as a whole; one of them goes on for all.
        alike = ["key", "before", "low", "high", "bytes"]
        counted = halves.groupBy(*alike).agg(
            ((F.count("*") == 1) & F.max("single")).alias("single"),
            F.count("*").alias("n"),
            F.min(F.struct("text_hash", "start")).alias("held_by"),
        )
        counted = written(counted, "halves")
        same = halves.withColumn("size", F.octet_length("bytes")).join(counted.filter("n > 1").select(*alike), alike)
        stretches.append(stretch(same.filter("single")))
        left = counted.select("key", "single", "held_by.*", "before", "low", "high", "bytes")
    return reduce(DataFrame.unionByName, stretches).distinct()


def _with_stretches(docs: DataFrame, length: int) -> DataFrame:
    """``row`` (all columns of ``docs``), ``text`` and its ``stretches`` (null without any)."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    found = repeated_stretches(rows.filter(F.octet_length("text") >= length), length)
    by_text = written(found.groupBy("text_hash").agg(F.collect_list(F.struct("start", "end")).alias("stretches")), "stretches")
    own = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    return own.join(by_text, "text_hash", "left")


def kept_mask(size: int, stretches: list[dict] | None) -> np.ndarray:
    """Which of a text's bytes no stretch covers."""
    steps = np.zeros(size + 1, dtype=np.int64)
    for s in stretches or []:
        steps[s["start"]] += 1
        steps[s["end"]] -= 1
    return np.cumsum(steps[:-1]) == 0


def repeat_digests(docs: DataFrame, length: int = 400) -> DataFrame:
    """What removing all repeated bytes leaves of each document.

    Reads ``doc_id, text``; a null text is empty. Returns ``doc_id, n_bytes, n_removed,
    n_spans`` (maximal removed runs) and ``kept_sha256`` of the remaining bytes. Repeated
    rows count as occurrences of their own. An empty table gives no rows.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, stretches in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw = (text or "").encode()
                if not stretches:
                    rows.append((len(raw), 0, 0, hashlib.sha256(raw).hexdigest()))
                    continue
                kept = kept_mask(len(raw), stretches)
                runs = int(np.count_nonzero(np.diff(kept.astype(np.int8), prepend=1) == -1))
                rest = np.frombuffer(raw, np.uint8)[kept].tobytes()
                rows.append((len(raw), len(raw) - len(rest), runs, hashlib.sha256(rest).hexdigest()))
            types = [pa.int64()] * 3 + [pa.string()]
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = _with_stretches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), length)
    return rows.select("row.doc_id", "row.text", "stretches").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """The documents without their repeated passages; columns as in ``docs``.

    A character goes only if all its bytes are repeated. Documents of which nothing is left
    are dropped; null and empty texts stay as they are.
    """

    def remove(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), stretches.to_pylist()):
            if text and found:
                raw = np.frombuffer(text.encode(), np.uint8)
                first = np.flatnonzero(raw & 0xC0 != 0x80)
                kept = np.logical_or.reduceat(kept_mask(len(raw), found), first)
                text = raw[np.repeat(kept, np.diff(np.append(first, len(raw))))].tobytes().decode()
            out.append(text)
        return pa.array(out, pa.string())

    # Otherwise the filter below would have every text cut a second time.
    rest = F.arrow_udf(remove, "string").asNondeterministic()
    cleaned = _with_stretches(docs, length).withColumn(
        "rest", F.when(F.col("stretches").isNull(), F.col("row.text")).otherwise(rest("row.text", "stretches"))
    )
    left = cleaned.filter("stretches is null or rest != ''")
    return left.select(*[F.col("rest").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
