"""Passages of test texts that occur in training documents.

Every run of ``width`` words of a test text is a phrase; a shorter text is one phrase.
Documents are dealt out in shards, each with an FM-index over its words. All phrases are
searched in it backwards, their occurrences located and merged into the spans to remove.

Words that no test text has cannot be part of an occurrence, so a shard only indexes the
stretches between them that are as long as the shortest phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.llm.fm_index import CLOSE, FMIndex
from periodica.llm.shingles import text_runs
from periodica.llm.terms import BLOCK_BYTES, Vocabulary, query_blocks, word_spans

SHARD_WORDS = 1_000_000
SHARD_DOCUMENTS = 50_000
LOCATED_AT_ONCE = 1_000_000

SPANS = "array<struct<first_word long, end_word long, start long, end long>>"


class Phrases:
    """The different phrases of a block of test texts and the texts that have them."""

    def __init__(self, block: pa.Table, width: int):
        self.items, texts = block.column(0).to_pylist(), block.column(1)
        found = [(a, *word_spans(data, bounds)[2:]) for a, data, bounds in text_runs(texts)]
        self.vocabulary = Vocabulary(np.concatenate([np.zeros(0, np.uint64), *[hashes for _, hashes, _ in found]]))
        rows: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for a, hashes, cuts in found:
            numbers, sizes = self.vocabulary.numbers(hashes), np.diff(cuts)
            for size in np.unique(np.minimum(sizes, width)[sizes > 0]).tolist():
                own = np.flatnonzero(np.minimum(sizes, width) == size)
                counts = sizes[own] - size + 1
                starts = np.repeat(cuts[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                rows.setdefault(size, []).append((numbers[starts[:, None] + np.arange(size)], np.repeat(own + a, counts)))
        #: For each length: the phrases, and per phrase the numbers of its texts.
        self.by_size = []
        for size, parts in sorted(rows.items()):
            phrases, which = np.unique(np.concatenate([p[0] for p in parts]), axis=0, return_inverse=True)
            texts_of = np.unique(np.stack([which.ravel(), np.concatenate([p[1] for p in parts])]), axis=1)
            self.by_size.append((phrases, np.searchsorted(texts_of[0], np.arange(len(phrases) + 1)), texts_of[1]))

    def shortest(self) -> int:
        return min((phrases.shape[1] for phrases, _, _ in self.by_size), default=1)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def occurrences(index: FMIndex, phrases: Phrases, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a shard lie in an occurrence, and pairs of document and test text.

    ``document`` numbers the document of each word.
    """
    edges, pairs = np.zeros(len(document) + 1, dtype=np.int64), [np.zeros((2, 0), np.int64)]
    for rows, firsts, texts in phrases.by_size:
        low, high = index.ranges(rows)
        upto = np.cumsum(high - low)
        a = 0
        while a < len(rows):  # a phrase's occurrences in the shard at least, many phrases' mostly
            b = max(a + 1, int(np.searchsorted(upto, (upto[a - 1] if a else 0) + LOCATED_AT_ONCE, side="right")))
            counts = (high - low)[a:b]
            at = index.locate(_ranges(low[a:b], counts))
            edges += np.bincount(at, minlength=len(edges)) - np.bincount(at + rows.shape[1], minlength=len(edges))
            which = np.unique(np.stack([document[at], np.repeat(np.arange(a, b), counts)]), axis=1)
            n = firsts[which[1] + 1] - firsts[which[1]]
            pairs.append(np.unique(np.stack([np.repeat(which[0], n), texts[_ranges(firsts[which[1]], n)]]), axis=1))
            a = b
    return np.cumsum(edges[:-1]) > 0, np.unique(np.concatenate(pairs, axis=1), axis=1)


def _leaks_in_shards(docs: DataFrame, block: pa.Table, width: int) -> DataFrame:
    """``doc_id, text_hash, n_words, spans, items`` of every document for one block of texts."""
    phrases = Phrases(block, width)
    shortest, names = phrases.shortest(), pa.array(phrases.items, pa.string())
    span = pa.struct([(k, pa.int64()) for k in ("first_word", "end_word", "start", "end")])

    def search(parts: list[tuple]) -> pa.RecordBatch:
        n_docs = [len(p[0]) for p in parts]
        first = np.cumsum([0, *n_docs])
        words, document = np.concatenate([p[3] for p in parts]), np.concatenate([p[4] + a for p, a in zip(parts, first)])
        place, starts, ends = (np.concatenate([p[k] for p in parts]) for k in (5, 6, 7))
        spans, pairs = np.zeros((5, 0), np.int64), np.zeros((2, 0), np.int64)
        if len(words):
            hit, pairs = occurrences(FMIndex(words), phrases, document)
            # Hit words that follow each other in a document are one span.
            hit = np.flatnonzero(hit)
            begins = np.ones(len(hit), dtype=bool)
            begins[1:] = (np.diff(document[hit]) != 0) | (np.diff(place[hit]) != 1)
            last = np.append(begins[1:], True)[: len(hit)]
            a, b = hit[begins], hit[last]
            spans = np.stack([document[a], place[a], place[b] + 1, starts[a], ends[b]])
        offsets = [np.searchsorted(found[0], np.arange(first[-1] + 1)).astype(np.int32) for found in (spans, pairs)]
        rows = pa.StructArray.from_arrays([pa.array(column) for column in spans[1:]], fields=list(span))
        columns = [
            *[pa.concat_arrays([p[k] for p in parts]) for k in (0, 1)],
            pa.array(np.concatenate([p[2] for p in parts])),
            pa.ListArray.from_arrays(pa.array(offsets[0]), rows),
            pa.ListArray.from_arrays(pa.array(offsets[1]), names.take(pa.array(pairs[1]))),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_words", "spans", "items"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple] = []
        n_words = n_docs = 0
        for batch in batches:
            for a, data, bounds in text_runs(batch.column(2)):
                starts, ends, hashes, cuts = word_spans(data, bounds)
                numbers = phrases.vocabulary.numbers(hashes)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(cuts))
                # Stretches of known words of one text that are long enough.
                joined = (numbers[1:] != 0) & (numbers[:-1] != 0) & (text[1:] == text[:-1])
                begin = np.flatnonzero((numbers != 0) & ~np.append(False, joined)[: len(numbers)])
                end = np.flatnonzero((numbers != 0) & ~np.append(joined, False)[: len(numbers)]) + 1
                long = end - begin >= shortest
                begin, sizes = begin[long], (end - begin)[long] + 1
                at = _ranges(begin, sizes)
                closing = np.cumsum(sizes) - 1
                at[closing] -= 1  # the place of a CLOSE is that of the word before it
                kept = numbers[at]
                kept[closing] = CLOSE
                own = text[at]
                count = len(bounds) - 1
                parts.append(
                    (
                        batch.column(0).slice(a, count), batch.column(1).slice(a, count), np.diff(cuts), kept, own,
                        at - cuts[own], starts[at] - bounds[own], ends[at] - bounds[own],
                    )
                )
                n_words, n_docs = n_words + len(kept), n_docs + count
                if n_words >= SHARD_WORDS or n_docs >= SHARD_DOCUMENTS:
                    yield search(parts)
                    parts, n_words, n_docs = [], 0, 0
        if parts:
            yield search(parts)

    schema = f"doc_id long, text_hash long, n_words long, spans {SPANS}, items array<string>"
    return docs.select("doc_id", "text_hash", "text").mapInArrow(find, schema)


def _merged(spans: pa.Array) -> pa.Array:
    """Each row's spans in order, those that overlap or touch as one."""
    out = []
    for row in spans.to_pylist():
        merged: list[dict] = []
        for s in sorted(row, key=lambda s: (s["first_word"], s["end_word"])):
            if merged and s["first_word"] <= merged[-1]["end_word"]:
                merged[-1] = merged[-1] | {k: max(merged[-1][k], s[k]) for k in ("end_word", "end")}
            else:
                merged.append(s)
        out.append(merged)
    return pa.array(out, spans.type)


def find_leaks(docs: DataFrame, items: DataFrame, width: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents repeat ``width`` successive words of a test text.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``; other columns are not
    read. Returns for every document ``doc_id, text_hash``, its ``n_words``, the merged
    ``spans`` of words in an occurrence (numbers of the first word and of the one after the
    last, and the same in UTF-8 bytes of the text) and the ``items`` with occurrences, as
    text, each once. A test text with fewer words counts as a whole.

    Null and empty texts have no words. Rows that agree in id and text are one document.
    Test texts without an id or words find nothing. The test texts are read in blocks of
    ``block_bytes``; the documents are searched once for each block.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    found = [_leaks_in_shards(docs, block, width) for block in query_blocks(items, block_bytes)]
    if not found:
        nothing = pa.table({"item_id": pa.array([], pa.string()), "text": pa.array([], pa.string())})
        found = [_leaks_in_shards(docs, nothing, width)]
    merge = F.arrow_udf(_merged, SPANS)
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        )
        .withColumn("spans", merge("spans"))
    )


def remove_leaks(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The documents without the passages that ``find_leaks`` finds; columns as in ``docs``.

    What stands between the words of a passage goes as well. Documents of which no word is
    left are dropped; documents without a leak stay as they are, null texts too.
    """

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            if found:
                raw, edges = text.encode(), [0, *[e for s in found for e in (s["start"], s["end"])], None]
                text = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            out.append(text)
        return pa.array(out, pa.string())

    leaks = find_leaks(docs, items, width).filter(F.size("spans") > 0)
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    own = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    found = leaks.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "spans", (words == F.col("n_words")).alias("whole"))
    same = F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.hash") == F.col("b.hash"))
    left = own.alias("a").join(found.alias("b"), same, "left").filter("whole is null or not whole")
    text = F.arrow_udf(cut, "string")(F.col("row.text"), F.col("spans"))
    return left.withColumn("rest", text).select(
        *[F.col("rest").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    )
