"""Ranked search for words over a corpus by the best position algorithm.

Documents are dealt out in shards. Each shard has one list per query word: the documents
that hold it, those with the highest score for it first. For a query, its lists are read
from the top in step. Every document met is looked up in all lists at once, which marks
its position in each. A list's best position is the end of its unbroken run of marked
positions: a document not met yet stands behind it in every list, so the sum of the scores
there bounds what is still to come. Reading stops when that bound is below the k-th best
score. Lookups often mark positions ahead of the reading, so this bound falls faster than
one taken from the last positions read.

The shards' best documents, k per query and shard, are compared at the end. The figures of
the whole corpus that scores depend on are counted before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodica.llm.shingles import text_runs
from periodica.llm.terms import BLOCK_BYTES, Vocabulary, query_blocks, word_spans
from periodica.session import written

SHARD_DOCUMENTS = 16_384
SHARD_POSTINGS = 2_000_000
FIRST_READ = 16  # positions read of each list before the first comparison

SHARD = "n_docs long, n_words long, ids binary, lengths binary, words binary, docs binary, counts binary"


class ImpactLists:
    """The lists of one shard: per word, its documents and their scores for it."""

    def __init__(self, ids: np.ndarray, words: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_words: int):
        """Postings ascend by word, then by document; documents ascend by id."""
        self.ids, self.impacts = ids, impacts
        self.keys = words * len(ids) + docs
        self.starts = np.searchsorted(words, np.arange(n_words + 2))
        self.order = np.lexsort((docs, -impacts, words))  # postings as they stand in the lists
        self.docs = docs[self.order]
        self.place = np.empty_like(self.order)
        self.place[self.order] = np.arange(len(self.order))

    def best(self, words: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of the ``k`` best documents, and the number of documents met."""
        held = self.starts[words + 1] > self.starts[words]
        words, repeats = words[held], repeats[held]
        begins, ends = self.starts[words], self.starts[words + 1]
        marked = [np.zeros(b - a, dtype=bool) for a, b in zip(begins, ends)]
        best = np.zeros(len(words), dtype=np.int64)
        met = np.zeros(len(self.ids), dtype=bool)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        read, depth = 0, FIRST_READ
        while len(words):
            new = np.zeros(len(met), dtype=bool)
            for a, b in zip(begins, ends):
                new[self.docs[min(a + read, b) : min(a + depth, b)]] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            # Direct access: one lookup for each list and document.
            wanted = words[:, None] * len(self.ids) + new
            at = np.searchsorted(self.keys, wanted).clip(max=len(self.keys) - 1)
            there = self.keys[at] == wanted
            total = (np.where(there, self.impacts[at], 0) * repeats[:, None]).sum(axis=0)
            found, scores = np.concatenate([found, new]), np.concatenate([scores, total])
            kept = np.lexsort((found, -scores))[:k]
            found, scores = found[kept], scores[kept]
            bound = 0
            for i, (marks, a) in enumerate(zip(marked, begins)):
                marks[self.place[at[i][there[i]]] - a] = True
                rest = marks[best[i] :]
                best[i] += len(rest) if rest.all() else int(rest.argmin())
                if best[i] < len(marks):
                    bound += int(repeats[i] * self.impacts[self.order[a + best[i]]])
            if bound < 1 or len(scores) == k and bound < scores[-1]:
                break
            read, depth = depth, 2 * depth
        able = scores > 0
        return self.ids[found[able]], scores[able], int(met.sum())


def _shards(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Documents with the numbers and counts of their query words, many to a row."""

    def shard(parts: list[tuple]) -> pa.RecordBatch:
        ids = np.concatenate([p[0] for p in parts])
        by_id = np.argsort(ids, kind="stable")
        new_place = np.empty_like(by_id)
        new_place[by_id] = np.arange(len(by_id))
        first = np.cumsum([0, *[len(p[0]) for p in parts]])
        docs = new_place[np.concatenate([p[2] + a for p, a in zip(parts, first)])]
        lengths, words, counts = (np.concatenate([p[k] for p in parts]) for k in (1, 3, 4))
        order = np.lexsort((docs, words))
        columns = [ids[by_id], lengths[by_id], words[order].astype(np.int32), docs[order].astype(np.int32), counts[order].astype(np.int32)]
        return pa.RecordBatch.from_arrays(
            [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]), *[pa.array([c.tobytes()]) for c in columns]],
            ["n_docs", "n_words", "ids", "lengths", "words", "docs", "counts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple] = []
        n_docs = n_postings = 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, data, bounds in text_runs(batch.column(1)):
                _, _, hashes, cuts = word_spans(data, bounds)
                numbers = vocabulary.numbers(hashes)
                hit = np.flatnonzero(numbers)
                text = np.searchsorted(cuts, hit, side="right") - 1
                pairs, counts = np.unique(text * (len(vocabulary) + 1) + numbers[hit], return_counts=True)
                own, words = np.divmod(pairs, len(vocabulary) + 1)
                parts.append((ids[a : a + len(bounds) - 1], np.diff(cuts), own, words, counts))
                n_docs, n_postings = n_docs + len(bounds) - 1, n_postings + len(own)
                if n_docs >= SHARD_DOCUMENTS or n_postings >= SHARD_POSTINGS:
                    yield shard(parts)
                    parts, n_docs, n_postings = [], 0, 0
        if parts:
            yield shard(parts)

    return docs.mapInArrow(count, SHARD)


def _ranked_in_shards(docs: DataFrame, block: pa.Table, k: int) -> DataFrame | None:
    """The ``k`` best documents of each shard for the items of one block."""
    items, texts = block.column(0).to_pylist(), block.column(1)
    found = [(a, *word_spans(data, bounds)[2:]) for a, data, bounds in text_runs(texts)]
    vocabulary = Vocabulary(np.concatenate([hashes for _, hashes, _ in found]))
    asked = []
    for a, hashes, cuts in found:
        numbers = vocabulary.numbers(hashes)
        for i, (x, y) in enumerate(zip(cuts, cuts[1:])):
            asked.append((items[a + i], *np.unique(numbers[x:y], return_counts=True)))

    shards = written(_shards(docs, vocabulary), "search-shards")
    n_docs, n_words = shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
    if not n_docs:
        return None

    def held_by(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in batches:
            for words in batch.column(0):
                held += np.bincount(np.frombuffer(words.as_py(), np.int32), minlength=len(held))
        words = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(held[words])], ["word", "held"])

    weights = np.zeros(len(vocabulary) + 1, dtype=np.int64)
    counted = shards.select("words").mapInArrow(held_by, "word long, held long").groupBy("word").agg(F.sum("held"))
    for word, held in counted.collect():  # no more rows than the block has different words
        weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = (np.frombuffer(row[c], np.int64) for c in ("ids", "lengths"))
                words, own, counts = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("words", "docs", "counts"))
                relative = 25 + 75 * lengths * n_docs // n_words
                impacts = weights[words] * (1_000_000_000 * counts // (1000 * counts + 8 * relative[own]))
                lists = ImpactLists(ids, words, own, impacts, len(vocabulary))
                best = [(item, *lists.best(terms, repeats, k)) for item, terms, repeats in asked]
                columns = [
                    pa.array(np.repeat(np.arange(len(best)), [len(b[1]) for b in best])),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *[b[1] for b in best]])),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *[b[2] for b in best]])),
                ]
                columns[0] = pa.array([b[0] for b in best], pa.string()).take(columns[0])
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    read = shards.select("ids", "lengths", "words", "docs", "counts")
    return read.mapInArrow(search, "item_id string, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each item's words.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``; other columns are not
    read. A word's weight is ``floor(1000 * ln((2N + 2) / (2d + 1)))``, with ``N`` documents
    that have words and ``d`` that have this one. An item's score adds up, for each of its
    words, ``weight * ((10^9 * count) div (1000 * count + 8 * m))``, where ``m`` is ``25 +
    (75 * words of the document) div (mean words)``. Equal scores rank by ascending id.

    Null texts have no words. Rows without an id take no part. Of items that share an id,
    each different text is searched for, and the best of all are kept. Only documents
    with a score above 0 are returned; empty tables give no rows. The items are read in
    blocks of ``block_bytes`` of text; the documents are read once for each block.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    found = [f for block in query_blocks(items, block_bytes) if (f := _ranked_in_shards(docs, block, k)) is not None]
    if not found:
        found = [docs.sparkSession.createDataFrame([], "item_id string, doc_id long, score long")]
    best = reduce(DataFrame.unionByName, found).groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("item_id").cast(items.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score")
