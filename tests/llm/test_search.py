"""Searches compared with plain versions that score or compare everything."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from periodica.llm import hard_negatives, leaks, lexical_search
from periodica.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Documents and test items made up for these tests, odd ones among them."""
    rng = np.random.default_rng(5)
    names = [*"abcdefghij", "Über", "für", "x1", "İst", "日本", "ß"]
    some = lambda n: " ".join(names[i] for i in (rng.zipf(1.4, n) - 1) % len(names))
    items = [(i, some(n)) for i, n in enumerate([14, 12, 25, 10, 3, 1, 11, 40])]
    items += [(8, None), (9, ""), (10, "?! -"), (None, some(12)), (11, items[0][1]), (12, "A-a.A a"), (0, items[0][1])]
    docs = [(i, some(int(n)), "extra") for i, n in enumerate(rng.integers(1, 120, 150))]
    docs += [(200 + i, f"{some(5)}, {items[i % 4][1].upper()}... {some(9)}", None) for i in range(20)]
    docs += [(300, None, ""), (301, "", ""), (302, " \n-", ""), (303, some(30_000), ""), (304, items[3][1][:-1], "")]
    docs += [(400 + i, docs[3][1], "copy") for i in range(30)]
    return docs, items


def as_tables(spark, texts, parts=3):
    docs, items = texts
    return (
        spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(parts),
        spark.createDataFrame(items, "item_id int, text string"),
    )


def best_by_scoring_all(docs, items, k):
    counted = {i: Counter(words_of(t)) for i, t, *_ in docs}
    sizes = {i: sum(c.values()) for i, c in counted.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    held = Counter(w for c in counted.values() for w in c)
    out = set()
    for item, text in set(items):
        if item is None:
            continue
        scores = []
        for i, own in counted.items():
            m = 25 + 75 * sizes[i] * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 8 * m))
                for w in words_of(text)
                if own[w]
            )
            scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_search_ranks_as_scoring_every_document(spark, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 40)
    docs, items = as_tables(spark, texts)
    found = lexical_search.ranked_documents(docs, items, 7, block_bytes)
    assert found.schema["item_id"].dataType == items.schema["item_id"].dataType
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == best_by_scoring_all(*texts, 7)


def test_search_of_nothing(spark, texts):
    docs, items = as_tables(spark, texts)
    assert lexical_search.ranked_documents(docs.limit(0), items).isEmpty()
    assert lexical_search.ranked_documents(docs, items.limit(0)).isEmpty()


def test_search_stops_before_the_lists_end():
    """One document has by far the highest score in both lists."""
    n = 5000
    docs, words = np.tile(np.arange(n), 2), np.repeat([1, 2], n)
    impacts = np.where(docs == 77, 10**6, 1 + docs % 100)
    lists = lexical_search.ImpactLists(np.arange(n) * 10, words, docs, impacts, 2)
    ids, scores, met = lists.best(np.array([1, 2]), np.array([1, 3]), 1)
    assert (ids.tolist(), scores.tolist()) == ([770], [4 * 10**6]) and met < 100


def leaks_by_comparing_all(docs, items, width):
    phrases = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        if item is not None and words:
            size = min(width, len(words))
            for a in range(len(words) - size + 1):
                phrases[tuple(words[a : a + size])].add(str(item))
    out = {}
    for i, text, *_ in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(p) for p in phrases}:
            for a in range(len(words) - size + 1):
                if own := phrases.get(tuple(words[a : a + size])):
                    found |= own
                    hit.update(range(a, a + size))
        out[i] = (len(words), sorted(hit), sorted(found))
    return out


@pytest.mark.parametrize("block_bytes, shortest", [(1 << 20, 1), (1 << 20, 10), (500, 1)])
def test_leaks_equal_comparing_every_window(spark, texts, monkeypatch, block_bytes, shortest):
    monkeypatch.setattr(leaks, "SHARD_WORDS", 300)
    monkeypatch.setattr(leaks, "LOCATED_AT_ONCE", 50)
    docs, items = texts
    items = [(i, t) for i, t in items if len(words_of(t)) >= shortest]
    found = leaks.find_leaks(*as_tables(spark, (docs, items)), 10, block_bytes).collect()
    rows = {r.doc_id: (r.n_words, [w for s in r.spans for w in range(s.first_word, s.end_word)], sorted(r["items"])) for r in found}
    assert len(found) == len(docs) and rows == leaks_by_comparing_all(docs, items, 10)
    by_id = {i: ((t or "").encode(), words_of(t)) for i, t, *_ in docs}
    for r in found:
        raw, words = by_id[r.doc_id]
        assert all(words_of(raw[s.start : s.end].decode()) == words[s.first_word : s.end_word] for s in r.spans)


def test_removing_leaks_keeps_columns_and_clean_documents(spark, texts):
    docs, items = texts
    items = [i for i in items if len(words_of(i[1])) >= 10]
    frame, tests = as_tables(spark, (docs, items))
    left = leaks.remove_leaks(frame, tests)
    assert left.columns == frame.columns
    want = leaks_by_comparing_all(docs, items, 10)
    left = {r.doc_id: r for r in left.collect()}
    for i, text, other in docs:
        n_words, hit, _ = want[i]
        if not hit:
            assert tuple(left[i]) == (i, text, other)
        elif len(hit) == n_words:
            assert i not in left
        else:
            assert words_of(left[i].text) == [w for k, w in enumerate(words_of(text)) if k not in hit] and left[i].item_id == other


def test_leaks_of_nothing(spark, texts):
    docs, items = as_tables(spark, texts)
    assert leaks.find_leaks(docs.limit(0), items).isEmpty()
    clean = leaks.find_leaks(docs, items.limit(0))
    assert clean.count() == len(texts[0]) and clean.filter("size(spans) + size(items) > 0").isEmpty()


@pytest.mark.parametrize("different", [1, 3, 400])
def test_index_locates_every_phrase(different):
    rng = np.random.default_rng(different)
    words = rng.integers(1, different + 1, 400)
    words[rng.random(400) < 0.05] = 0
    words = np.concatenate([words, words[:90], [0]])
    index = FMIndex(words, sample=4)
    for size in (1, 2, 6):
        phrases = np.concatenate([[words[a : a + size] for a in range(0, 300, 7)], rng.integers(1, different + 3, (5, size))])
        phrases = phrases[(phrases > 0).all(axis=1)]
        for phrase, a, b in zip(phrases, *index.ranges(phrases)):
            want = [i for i in range(len(words) - size + 1) if (words[i : i + size] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want


@pytest.fixture(scope="module")
def vectors():
    """Vectors made up for these tests: clusters, copies, and rows that cannot take part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.2, (4, 6))
    rows = [(i, [float(x) for x in centres[i % 4] + rng.normal(0, 0.1, 6)], int(rng.integers(3)), "a") for i in range(300)]
    rows += [(i, rows[7][1], i % 2, "copy") for i in range(300, 380)]
    rows += [(400, None, 1, ""), (450, [0.1, None, 0.2, 0.1, 0.1, 0.1], 1, ""), (460, [float("nan")] * 6, 0, ""), (500, rows[0][1], None, "")]
    rows += [(510, [], 1, ""), (550, [0.5, 0.5], 1, ""), (551, [0.5, 0.4], 1, ""), (552, [0.2, 0.4], 2, ""), (600, [0.0] * 6, 1, "")]
    return [*rows, rows[5]]


def negatives_by_scoring_all(rows, every):
    good = {i: (np.floor(256 * np.array(v, dtype=float)).astype(int), label) for i, v, label, _ in rows
            if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (own, label) in good.items():
        if anchor % every:
            continue
        scored = sorted((-int(v @ own), i, other) for i, (v, other) in good.items() if i != anchor and len(v) == len(own))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(i, -n) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out |= {(anchor, positive, rank, i, -p, n) for rank, (i, n) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("rows_a_block", [37, 4096])
def test_negatives_equal_scoring_every_row(spark, vectors, monkeypatch, rows_a_block):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", rows_a_block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 11)
    monkeypatch.setattr(hard_negatives, "BLOCKS_JOINED", 2)
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int, score string")
    found = [tuple(r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == negatives_by_scoring_all(vectors, 10)
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).isEmpty()


def test_reading_stops_where_few_components_decide():
    rng = np.random.default_rng(0)
    rows = np.floor(rng.normal(0, 5, (4096, 3)) ** 3)
    every = lambda a, b: np.ones((len(a), len(b)), dtype=bool)
    asked = np.array([[3.0, 0, 0], [0, -1, 0]])
    (anchor, _, row, score), met = hard_negatives.best_in_windows(
        rows, asked, every, np.full((2, 1), -np.inf), np.full((2, 1), np.inf), 4
    )
    scores = rows @ asked.T
    for a in range(2):
        assert row[anchor == a].tolist() == np.lexsort((np.arange(4096), -scores[:, a]))[:4].tolist()
        assert score[anchor == a].tolist() == scores[row[anchor == a], a].tolist()
    assert met < 2048


def test_products_beyond_doubles_are_exact():
    big = np.array([[2.0**31 + 1, 1]])
    assert hard_negatives.exact_products(big, big).tolist() == [[(2**31 + 1) ** 2 + 1]]
