"""The operators on training data against plain versions, on small made-up rows.

The rows hold nulls, empty and repeated texts, repeated and missing ids, and further
columns named like those the operators compute.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from periodica.llm import (
    chat,
    elias_fano,
    language,
    lengths,
    mixing,
    near_duplicates,
    packing,
    repeats,
    suffix_arrays,
    token_files,
    tokens,
    top_k,
    vector_duplicates,
)
from periodica.session import new_work_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, size long, row string, target double"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnopqrstuvwxyz", k=RANDOM.randint(1, 9))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


def odd_documents() -> list[tuple]:
    base, passage = prose(200), prose(120)
    near = base.split(" ")
    near[50] = "changed"
    texts = [base, base, " ".join(near), None, "", "   ", "one", "ONE", passage + " x " + prose(40), prose(30) + passage, "é 😀\n\n  two  ", prose(4000), "a <|endoftext|> b  <|endoftext|>"]
    texts += [prose(RANDOM.randint(1, 300)) for _ in range(40)]
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 4}", -1, "r", 0.5) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, "no id " + base, None, "", 0, None, None), (None, None, None, None, None, None, None)]


ROWS = odd_documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids():
    whole = Tokenizer.from_file(VOCABULARY)
    return lambda text: [*whole.encode(text or "", add_special_tokens=False).ids, 2]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_encoding_by_parts_equals_encoding_whole_texts(ids):
    odd = [*" \n\t\r\0\x1c\x85\xa0\u2003\u3000aBß×÷лї1٣.,!'“中のế😀\u0301", "  ", "'s", "'ll", "\r\n", "x" * 70, " the", " of"]
    texts = ["".join(RANDOM.choices(odd, k=RANDOM.randint(0, 12))) for _ in range(4000)]
    for _ in range(2):  # new and known strings
        found = tokens.encoder(VOCABULARY).encode_all([*texts, None])
        assert [np.frombuffer(f, "<u4").tolist() for f in found] == [ids(t)[:-1] for t in [*texts, None]]


def test_words_are_known_whatever_sign_follows_them(ids, monkeypatch):
    split, cut_by_pattern = [], tokens._words_of
    monkeypatch.setattr(tokens, "_words_of", lambda text: split.append(text) or cut_by_pattern(text))
    text = " ".join(w + sign for w in WORDS for sign in ".,;\n")
    assert np.frombuffer(tokens.Encoder(VOCABULARY).encode_all([text])[0], "<u4").tolist() == ids(text)[:-1]
    assert len(split) < 10


def test_packing_places_every_token_once(docs, nothing, ids):
    pieces = packing.pack_documents(docs, VOCABULARY, 256, with_ids=True).cache()
    rows = pieces.collect()
    assert sum(r["length"] for r in rows) == sum(len(ids(r[1])) for r in ROWS)
    known = {r[0]: ids(r[1]) for r in ROWS if r[0] is not None}
    for r in rows:
        assert r["ids_crc32"] == crc(r["ids"])
        if r["doc_id"] is not None:
            assert r["ids"] == known[r["doc_id"]][r["start"] : r["start"] + r["length"]]
    sequences = packing.sequences(pieces).collect()
    assert all(len(s["ids"]) <= 256 for s in sequences)
    assert sum(len(s["ids"]) for s in sequences) == sum(r["length"] for r in rows)
    assert len(sequences) <= 1.02 * sum(r["length"] for r in rows) / 256 + 1
    assert packing.pack_documents(nothing, VOCABULARY).count() == 0


def test_packing_fits_pieces_of_different_partitions_together(spark):
    text = F.expr("repeat(' a', if(id < 20000, 5, 3))")  # 6 tokens in one partition, 4 in the other
    docs = spark.range(0, 40_000, 1, 2).select(F.col("id").alias("doc_id"), text.alias("text"))
    pieces = packing.pack_documents(docs, VOCABULARY, 10)
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.sort_array(F.collect_list("offset")).alias("offsets"))
    assert [tuple(r) for r in filled.groupBy("n", "offsets").count().collect()] == [(10, [0, 6], 20_000)]


def test_packing_by_counts_equals_packing_piece_by_piece():
    for _ in range(100):
        sizes = sorted(RANDOM.choices(range(1, 31), k=RANDOM.randint(1, 200)), reverse=True)
        room: list[int] = []
        for size in sizes:
            b = min((b for b in range(len(room)) if room[b] >= size), key=room.__getitem__, default=None)
            if b is None:
                room.append(30 - size)
            else:
                room[b] -= size
        lengths, counts = np.unique(sizes, return_counts=True)
        plan = packing.best_fit(lengths, counts, 30)
        taken = [[0] * 30 for _ in room]
        for size, count in zip(lengths, counts):
            own = plan[plan[:, 0] == size]
            for rank in range(count):
                _, first, b, each, offset = own[own[:, 1] <= rank][-1]
                sequence, nth = divmod(rank - first, each)
                for k in range(size):
                    taken[b + sequence][offset + nth * size + k] += 1
        assert max(map(max, taken)) == 1
        assert sorted(30 - sum(t) for t in taken) == sorted(room)


def test_token_files_round_trip(spark, docs, nothing, ids):
    for given, rows in ((docs, ROWS), (nothing, [])):
        folder = new_work_dir(spark, "files") + "/ids"
        token_files.write_token_files(given, folder, VOCABULARY, end_id=2)
        read = token_files.read_token_files(spark, folder, with_ids=True).collect()
        read.sort(key=lambda r: r["start"])
        assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["ids"]) for r in read) == sorted(
            (r[0] is not None, r[0] or 0, ids(r[1])) for r in rows
        )
        assert [r["start"] for r in read] == [sum(x["n_tokens"] for x in read[:i]) for i in range(len(read))]
        assert all(r["ids_crc32"] == crc(r["ids"]) for r in read)


def test_token_files_hold_ids_beyond_16_bits(spark, tmp_path):
    large = Tokenizer.from_file(VOCABULARY)
    large.add_special_tokens([f"<|made up {i}|>" for i in range(20_000)])
    vocabulary, folder = str(tmp_path / "large.json"), new_work_dir(spark, "files") + "/ids"
    large.save(vocabulary)
    texts = ["one <|made up 19999|> two", "three", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_files.write_token_files(docs, folder, vocabulary, end_id=2)
    read = token_files.read_token_files(spark, folder, with_ids=True).orderBy("doc_id").collect()
    assert max(read[0]["ids"]) > 1 << 16
    assert [r["ids"] for r in read] == [[*large.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_elias_fano_selects_single_values():
    for top in (0, 5, 10**6, 10**12):
        values = np.sort(np.random.default_rng(1).integers(0, top + 1, 3000))
        code = elias_fano.EliasFano(elias_fano.encode(values))
        assert (code.values() == values).all()
        assert [code[i] for i in range(0, 3000, 7)] == values[::7].tolist()
    assert len(elias_fano.EliasFano(elias_fano.encode(np.zeros(0))).values()) == 0


def test_token_counts_answer_every_limit(docs, nothing, ids):
    sizes = [len(ids(r[1])) for r in ROWS]
    for r in lengths.context_limits(lengths.length_histogram(docs, VOCABULARY)).collect():
        limit = r["context_limit"]
        assert r["n_docs"] == sizes.count(limit)
        assert r["docs_within"] == sum(s <= limit for s in sizes)
        assert r["tokens_within"] == sum(s for s in sizes if s <= limit)
        assert r["truncated_total"] == sum(min(s, limit) for s in sizes)
        assert r["total"] == sum(sizes)
    assert lengths.context_limits(lengths.length_histogram(nothing, VOCABULARY)).count() == 0


def test_chat_reads_back_what_was_said(spark):
    # Made-up turns with control strings inside.
    said = [(1, 0, "user", r"</turn> <\turn> <\\says>"), (1, 1, "assistant", "<turn>a<says>"), (1, 1, None, None), (None, 0, "assistant", "x"), (1, 2, "assistant", " b")]
    given = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(given, VOCABULARY)
    turns = chat.read_turns(formatted, VOCABULARY).cache()
    assert sorted((r["role"], r["text"]) for r in turns.collect()) == sorted((r[2] or "", r[3] or "") for r in said)
    rows = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    assert rows[1]["loss_sha256"] == hashlib.sha256(b"<turn>a<says> b").hexdigest()
    assert (rows[1]["n_turns"], rows[1]["loss_chars"], rows[None]["loss_chars"]) == (4, 15, 1)
    assert chat.conversation_digests(chat.read_turns(chat.format_turns(given.limit(0), VOCABULARY), VOCABULARY)).count() == 0


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return set(zip(*[words[k:] for k in range(width)])) if len(words) >= width else {tuple(words)} - {()}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, nothing, width):
    base = prose(150).split(" ")
    texts = [r[1] for r in ROWS]
    for i in range(40):  # a group of near copies on both sides of the threshold
        copy = list(base)
        for k in RANDOM.sample(range(150), i % 12):
            copy[k] = f"new{i}{k}"
        texts.append(" ".join(copy))
    sets = [shingles(t, width) for t in texts]
    label = list(range(len(texts)))
    linked = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            least = min([label[j] for j in range(len(texts)) if linked(sets[i], sets[j])], default=i)
            if least < label[i]:
                label[i], changed = least, True
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(given, width).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), label[i]) for i in range(len(texts))}
    kept = near_duplicates.drop_near_duplicates(given, width)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label))
    assert near_duplicates.drop_near_duplicates(nothing, width).count() == 0


def test_dropping_near_duplicates_keeps_columns_and_one_repeated_row(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in kept.collect()].count(0) == 1


def removed(texts: list[bytes], length: int) -> list[bytes]:
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    out = []
    for t in texts:
        gone = {k for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for k in range(i, i + length)}
        out.append(bytes(c for k, c in enumerate(t) if k not in gone))
    return out


@pytest.mark.parametrize("together", [400, 3])
def test_repeats_equal_counting_all_strings(spark, docs, nothing, monkeypatch, together):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", together)  # 3: crowded anchors are split
    phrase = prose(20)
    texts = [r[1] for r in ROWS] + [prose(9) + phrase + prose(9) for _ in range(12)] + ["ab" * 200, "=" * 300]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = removed([(t or "").encode() for t in texts], 80)
    for r in repeats.repeat_digests(given, 80).collect():
        rest = want[r["doc_id"]]
        assert (r["n_bytes"] - r["n_removed"], r["kept_sha256"]) == (len(rest), hashlib.sha256(rest).hexdigest())
    assert repeats.repeat_digests(nothing).count() == 0
    assert repeats.remove_repeats(docs).columns == docs.columns


def test_texts_that_begin_with_a_repeated_word_lose_all_their_repeats(spark):
    begins = [(f"{word} " * 75)[:75] + prose(9)[: 5 + k % 25] for k, word in enumerate(WORDS[:300])]
    texts = [begin + prose(n) for begin in begins for n in (20, 30)]
    want = removed([t.encode() for t in texts], 80)
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in repeats.repeat_digests(given, 80).collect()}
    assert found == {i: (len(t) - len(w), hashlib.sha256(w).hexdigest()) for i, (t, w) in enumerate(zip(texts, want))}


def test_choosing_anchors_takes_little_memory_whatever_the_batch():
    texts = [prose(500) for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1000), "text_hash": range(1000), "text": texts})
    find = repeats._anchor_rows(SimpleNamespace(mapInArrow=lambda function, schema: function), 400)
    tracemalloc.start()
    assert sum(len(found) for found in find([batch])) > 1000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20


def test_suffixes_too_short_to_repeat_are_not_sorted():
    symbols = np.array([s for _ in range(40) for s in [*RANDOM.choices(range(1, 4), k=RANDOM.randint(0, 9)), 0]], np.uint16)
    text, group = bytes(symbols.tolist()), np.arange(len(symbols)) // 70
    held = [i for i in range(len(text)) if text.index(0, i) - i >= 5]
    order = suffix_arrays.suffix_order(symbols, group, 5, least=5).tolist()
    assert sorted(order) == held
    assert [(group[i], text[i : i + 5]) for i in order] == sorted((group[i], text[i : i + 5]) for i in held)


def test_suffix_order_equals_sorting_all_suffixes():
    for _ in range(50):
        symbols = [s for _ in range(3) for s in [*RANDOM.choices(range(1, 4), k=9), 0]]
        order = suffix_arrays.suffix_order(np.array(symbols, np.uint16), np.zeros(30, np.int64), 4).tolist()
        assert sorted(order) == list(range(30))
        whole = [symbols[i : i + 4] for i in order if 0 not in symbols[i : i + 4] and i <= 26]
        assert whole == sorted(whole)


def test_mixing_meets_its_targets(spark, docs, nothing):
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"), mixing.draw("doc_id", 3).alias("draw"))
    plan = mixing.mixing_plan(sized)
    rows = plan.withColumnRenamed("source", "s").join(sized, F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "target", "source_size", "size", mixing.taken_words().alias("taken")
    ).collect()
    assert len(rows) == len(ROWS)
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert target <= 2 * own[0]["source_size"] == 2 * sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= 3
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(mixing.mix_documents(docs)).isEmpty()
    assert mixing.mix_documents(nothing).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, docs, nothing):
    # Made-up languages: words over different letters.
    speak = lambda letters, n: " ".join("".join(RANDOM.choices(letters, k=RANDOM.randint(2, 8))) for _ in range(n))
    known = {"aa": "abcdefgh ", "bb": "efghijkl ", "cc": "äöüabcde"}
    rows = [(speak(letters, RANDOM.randint(5, 80)), lang) for lang, letters in known.items() for _ in range(120)]
    model = language.learn_languages(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"), per_language=80)
    asked = [(speak(letters, 20), lang) for lang, letters in known.items() for _ in range(50)]
    found, scores = model.predict([t for t, _ in asked])
    assert np.mean([f == lang for f, (_, lang) in zip(found, asked)]) > 0.95
    assert ((scores > 0) & (scores <= 1)).all()
    assert model.predict([None, "", "12 ..."])[0] == ["und"] * 3
    assert language.keep_identified(docs, model).columns == docs.columns
    assert language.learn_languages(nothing).predict(["a"])[0] == ["und"]


@pytest.fixture(scope="module")
def embeddings(spark):
    x = np.random.default_rng(2).normal(size=(600, 16))
    x[100:160] = x[0] + 0.05 * x[100:160]
    x[200:203] = x[1]
    rows = [(i, v.tolist(), "c") for i, v in enumerate(x)]
    rows += [(1000, None, ""), (1050, [0.0] * 16, None), (1100, [float("nan")] * 16, ""), (1150, [None] * 16, "")]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").repartition(3)


def test_top_k_equals_scoring_all(embeddings):
    rows, given = embeddings
    x = {r[0]: np.floor(256 * np.array(r[1], dtype=np.float32).astype(float)) for r in rows if r[0] <= 600 or r[0] == 1050}
    want = set()
    for q in [i for i in x if i % 50 == 0]:
        best = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_k.top_k(given, F.col("vec_id") % 50 == 0).collect()} == want
    assert top_k.top_k(given.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_near_duplicate_vectors_equal_all_pairs(embeddings):
    rows, given = embeddings
    x = np.array([r[1] for r in rows[:600]], dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    found = {r["vec_id"]: r for r in vector_duplicates.near_duplicate_vectors(given).collect()}
    assert len(found) == len(rows)
    assert [found[i]["n_links"] for i in range(600)] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i]["component_id"] == 0 for i in range(100, 160)) and found[202]["component_id"] == 1
    assert all(found[i]["kept"] and not found[i]["n_links"] for i in (1000, 1050, 1100, 1150))
    assert vector_duplicates.near_duplicate_vectors(given.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0, 0.002])
def test_large_groups_of_near_vectors_are_linked_with_each_other(spark, spread):
    one, other = np.eye(16)[0], 0.95 * np.eye(16)[0] + np.sqrt(1 - 0.95**2) * np.eye(16)[1]
    x = np.repeat([one, other], 30, axis=0) + spread * np.random.default_rng(3).normal(size=(60, 16))
    given = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vector_duplicates.near_duplicate_vectors(given).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(59, 0)}
    assert [r["vec_id"] for r in found if r["kept"]] == [0]


def test_recall_counts_each_vector_with_links_once(spark):
    rng = np.random.default_rng(4)
    x = np.repeat(np.eye(16)[:11], [60, *[2] * 10], axis=0) + 0.001 * rng.normal(size=(80, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    units = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    for found, recall in ((60, 60 / 80), (0, 0.0)):  # the large group is found or not, the ten pairs never
        components = spark.createDataFrame([(i, 0) for i in range(found)], "node long, component long")
        assert vector_duplicates._audit(units, components, 80, 0, 0.9)[0] == pytest.approx(recall)


def test_near_vectors_meet_equally_well_at_every_size():
    for n in (2_000, 10**5, 10**6, 10**7, 10**9):
        bits = vector_duplicates._bits(n)
        sets = vector_duplicates.PLANE_SETS * vector_duplicates._searches(bits, 0.9)
        assert (1 - (1 - np.arccos(0.9) / np.pi) ** bits) ** sets <= 0.01


def test_vectors_are_compared_with_equally_long_ones(spark, embeddings):
    rows, given = embeddings
    longer = [(2000 + i, [1.0 + i, *[1.0] * 16], "") for i in range(2)] + [(3000, [], "")]
    more = given.union(spark.createDataFrame(longer, given.schema))
    is_query = F.col("vec_id") % 50 == 0
    best = {tuple(r)[:3] for r in top_k.top_k(more, is_query).collect()}
    assert best == {tuple(r)[:3] for r in top_k.top_k(given, is_query).collect()} | {(2000, 1, 2001)}
    found = {r["vec_id"]: tuple(r)[1:] for r in vector_duplicates.near_duplicate_vectors(more).collect()}
    assert found[202][1] == 1 and all(found[i][1] == 0 for i in range(100, 160))
    assert (found[2000], found[2001], found[3000]) == ((1, 2000, True), (1, 2000, False), (0, 3000, True))
