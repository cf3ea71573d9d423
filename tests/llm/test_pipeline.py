"""Each stage of the corpus pipeline on small made-up documents.

Two made-up languages share their letters but not their words. The documents hold copies,
near copies, a passage that many share, missing values and texts without a letter.
"""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from periodica.llm.queries import vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RANDOM = random.Random(11)
WORDS = {
    lang: ["".join(RANDOM.choices(letters, k=RANDOM.randint(3, 8))) for _ in range(400)]
    for lang, letters in (("one", "abcdeilmnorst"), ("two", "aeghikopruvwyz"))
}


def prose(lang: str, n: int) -> str:
    return " ".join(RANDOM.choices(WORDS[lang], k=n))


def row(doc_id: int, text: str | None, lang: str | None, source: str | None = "s") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


@pytest.fixture(scope="module")
def plain():
    """Clean documents, a third of them without a source."""
    return [row(i, prose(lang, 80), lang, None if i % 3 == 0 else f"s{i % 3}") for i, lang in enumerate(["one", "two"] * 30)]


def run(stage: str, spark, rows: list[tuple]):
    found = dict(corpus_pipeline.STAGES)[stage](spark, spark.createDataFrame(rows, SCHEMA), "")
    if stage != "packing":
        assert found.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
    return found.collect()


def test_stages_come_in_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near_duplicates", "repeats", "mixing", "packing"]


def test_language_stage_drops_what_has_no_language(spark, plain):
    bad = [row(100, None, None), row(101, "", "one"), row(102, "12 34 !", None)]
    kept = {r.doc_id for r in run("language", spark, [*plain, *bad])}
    assert kept == {r[0] for r in plain}


def test_near_duplicate_stage_keeps_one_of_each_group(spark, plain):
    words = plain[0][1].split(" ")
    near = " ".join([*words[:-1], "changed"])
    copies = [row(100, plain[0][1], "one"), row(101, near, "one"), row(102, plain[1][1], None)]
    rows = run("near_duplicates", spark, [*plain, *copies])
    groups = [{0, 100, 101}, {1, 102}, *[{r[0]} for r in plain[2:]]]
    kept = [r.doc_id for r in rows]
    assert len(kept) == len(groups)
    assert all(len(g.intersection(kept)) == 1 for g in groups)


def test_repeats_stage_removes_shared_passages_alone(spark, plain):
    passage = " " + prose("one", 60) + " "
    shared = [row(100 + i, prose("one", 30) + passage + prose("one", 30), "one") for i in range(5)]
    found = {r.doc_id: r for r in run("repeats", spark, [*plain, *shared])}
    assert all(found[r[0]].text == r[1] for r in plain)
    for doc_id, text, *_ in shared:
        left = found[doc_id].text if doc_id in found else ""
        assert passage.strip() not in left
        assert left.startswith(text[:100]) and left.endswith(text[-100:])
        assert found[doc_id].n_chars == len(left)


def test_mixing_stage_repeats_whole_documents_of_all_sources(spark, plain):
    rows = run("mixing", spark, plain)
    known = {r[0]: r for r in plain}
    assert all(tuple(r) == known[r.doc_id] for r in rows)
    assert {r.source for r in rows} == {r[3] for r in plain}


def test_packing_stage_places_every_token(spark, plain):
    pieces = run("packing", spark, plain)
    encode = Tokenizer.from_file(vocabulary()).encode
    assert sum(p["length"] for p in pieces) == sum(len(encode(r[1], add_special_tokens=False).ids) + 1 for r in plain)
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p["length"]
    assert max(filled.values()) <= 1024


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, stage):
    assert run(stage, spark, []) == []
