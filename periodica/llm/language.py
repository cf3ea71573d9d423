"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams (one to three characters of the lower-cased text)
with TF-IDF weights: relative frequency times inverse document frequency, the latter
counted over every labelled document. The weights are learned by
follow-the-regularised-leader with an elastic-net penalty on a bounded, seeded sample of
labelled documents; a part of the sample kept out of learning sets the temperature that
turns scores into calibrated probabilities. Predictions read whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURE_BITS = 15
N_FEATURES = 1 << FEATURE_BITS
ORDERS = (1, 2, 3)
# Relative frequencies are small; this brings features to the order of one.
SCALE = 100.0
CHARS_AT_ONCE = 1 << 19

_MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)
_letter = re.compile(r"[^\W\d_]").search


def _features(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of runs of texts: features by position, and each text's start and end.

    Yields one array per run and n-gram order; texts are never cut.
    """
    joined = "\0\0".join([*texts, ""])
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4")
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(sizes + 2) - 2
    for n in ORDERS:
        h = np.full(len(chars) - n + 1, n, dtype=np.uint32)
        for k in range(n):
            h += chars[k : len(chars) - n + 1 + k]
            h *= _MULTIPLIERS[k]
            h ^= h >> np.uint32(15)
        yield h & np.uint32(N_FEATURES - 1), ends - sizes, ends


def _runs(texts: Sequence[str | None]) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of a bounded number of characters, one text at least."""
    run: list[str] = []
    first = size = 0
    for i, t in enumerate(texts):
        if run and size + len(t or "") > CHARS_AT_ONCE:
            yield first, run
            run, first, size = [], i, 0
        run.append((t or "").lower())
        size += len(run[-1])
    if run:
        yield first, run


def _frequencies(text: str) -> np.ndarray:
    counts = sum(np.bincount(h[a[0] : b[0]], minlength=N_FEATURES) for h, a, b in _features([text]))
    return counts / max(1, len(ORDERS) * len(text))


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """How many texts there are and how many hold each feature; reads ``text`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(N_FEATURES, dtype=np.int64), 0
        for batch in batches:
            for _, run in _runs(batch.column(0).to_pylist()):
                held = np.zeros((len(run), N_FEATURES), dtype=bool)
                for h, starts, ends in _features(run):
                    for row, a, b in zip(held, starts, ends):
                        row[h[a:b]] = True
                seen += held.sum(axis=0)
                n += len(run)
        yield pa.RecordBatch.from_pydict({"feature": np.arange(-1, N_FEATURES), "n": np.concatenate([[n], seen])})

    rows = texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found = np.zeros(N_FEATURES + 1, dtype=np.int64)
    for r in rows.collect():  # one row per feature, whatever the corpus
        found[r["feature"] + 1] = r["n"]
    return int(found[0]), found[1:]


@dataclass
class LanguageModel:
    """Learned languages, one column of weights each (inverse frequencies included)."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and calibrated probability of each whole text."""
        logits = np.zeros((len(texts), len(self.languages)))
        for first, run in _runs(texts):
            sums = np.zeros((len(run), len(self.languages)))
            for h, starts, ends in _features(run):
                bounds = np.stack([starts, np.minimum(ends, len(h) - 1)], axis=1).ravel()
                for k, column in enumerate(self.weights.T):
                    own = np.add.reduceat(column[h], bounds, dtype=np.float64)[::2]
                    sums[:, k] += np.where(ends > starts, own, 0)
                lengths = np.maximum(1, ends - starts)
            logits[first : first + len(run)] = SCALE * sums / (len(ORDERS) * lengths[:, None]) + self.bias
        p = softmax(logits / self.temperature)
        known = np.array([bool(t and _letter(t)) for t in texts], dtype=bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = p.argmax(axis=1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, p.max(axis=1), 0.0)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True, initial=-np.inf))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_regularised_leader(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_labels: int,
    epochs: int = 4,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights (features and a last row for the bias, by label) of the proximal algorithm."""
    z = np.zeros((N_FEATURES + 1, n_labels))
    n = np.zeros_like(z)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], n[at])
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            moved = np.sqrt(n[at] + g * g)
            z[at] += g - (moved - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weights(z, n)


def learn_languages(labelled: DataFrame, per_language: int = 400, seed: int = 0) -> LanguageModel:
    """Learn from ``text, lang`` of ``labelled``; rows without either are left out.

    Document frequencies cover every row. At most about ``per_language`` texts of each
    language, drawn by a seeded hash of the text, teach the weights; a fifth of them only
    sets the temperature. Without labelled rows the model knows no language.
    """
    rows = labelled.select("text", "lang").filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    n_docs, held = document_frequencies(rows)
    idf = np.log((1 + n_docs) / (1 + held)) + 1
    drawn = (F.shiftright(F.xxhash64(F.lit(seed), "text"), 11) + 2**52) / 2**53
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    # One row a language, as many as the model has sets of weights: texts stay where they are.
    taught = rows.join(F.broadcast(sizes), "lang").filter(drawn < per_language / F.col("n")).select("text", "lang")

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                tf = _frequencies(text.lower())
                at = np.flatnonzero(tf)
                found = [[at.astype(np.int32)], [tf[at].astype(np.float32)], [lang]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["features", "tf", "lang"])

    sample = taught.mapInArrow(sparse, "features array<int>, tf array<float>, lang string").collect()
    languages = sorted({r["lang"] for r in sample})
    if not languages:
        return LanguageModel([], np.zeros((N_FEATURES, 0), np.float32), np.zeros(0), 1.0)
    data = []
    for r in sorted(sample, key=lambda r: (r["lang"], r["features"], r["tf"])):
        at = np.array(r["features"], dtype=np.int64)
        x = SCALE * np.array(r["tf"]) * idf[at]
        data.append((np.append(at, N_FEATURES), np.append(x, 1.0), languages.index(r["lang"])))
    test = [d for i, d in enumerate(data) if i % 5 == 4] or data
    train = [d for i, d in enumerate(data) if i % 5 != 4] or data
    w = follow_the_regularised_leader([d[:2] for d in train], np.array([d[2] for d in train]), len(languages))
    logits, truth = np.stack([x @ w[at] for at, x, _ in test]), [d[2] for d in test]
    by_loss = [
        (-np.log(softmax(logits / t)[range(len(test)), truth] + 1e-12).mean(), t) for t in np.geomspace(0.1, 10, 81)
    ]
    return LanguageModel(languages, (w[:-1] * idf[:, None]).astype(np.float32), w[-1], float(min(by_loss)[1]))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str | Column = "text") -> DataFrame:
    """``docs`` as a struct ``row`` with ``lang_pred`` and ``score``.

    Null texts and texts without a letter get ``und`` and score 0. The other columns of
    ``docs`` take no part in a prediction.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            languages, scores = model.predict(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    found = F.arrow_udf(predict, "lang_pred string, score double")
    text = F.col(text) if isinstance(text, str) else text
    return docs.select(F.struct("*").alias("row"), found(text).alias("found")).select("row", "found.*")


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is known with at least this probability, unchanged."""
    return identify_languages(docs, model).filter(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)
    ).select("row.*")
