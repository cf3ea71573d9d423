"""Hashes of words and word shingles, computed for many texts at once.

Words are runs without ASCII white space of the text with A-Z in lower case. A word's
hash is a polynomial of its bytes' random 64-bit values, taken from running sums over all
bytes of a batch, so no word is ever cut out as a string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_random = np.random.default_rng(7)
_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES = _VALUES.copy()
_VALUES[65:91] = _VALUES[97:123]
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, *range(9, 14)]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grow(n: int) -> None:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, BYTES_AT_ONCE + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)


def running_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` reads the hash of any span of the bytes."""
    _grow(len(data) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * _powers[0][: len(data)], dtype=np.uint64)])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end; equal bytes have equal hashes."""
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """A strong one-to-one mix of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_runs(texts: pa.Array, at_once: int = BYTES_AT_ONCE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as bytes: first text, bytes, and the texts' bounds in them.

    Runs hold up to ``at_once`` bytes, or one longer text. Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + at_once, side="right")) - 1)
        yield a, raw[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
        a = b


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending.

    A text with fewer than ``width`` words has its whole word sequence as one shingle; a
    text without words has none.
    """
    word = ~_WHITE[data]
    inner = bounds[1:-1][bounds[1:-1] < len(data)]
    before = np.concatenate([[False], word[:-1]]) if len(data) else word
    before[inner] = False
    after = np.concatenate([word[1:], [False]]) if len(data) else word
    after[inner - 1] = False
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    words = span_hashes(running_sums(data, _VALUES), starts, ends)
    cuts = np.searchsorted(starts, bounds)
    rolled = words.copy()
    for k in range(1, width):
        rolled[: len(words) - k] = mixed(rolled[: len(words) - k] * np.uint64(3) + words[k:])
    sets = []
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            whole = words[a]
            for k in range(a + 1, b):
                whole = mixed(np.array([whole * np.uint64(3) + words[k]]))[0]
            sets.append(mixed(np.array([whole + np.uint64(b - a)])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A signed 64-bit id for each set; equal sets have equal ids."""
    sums = [(int(mixed(s).sum(dtype=np.uint64)) + len(s) * _BASE) % (1 << 64) for s in sets]
    return np.array(sums, dtype=np.uint64).view(np.int64)
