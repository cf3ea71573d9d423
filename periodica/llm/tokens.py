"""Token ids of whole texts, encoded by the ``tokenizers`` library with reuse of words.

A byte-level BPE vocabulary first splits a text into words by a fixed pattern and never
merges ids across them. So each distinct word is encoded once per Python worker and a
text's ids are its words' ids joined: the same ids as encoding the whole text at once,
at a fraction of the cost. Words are cut out and looked up for many texts at once: pairs
of neighbouring bytes tell where the pattern is sure to cut, and the pattern itself only
splits what is left between two cuts, once for each distinct string.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, pre_tokenizers

from periodica.llm.shingles import BYTE_VALUES, running_sums, span_hashes, text_runs

# The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Strings kept per worker; beyond this the memory starts afresh (it only saves time).
KEPT_UNITS = 2_000_000
# Longer strings rarely come back. They are encoded where they stand.
LONGEST_KEPT = 64
WORDS_AT_ONCE = 5_000

_words_of = regex.compile(SPLIT_PATTERN).findall

# Classes of bytes. Visible characters outside ASCII are told by their first byte; where
# that byte also begins a white space character, the class stays open.
OPEN, LETTER, DIGIT, SIGN, QUOTE, BLANK, WHITE, VISIBLE = range(8)
_CLASSES = np.full(256, OPEN, np.uint8)
_CLASSES[33:127] = SIGN
_CLASSES[[*range(65, 91), *range(97, 123)]] = LETTER
_CLASSES[48:58] = DIGIT
_CLASSES[ord("'")] = QUOTE  # may begin a word such as 's
_CLASSES[ord(" ")] = BLANK  # may begin any word
_CLASSES[9:14] = WHITE
_CLASSES[0xC3:0xF5] = VISIBLE
_CLASSES[0xE1:0xE4] = OPEN
# First bytes of two-byte characters that are all letters, but for the signs of U+00D7 and U+00F7.
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0xC3, 0xCA), 0xD0, 0xD1]] = True


def _pairs(before: Sequence[int], after: Sequence[int]) -> np.ndarray:
    held = np.zeros((8, 8), bool)
    held[np.ix_(before, after)] = True
    return held.ravel()


_SEEN = [LETTER, DIGIT, SIGN, QUOTE]
_CUT = _pairs(_SEEN, [BLANK, WHITE]) | _pairs([WHITE], [*_SEEN, VISIBLE])
_CUT |= _pairs([LETTER], [DIGIT, SIGN, QUOTE]) | _pairs([DIGIT], [LETTER, SIGN, QUOTE]) | _pairs([SIGN], [LETTER, DIGIT])
# The last of several white space characters before a visible one is always cut off.
_CUT_BEFORE = _pairs([BLANK, WHITE], [*_SEEN, VISIBLE])


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions where the split pattern cuts for sure, in a run of texts; starts of texts included."""
    kind = _CLASSES[data]
    two = np.flatnonzero(_LETTERS[data])
    if len(two):
        second = data[two + 1]
        two = two[(data[two] != 0xC3) | ((second != 0x97) & (second != 0xB7))]
        kind[two] = kind[two + 1] = LETTER
    pairs = kind[:-1] * np.uint8(8) + kind[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    pairs[inner - 1] = 0  # texts do not see each other
    cut = np.zeros(len(data), bool)
    cut[1:] = _CUT[pairs]
    cut[:-1] |= _CUT_BEFORE[pairs]
    cut[inner] = True
    cut[:1] = True
    return np.flatnonzero(cut)


def _joined(pool: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``pool`` that begin at ``first``, one after the other."""
    ends = np.cumsum(sizes)
    return pool[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Encodes texts to ids, held as little-endian unsigned 32-bit integers.

    The vocabulary's added tokens, such as an end-of-text mark, have ids of their own
    wherever their strings occur in a text, unless ``encode_all`` is told to spell them out.
    """

    def __init__(self, path: str):
        whole = Tokenizer.from_file(path)
        added = whole.get_added_tokens_decoder()
        self.whole = whole
        self.holds_added = re.compile("|".join(re.escape(t.content) for t in added.values()) or r"(?!)").search
        self.greatest = max([*added, whole.get_vocab_size() - 1])
        self.tokenizer = Tokenizer(whole.model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.tokenizer.decoder = whole.decoder
        self.size = whole.get_vocab_size()
        known = self.tokenizer.get_vocab(with_added_tokens=False)
        self.n_bytes = np.zeros(self.greatest + 1, np.int64)
        self.n_bytes[list(known.values())] = [len(token) for token in known]  # a character stands for a byte
        self.knows_all_bytes = known.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        self._forget()

    def _forget(self) -> None:
        # Hashes of the known strings, ascending, and where in the pool are how many ids of each.
        self.hashes = np.zeros(1, np.uint64)  # no string has none of the pool's ids
        self.first, self.sizes = np.zeros((2, 1), np.int64)
        self.pool = np.zeros(1 << 16, "<u4")
        self.used = 0

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units, one after the other, and how many each has."""
        if not self.knows_all_bytes:
            alone = [self.tokenizer.encode(_words_of(u), is_pretokenized=True, add_special_tokens=False).ids for u in units]
            return np.array([i for ids in alone for i in ids], "<u4"), np.array([len(ids) for ids in alone], np.int64)
        words: list[str] = []
        for u in units:
            if u.isalpha() or (u[0] == " " and u[1:].isalpha()):
                words.append(u)
            else:
                words += _words_of(u)
        ids = [np.zeros(0, "<u4")]
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = words[i : i + WORDS_AT_ONCE]
            e = self.tokenizer.encode_batch_fast([part], is_pretokenized=True, add_special_tokens=False)[0]
            ids.append(np.array(e.ids, dtype="<u4"))
        found = np.concatenate(ids)
        # Ids stand for bytes, so their lengths tell where each unit ends.
        ends = np.cumsum([len(u.encode()) for u in units])
        last = np.searchsorted(np.cumsum(self.n_bytes[found]), ends)
        return found, np.diff(last, prepend=-1)

    def _learn(self, hashes: np.ndarray, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Keep the ids of new units, whose ``hashes`` ascend; returns their places and numbers."""
        ids, sizes = self._encode_units(units)
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(self.used // 2 + 2 * len(ids), "<u4")])
        self.pool[self.used : self.used + len(ids)] = ids
        first = self.used + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.hashes, hashes)
        self.first = np.insert(self.first, at, first)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.used += len(ids)
        return first, sizes

    def _encode_run(self, data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The ids of each text of a run."""
        starts = unit_starts(data, bounds)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(running_sums(data, BYTE_VALUES), starts, ends)
        raw = data.tobytes()
        cut = lambda where: [raw[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist())]

        if len(self.hashes) > KEPT_UNITS:
            self._forget()
        place = np.searchsorted(self.hashes[:-1], hashes)
        first, sizes = self.first[place], self.sizes[place]
        long = ends - starts > LONGEST_KEPT
        new = np.flatnonzero((self.hashes[place] != hashes) & ~long)
        if len(new):
            different, one, of = np.unique(hashes[new], return_index=True, return_inverse=True)
            learned = self._learn(different, cut(new[one]))
            first[new], sizes[new] = learned[0][of], learned[1][of]
        pool = self.pool
        if long.any():
            ids, sizes[long] = self._encode_units(cut(long))
            first[long] = len(pool) + np.cumsum(sizes[long]) - sizes[long]
            pool = np.concatenate([pool, ids])
        ids = _joined(pool, first, sizes).tobytes()
        cuts = (4 * np.append(0, np.cumsum(sizes))[np.searchsorted(starts, bounds)]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_all(self, texts: Sequence[str | None], spell_out: bool = False) -> list[bytes]:
        """The ids of each whole text, 4 bytes an id; a null text has none.

        With ``spell_out``, strings of added tokens are ordinary text.
        """
        marked = {} if spell_out else {i: t for i, t in enumerate(texts) if t and self.holds_added(t)}
        plain = [None if i in marked else t for i, t in enumerate(texts)] if marked else texts
        out: list[bytes] = []
        for _, data, bounds in text_runs(pa.array(plain, pa.large_string())):
            out += self._encode_run(data, bounds)
        for i, text in marked.items():
            out[i] = np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return out


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
