"""Suffix arrays of many small groups of byte strings at once.

Order is exact up to a given depth. Suffixes that are too short to hold a string of the
length looked for can be left out: in surroundings of a common passage, those are most.
"""

from __future__ import annotations

import numpy as np

END = 0  # closes each string; bytes are shifted up by one


def suffix_order(symbols: np.ndarray, group: np.ndarray, depth: int, least: int = 0) -> np.ndarray:
    """Positions of ``symbols`` by group, then by the next ``depth`` symbols of their string.

    ``symbols`` are strings of values 1 to 256, each closed by ``END``; ``group`` numbers
    the group of each position, ascending. Only positions with ``least`` symbols or more
    before the next ``END`` are listed.
    """
    closed = symbols == END
    ends = np.flatnonzero(closed)[np.cumsum(closed) - closed]
    listed = np.flatnonzero(ends - np.arange(len(symbols)) >= least)
    raw = (symbols.astype(np.int64) - 1).clip(0).astype(np.uint8).tobytes()
    starts, until = listed.tolist(), np.minimum(listed + depth, ends[listed]).tolist()
    bounds = np.flatnonzero(np.diff(group[listed], prepend=-1, append=-1)).tolist()
    ranked: list[int] = []
    for a, b in zip(bounds, bounds[1:]):
        suffixes = [raw[i:j] for i, j in zip(starts[a:b], until[a:b])]  # of one group at a time
        ranked += [a + k for k in sorted(range(b - a), key=suffixes.__getitem__)]
    return listed[np.array(ranked, dtype=np.int64)]


def repeated_starts(symbols: np.ndarray, group: np.ndarray, length: int, place: np.ndarray | None = None) -> np.ndarray:
    """Whether the ``length`` bytes from each position occur at another place of its group.

    Neighbours in the suffix array are compared: their common prefix is the longest that
    a suffix shares with any other. ``place`` numbers the places that positions stand
    for, where a group may hold the same place more than once.
    """
    whole = suffix_order(symbols, group, length, least=length)
    repeated = np.zeros(len(symbols), dtype=bool)
    if len(whole) < 2:
        return repeated
    raw = (symbols - 1).astype(np.uint8)  # no string compared here reaches an END
    a, b = whole[:-1], whole[1:]
    same = group[a] == group[b]
    for offset in (length - 1, length // 2, length // 4, 3 * length // 4):  # most that differ do so here
        like = np.flatnonzero(same)
        same[like] = raw[a[like] + offset] == raw[b[like] + offset]
    like = np.flatnonzero(same)
    windows = np.lib.stride_tricks.sliding_window_view(raw, length)
    for part in np.array_split(like, len(like) // 4096 + 1):
        same[part] = (windows[a[part]] == windows[b[part]]).all(axis=1)
    first = np.flatnonzero(np.append(True, ~same))  # runs of equal strings
    places = whole if place is None else place[whole]
    several = np.minimum.reduceat(places, first) < np.maximum.reduceat(places, first)
    repeated[whole] = np.repeat(several, np.diff(np.append(first, len(whole))))
    return repeated
