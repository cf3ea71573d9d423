"""Elias-Fano codes of ascending integers, with select support.

``n`` values below ``u`` take about ``2 + log2(u / n)`` bits each: the low bits are
stored as they are, the high parts in unary. Every 512th set bit's position is kept, so
one value is found by reading a few hundred bits.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 512
_HEAD = struct.Struct("<QQB")


def encode(values: np.ndarray) -> bytes:
    """The code of a non-descending array of non-negative integers."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    low = max(0, (top // n).bit_length() - 1) if n else 0
    shifts = np.arange(low, dtype=np.uint64)
    low_bits = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
    ones = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
    high[ones] = 1
    return b"".join(
        [_HEAD.pack(n, len(high), low), ones[::SAMPLE].astype("<u8").tobytes(), low_bits.tobytes(), np.packbits(high, bitorder="little").tobytes()]
    )


class EliasFano:
    """Reads an encoded sequence: all of it, or single values by their rank."""

    def __init__(self, code: bytes):
        self.n, self.bits, self.low = _HEAD.unpack_from(code)
        n_samples = -(-self.n // SAMPLE)
        raw = np.frombuffer(code, dtype=np.uint8, offset=_HEAD.size)
        low_end = n_samples * 8 + -(-self.n * self.low // 8)
        self.samples = raw[: n_samples * 8].view("<u8")
        self.low_bytes = raw[n_samples * 8 : low_end]
        self.high_bytes = raw[low_end:]

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        """The value of rank ``i``, found from the nearest sampled position."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = int(self.samples[i // SAMPLE])
        left = i % SAMPLE
        byte = start // 8
        bits = np.unpackbits(self.high_bytes[byte : byte + 64], bitorder="little")
        bits[: start % 8] = 0
        while (found := int(bits.sum())) <= left:
            left -= found
            byte += 64
            bits = np.unpackbits(self.high_bytes[byte : byte + 64], bitorder="little")
        high = byte * 8 + int(np.flatnonzero(bits)[left]) - i
        a = i * self.low
        chunk = int.from_bytes(self.low_bytes[a // 8 : (a + self.low + 7) // 8].tobytes(), "little")
        return high << self.low | chunk >> a % 8 & (1 << self.low) - 1

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high_bytes, bitorder="little")[: self.bits])
        high = (ones - np.arange(self.n)).astype(np.int64) << self.low
        bits = np.unpackbits(self.low_bytes, bitorder="little")[: self.n * self.low].reshape(self.n, self.low)
        return high | (bits.astype(np.int64) << np.arange(self.low)).sum(axis=1)
