"""Vectorised word and shingle hashing for Arrow text columns.

Texts are read as UTF-8 bytes. All separators are ASCII, so working on bytes
gives the same words as working on characters. A text of any length is
scanned in fixed pieces; only its word hashes are held as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
PIECE = 1 << 16
# What is held for a group of words is tens of times its text, in every worker.
GROUP = 1 << 18
MASK = (1 << 64) - 1
BASE = 0x5851F42D4C957F2D


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close values end far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Finds words (runs of bytes that are no separators) and hashes them with A-Z lower-cased."""

    def __init__(self, separators: bytes = SPACES):
        # Separators become 0. A zero byte in a text becomes 255, which UTF-8 never has.
        fold = bytearray(range(256)).replace(b"\0", b"\xff").lower()
        for b in separators:
            fold[b] = 0
        self.fold = bytes(fold)
        self.powers = _powers(BASE, PIECE)
        self.inverses = _powers(pow(BASE, -1, 1 << 64), PIECE)

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, hash) of every word; starts and ends are byte positions.

        A word's hash is a difference of running polynomial sums, divided by
        the power at its start, so pieces may end in the middle of a word.
        """
        starts, ends, low, high, unscale = [], [], [], [], []
        carry, scale, inverse, before = 0, 1, 1, False
        for lo in range(0, len(data), PIECE):
            part = np.frombuffer(data[lo:lo + PIECE].tobytes().translate(self.fold), dtype=np.uint8)
            inside = part != 0
            sums = np.cumsum(part * self.powers[:len(part)])
            change = inside.copy()
            change[1:] ^= inside[:-1]
            change[0] ^= before
            at = np.flatnonzero(change)
            so_far = sums[at - 1]
            so_far[:np.count_nonzero(at[:1] == 0)] = 0
            so_far = so_far * np.uint64(scale) + np.uint64(carry)
            opens, closes = slice(int(before), None, 2), slice(1 - int(before), None, 2)  # they alternate
            starts.append(at[opens] + lo)
            low.append(so_far[opens])
            unscale.append(self.inverses[at[opens]] * np.uint64(inverse))
            ends.append(at[closes] + lo)
            high.append(so_far[closes])
            carry = (carry + scale * int(sums[-1])) & MASK
            scale = scale * int(self.powers[len(part)]) & MASK
            inverse = inverse * int(self.inverses[len(part)]) & MASK
            before = bool(inside[-1])
        if before:
            ends.append(np.array([len(data)]))
            high.append(np.array([carry], dtype=np.uint64))
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes = (np.concatenate(high) - np.concatenate(low)) * np.concatenate(unscale)
        return np.concatenate(starts), np.concatenate(ends), mix(hashes)


def texts_of(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes, NULL as empty."""
    return [t or b"" for t in column.cast(pa.binary() if column.type == pa.string() else pa.large_binary()).to_pylist()]


def grouped(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Join texts, parted by a line break, into buffers of about ``GROUP`` bytes.

    Yields (index of the first text, buffer, start of each text plus the end).
    A longer text has a buffer of its own.
    """
    lo = 0
    while lo < len(texts):
        hi, size = lo, 0
        while hi < len(texts) and (hi == lo or size + len(texts[hi]) < GROUP):
            size += len(texts[hi]) + 1
            hi += 1
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts[lo:hi])])
        yield lo, np.frombuffer(b"\n".join(texts[lo:hi]) + b"\n", dtype=np.uint8), bounds
        lo = hi


def hashed_words(texts: list[bytes], hasher: WordHasher) -> Iterator[tuple[int, np.ndarray]]:
    """(index, word hashes) of every text, in order."""
    for lo, data, bounds in grouped(texts):
        starts, _, hashes = hasher.scan(data)
        cuts = np.searchsorted(starts, bounds)
        for i in range(len(bounds) - 1):
            yield lo + i, hashes[cuts[i]:cuts[i + 1]]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words.

    Fewer words form one shingle together; no words give none.
    """
    if not len(words):
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    total = words[:n] + np.uint64(width)
    for j in range(1, width):
        total *= np.uint64(BASE)
        total += words[j:j + n]
    total = mix(total)
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def span_hashes(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Hashes of the bytes between consecutive ``cuts`` (ascending); equal bytes hash alike anywhere."""
    powers, inverses = _powers(BASE, PIECE), _powers(pow(BASE, -1, 1 << 64), PIECE)
    at_cut, unscale = np.zeros(len(cuts), np.uint64), np.zeros(len(cuts), np.uint64)
    carry, scale, inverse = 0, 1, 1
    for lo in range(0, len(data) + 1, PIECE):
        part = data[lo:lo + PIECE]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * powers[:len(part)])])
        a, b = np.searchsorted(cuts, (lo, lo + PIECE))
        at_cut[a:b] = sums[cuts[a:b] - lo] * np.uint64(scale) + np.uint64(carry)
        unscale[a:b] = inverses[cuts[a:b] - lo] * np.uint64(inverse)
        carry = (carry + scale * int(sums[-1])) & MASK
        scale = scale * int(powers[len(part)]) & MASK
        inverse = inverse * int(inverses[len(part)]) & MASK
    return mix((at_cut[1:] - at_cut[:-1]) * unscale[:-1] + np.diff(cuts).astype(np.uint64))
