"""A wavelet matrix: token ids as bit planes that answer access, rank and select in place.

Plane by plane from the highest bit, the ids' bits are stored in the order that the planes
before left, zeros first. Counts of ones at every 512 bits let a lookup read one block per
plane instead of the sequence.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512


class WaveletMatrix:
    def __init__(self, n: int, width: int, zeros: np.ndarray, planes: bytes, ranks: bytes):
        """``zeros`` counts the zeros per plane; ``planes`` and ``ranks`` hold all planes in turn."""
        self.n, self.width, self.zeros = n, width, np.asarray(zeros, np.int64)
        blocks = -(-n // BLOCK)
        self.planes = np.frombuffer(planes, np.uint8).reshape(width, blocks, BLOCK // 8)
        self.ranks = np.frombuffer(ranks, "<u4").reshape(width, blocks)

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        ids = np.ascontiguousarray(ids, np.uint16 if width <= 16 else np.uint32)
        blocks = -(-len(ids) // BLOCK)
        planes = np.zeros((width, blocks * BLOCK // 8), np.uint8)
        zeros = np.zeros(width, np.int64)
        for level in range(width):
            ones = (ids & ids.dtype.type(1 << (width - 1 - level))) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            low = ids[~ones]
            zeros[level] = len(low)
            ids = np.concatenate([low, ids[ones]])
        counts = np.bitwise_count(planes.reshape(width, blocks, BLOCK // 8)).sum(axis=2, dtype=np.uint32)
        ranks = (np.cumsum(counts, axis=1) - counts).astype("<u4")
        return cls(len(ones) if width else 0, width, zeros, planes.tobytes(), ranks.tobytes())

    def _ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        """How many ones a plane holds before each position."""
        block = np.minimum(at // BLOCK, max(0, self.ranks.shape[1] - 1))
        inside = (at - block * BLOCK)[:, None]
        bits = np.unpackbits(self.planes[level, block], axis=1, bitorder="little")
        return self.ranks[level, block].astype(np.int64) + (bits * (np.arange(BLOCK) < inside)).sum(axis=1, dtype=np.int64)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given positions."""
        at, ids = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for level in range(self.width):
            before = self._ones_before(level, at)
            one = self._ones_before(level, at + 1) > before
            ids = ids << 1 | one
            at = np.where(one, self.zeros[level] + before, at - before)
        return ids

    def rank(self, token: int, at: int) -> int:
        """How often ``token`` occurs before position ``at``."""
        low, high = 0, at
        for level in range(self.width if self.n else 0):
            a, b = self._ones_before(level, np.array([low, high]))
            one = token >> (self.width - 1 - level) & 1
            low, high = (self.zeros[level] + a, self.zeros[level] + b) if one else (low - a, high - b)
        return int(high - low) if self.n else 0

    def count(self, token: int) -> int:
        return self.rank(token, self.n)

    def select(self, token: int, nth: int) -> int | None:
        """The position of the ``nth`` occurrence of ``token``, from 0; None beyond the last."""
        if nth >= self.count(token):
            return None
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle + 1) > nth else (middle + 1, high)
        return low

    def decode(self) -> np.ndarray:
        """All ids in order, rebuilt from the last plane up."""
        ids = np.zeros(self.n, np.uint16 if self.width <= 16 else np.uint32)
        for level in reversed(range(self.width)):
            ones = np.unpackbits(self.planes[level].reshape(-1), count=self.n, bitorder="little").view(bool)
            merged = np.empty_like(ids)
            merged[~ones] = ids[: self.zeros[level]]
            merged[ones] = ids[self.zeros[level] :] | ids.dtype.type(1 << (self.width - 1 - level))
            ids = merged
        return ids
