"""A cuckoo filter: a compact set of hashed keys that supports deletion.

A lookup never misses a stored key and finds an absent one with a chance of about
1 in 8,000 per layer. A full layer is followed by another, so inserting never fails. All
layers have the same number of buckets: keys with equal marks that share a bucket share
both of theirs in every layer, so it does not matter whose mark a deletion takes out.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 200


class CuckooFilter:
    """Holds keys given as unsigned 64-bit hashes, repeats included."""

    def __init__(self, layers: list[np.ndarray] | None = None, buckets: int = 1024):
        self.layers = layers or []
        self.buckets = buckets

    @classmethod
    def for_keys(cls, keys: int) -> CuckooFilter:
        """An empty filter whose layers have room for so many keys each."""
        return cls(buckets=max(1024, 1 << int(keys / (0.9 * SLOTS)).bit_length()))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        sizes = int.from_bytes(data[:4], "little")
        head = np.frombuffer(data, "<u4", sizes, 4)
        layers, at = [], 4 + 4 * sizes
        for buckets in head:
            layers.append(np.frombuffer(data, "<u2", int(buckets) * SLOTS, at).reshape(-1, SLOTS).copy())
            at += int(buckets) * SLOTS * 2
        return cls(layers, int(head[-1]) if sizes else 1024)

    def to_bytes(self) -> bytes:
        head = np.array([len(self.layers), *(len(x) for x in self.layers)], "<u4").tobytes()
        return head + b"".join(x.astype("<u2").tobytes() for x in self.layers)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the set."""
        mark = _marks(hashes)
        found = np.zeros(len(hashes), bool)
        for table in self.layers:
            first, second = _places(hashes, mark, len(table))
            found |= (table[first] == mark[:, None]).any(axis=1) | (table[second] == mark[:, None]).any(axis=1)
        return found

    def insert(self, hashes: np.ndarray) -> None:
        marks = _marks(hashes)
        for h, mark in zip(hashes, marks):
            if not self.layers or not _put(self.layers[-1], h, mark):
                self.layers.append(np.zeros((self.buckets, SLOTS), np.uint16))
                _put(self.layers[-1], h, mark)

    def delete(self, hashes: np.ndarray) -> None:
        """Take out one copy of each hash; only hashes that were inserted may be given."""
        for h, mark in zip(hashes, _marks(hashes)):
            for table in self.layers:
                places = _places(np.array([h]), np.array([mark]), len(table))
                place = next((p[0] for p in places if (table[p[0]] == mark).any()), None)
                if place is not None:
                    table[place, np.argmax(table[place] == mark)] = 0
                    break


def _marks(hashes: np.ndarray) -> np.ndarray:
    """The 16 bits stored for a key; 0 marks a free slot."""
    marks = (hashes >> np.uint64(48)).astype(np.uint16)
    return np.where(marks == 0, np.uint16(1), marks)


def _places(hashes: np.ndarray, marks: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The two buckets of each key; either follows from the other and the mark."""
    first = (hashes & np.uint64(buckets - 1)).astype(np.int64)
    return first, first ^ _jump(marks, buckets)


def _jump(marks: np.ndarray, buckets: int) -> np.ndarray:
    return (marks.astype(np.int64) * 0x5BD1E995) >> 7 & (buckets - 1)


def _put(table: np.ndarray, h: np.uint64, mark: np.uint16) -> bool:
    """Store one key, moving others to their second bucket; a failed try leaves the table as it was."""
    place = int(h) & (len(table) - 1)
    moves = []
    for n in range(MAX_MOVES):
        for at in (place, place ^ int(_jump(np.array([mark]), len(table))[0])):
            free = np.flatnonzero(table[at] == 0)
            if len(free):
                table[at, free[0]] = mark
                return True
        slot = n % SLOTS
        moves.append((at, slot, table[at, slot]))
        mark, table[at, slot] = table[at, slot], mark
        place = at ^ int(_jump(np.array([mark]), len(table))[0])
    for at, slot, old in reversed(moves):
        table[at, slot] = old
    return False
