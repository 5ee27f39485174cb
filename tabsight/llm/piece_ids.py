"""Token ids of words and other pieces of text, remembered by their hashes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LEARNT_AT_ONCE = 5_000

# Encodes the pieces at some places: how many ids each has, and all ids in a row.
Learn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class PieceIds:
    """Ids of up to ``limit`` pieces.  When more come, those that were met only
    once since the last time are forgotten: most pieces are rare."""

    def __init__(self, limit: int):
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)      # hashes, ascending
        self.at = np.zeros(0, np.int32)         # where each piece's ids start
        self.sizes = np.zeros(0, np.int32)
        self.again = np.zeros(0, bool)          # whether it was met after it was learnt
        self.ids = np.zeros(0, np.int32)

    def _forget_rare(self) -> None:
        """Keep the pieces met again, unless they are most of the limit."""
        kept = self.again
        if 2 * np.count_nonzero(kept) > self.limit:
            return self.forget()
        sizes = self.sizes[kept]
        ends = np.cumsum(sizes, dtype=np.int32)
        self.ids = self.ids[np.repeat(self.at[kept] - ends + sizes, sizes) + np.arange(sizes.sum(), dtype=np.int32)]
        self.keys, self.at, self.sizes = self.keys[kept], ends - sizes, sizes
        self.again = np.zeros(len(sizes), bool)

    def _add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Merge new pieces into the ascending ones."""
        new = np.zeros(len(self.keys) + len(keys), bool)
        new[np.searchsorted(self.keys, keys) + np.arange(len(keys))] = True
        at = (len(self.ids) + np.cumsum(sizes) - sizes).astype(np.int32)
        for name, added in (("keys", keys), ("at", at), ("sizes", sizes), ("again", False)):
            old = getattr(self, name)
            merged = np.empty(len(new), old.dtype)
            merged[new], merged[~new] = added, old
            setattr(self, name, merged)
        self.ids = np.concatenate([self.ids, ids])

    def _unknown(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys are new; the others count as met again."""
        if not len(self.keys):
            return np.ones(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        new = self.keys[at] != keys
        self.again[at[~new]] = True
        return new

    def look_up(self, hashes: np.ndarray, learn: Learn) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each piece, and all pieces' ids in a row.
        ``learn`` encodes pieces not met before, a few thousand at a time."""
        if not len(hashes):
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = self._unknown(keys)
        if new.any():
            if len(self.keys) + new.sum() > self.limit:
                self._forget_rare()
                new = self._unknown(keys)
            places = first[new]
            learnt = [learn(places[i:i + LEARNT_AT_ONCE]) for i in range(0, len(places), LEARNT_AT_ONCE)]
            self._add(keys[new], *(np.concatenate(part) for part in zip(*learnt)))
        found = np.searchsorted(self.keys, keys)
        sizes, at = self.sizes[found][which], self.at[found][which]
        # Each id's place among the remembered ones.
        ends = np.cumsum(sizes, dtype=np.int32)
        places = np.repeat(at - ends + sizes, sizes)
        places += np.arange(len(places), dtype=np.int32)
        return sizes, self.ids[places]
