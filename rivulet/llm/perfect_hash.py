"""Minimal perfect hashing of distinct integer keys, in numpy."""

from __future__ import annotations

import numpy as np


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Gives n distinct keys the slots 0 to n - 1 and every other key -1.

    Level by level, the keys that are alone in their place of a bit array stay there and the others go on to the next level; a
    key's slot is the number of places taken before its own. ``keys`` holds the keys in order of their slots, so that a look-up
    can be verified.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys).astype(np.uint64)
        self.levels, taken, placed = [], 0, []
        while len(keys):
            size = 2 * len(keys) + 1
            place = (mixed(keys, len(self.levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            slots = np.full(size, -1, np.int64)
            slots[alone] = np.arange(taken, taken + alone.sum())
            self.levels.append(slots)
            stays = alone[place]
            placed.append(keys[stays][np.argsort(place[stays])])
            taken += int(alone.sum())
            keys = keys[~stays]
        self.keys = np.concatenate(placed) if placed else np.empty(0, np.uint64)

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        keys = np.asarray(keys).astype(np.uint64)
        found, open_keys = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            at = slots[(mixed(keys[open_keys], level) % np.uint64(len(slots))).astype(np.int64)]
            found[open_keys[at >= 0]] = at[at >= 0]
            open_keys = open_keys[at < 0]
        hit = found >= 0
        hit[hit] = self.keys[found[hit]] == keys[hit]
        return np.where(hit, found, -1)
