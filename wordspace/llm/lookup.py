"""A fixed map from 64-bit keys to numbers, looked up for whole arrays at once."""

from __future__ import annotations

import numpy as np

from wordspace.llm.words import U64

_ODD = U64(0xD6E8FEB86659FD93)


class Lookup:
    """Distinct keys in hash tables: each holds the keys that found its slot free,
    the next and smaller one those that did not."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        keys = keys.astype(U64)
        while len(keys):
            shift = 64 - (2 * len(keys)).bit_length()
            slot = self._slot(keys, len(self.levels), shift)
            taken, first = np.unique(slot, return_index=True)
            table = np.full(1 << (64 - shift), ~keys[first[0]])
            table[taken] = keys[first]
            held = np.zeros(len(table), values.dtype)
            held[taken] = values[first]
            self.levels.append((shift, table, held))
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, values = keys[left], values[left]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, shift: int) -> np.ndarray:
        return (keys ^ U64(level * 0x9E3779B97F4A7C15 % 2**64)) * _ODD >> U64(shift)

    def get(self, keys: np.ndarray, missing: float = 0) -> tuple[np.ndarray, np.ndarray]:
        """(values, whether found) for every key."""
        if not self.levels:
            return np.full(len(keys), missing, float), np.zeros(len(keys), bool)
        values, found, rest = None, np.zeros(len(keys), bool), None
        for level, (shift, table, held) in enumerate(self.levels):
            asked = keys if rest is None else keys[rest]
            slot = self._slot(asked, level, shift)
            hit = table[slot] == asked
            if rest is None:
                values, found = np.where(hit, held[slot], held.dtype.type(missing)), hit
                rest = np.flatnonzero(~hit)
            else:
                values[rest[hit]] = held[slot[hit]]
                found[rest[hit]] = True
                rest = rest[~hit]
            if not len(rest):
                break
        return values, found
