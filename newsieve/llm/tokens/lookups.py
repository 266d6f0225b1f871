"""Lookup structures that support vectorised queries."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np

MISSING = np.iinfo(np.int32).max
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairMap:
    """Hash map from pairs of non-negative integers to integers, using linear probing with a low load factor."""

    def __init__(self, entries: Mapping[tuple[int, int], int]):
        bits = max(len(entries), 1).bit_length() + 2
        self._shift = np.uint64(64 - bits)
        keys, home_slots = self._locate(
            *np.array(list(entries), np.int64).reshape(-1, 2).T
        )
        order = np.argsort(home_slots, kind="stable")
        ranks = np.arange(len(keys))
        slots = np.maximum.accumulate(home_slots[order] - ranks) + ranks
        self._keys = np.full(2**bits + len(keys) + 1, -1, np.int64)
        self._values = np.full(len(self._keys), MISSING, np.int32)
        self._keys[slots], self._values[slots] = (
            keys[order],
            np.array(list(entries.values()))[order],
        )

    def _locate(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = first.astype(np.int64) << 32 | second
        return keys, (keys.view(np.uint64) * _HASH_MULTIPLIER >> self._shift).view(
            np.int64
        )

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``MISSING`` if the pair is absent."""
        keys, slots = self._locate(first.ravel(), second.ravel())
        values = self._values.take(slots)
        collisions = np.flatnonzero(
            (self._keys.take(slots) != keys) & (values != MISSING)
        )
        while len(collisions):
            slots[collisions] = next_slots = slots[collisions] + 1
            values[collisions] = probed_values = self._values[next_slots]
            collisions = collisions[
                (self._keys[next_slots] != keys[collisions])
                & (probed_values != MISSING)
            ]
        return values.reshape(first.shape)


def _table(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    table = np.full(size, default, np.int32)
    table[list(entries)] = list(entries.values())
    return table


class ByteTrie:
    """Double-array trie from byte strings to integers that can search many buffer positions at once.

    A node's child for a given byte is at index ``base + byte``, provided that entry records the node as its parent.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        transitions: dict[bytes, set[int]] = {}
        for key in entries:
            for length, byte in enumerate(key):
                transitions.setdefault(key[:length], set()).add(byte)
        nodes = {b"": 0}
        bases = {}
        parents = {}
        next_free = 256
        for prefix, next_bytes in transitions.items():
            node = nodes[prefix]
            bases[node] = base = next_free - min(next_bytes)
            for byte in next_bytes:
                nodes[prefix + bytes([byte])], parents[base + byte] = base + byte, node
            next_free = base + max(next_bytes) + 1
        self._bases = _table(bases, next_free + 256, 0)
        self._parents = _table(parents, next_free + 256, -1)
        self._values = _table(
            {nodes[key]: value for key, value in entries.items()}, next_free, MISSING
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the matching indices into ``starts`` and their values for each key length from 1 to ``max_lengths``."""
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int32)
        length = 0
        while len(active):
            children = self._bases.take(nodes) + data.take(starts.take(active) + length)
            length += 1
            valid = np.flatnonzero(self._parents.take(children) == nodes)
            active = active.take(valid)
            nodes = children.take(valid)
            values = self._values.take(nodes)
            matched = np.flatnonzero(values != MISSING)
            yield active.take(matched), values.take(matched)
            unfinished = np.flatnonzero(max_lengths.take(active) > length)
            active = active.take(unfinished)
            nodes = nodes.take(unfinished)
