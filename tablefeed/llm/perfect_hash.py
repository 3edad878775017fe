"""Minimal perfect hashing of distinct 64-bit numbers.

Built level by level (Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets", 2017): a key stays on the first level where no other remaining
key has its position; its slot is the number of taken positions before it. The levels take
about three bits for each key. A number that isn't among the keys gets a slot too, so the
caller compares it with the key kept there.
"""

from __future__ import annotations

import numpy as np

from tablefeed.llm.texts import mixed

_STEP = 0x9E3779B97F4A7C15


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys + np.uint64((level + 1) * _STEP % 2**64)) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[bytes]:
    """The levels for distinct ``keys``: one bit for each position."""
    left, levels = keys.astype(np.uint64), []
    while len(left):
        size = 8 * (-(-len(left) // 8))
        at = _positions(left, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        left = left[~alone[at]]
    return levels


class PerfectHash:
    def __init__(self, levels: list[bytes]):
        self.bits = [np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool) for x in levels]
        self.ranks = [np.cumsum(b) - 1 for b in self.bits]
        self.first = np.concatenate([[0], np.cumsum([np.count_nonzero(b) for b in self.bits])]).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key: all different, from 0 to the number of keys less one."""
        keys = keys.astype(np.uint64)
        out, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.bits, self.ranks)):
            at = _positions(keys[left], level, len(bits))
            here = bits[at]
            out[left[here]] = self.first[level] + ranks[at[here]]
            left = left[~here]
        return out
