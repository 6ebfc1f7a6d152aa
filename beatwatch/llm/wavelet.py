"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): token ids as searchable bit planes.

Plane 0 holds the most significant bit of every id. Each later plane holds the next bit, with the
ids stably sorted by the previous bit. Rank and select queries map a position or a range between
planes, so access, count and locate take one step per bit.
"""

from typing import Self

import numpy as np

BLOCK_BITS = 512
_BLOCK_WORDS = BLOCK_BITS // 64

# Row n has the first n bits of a block set.
_PREFIX_MASKS = np.packbits(np.tri(BLOCK_BITS, k=-1, dtype=bool), 1, "little").view(
    "<u8"
)


def plane_bytes(size: int) -> int:
    """Return a plane's length in bytes, padded to whole blocks so position ``size`` is valid."""
    return (size // BLOCK_BITS + 1) * BLOCK_BITS // 8


class BitPlane:
    """A bit vector that supports rank and select using one counter per 512-bit block."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = size - int(popcounts.sum())

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self.size, bitorder="little").view(bool)

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        prefix_counts = np.bitwise_count(self._blocks[block] & _PREFIX_MASKS[offset])
        ones = self._ones_before[block] + prefix_counts.sum(axis=1, dtype=np.int64)
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_starts = np.arange(len(self._blocks)) * BLOCK_BITS
        block_ranks = self._ones_before if bit else block_starts - self._ones_before
        positions = block_starts[np.searchsorted(block_ranks, ranks, "right") - 1]
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to the next plane, given its ``bit`` in this plane."""
        return self.rank(bit, positions) + bit * self.zeros


class WaveletMatrix:
    """A sequence of non-negative ids, stored at the bit width of the largest id."""

    def __init__(self, planes: list[BitPlane]):
        self.planes, self.size = planes, planes[0].size

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        """Build a wavelet matrix from a sequence of ids."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            packed = np.packbits(bits, bitorder="little").tobytes()
            planes.append(
                BitPlane(packed.ljust(plane_bytes(len(ids)), b"\0"), len(ids))
            )
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes)

    def all_ids(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, from last to first."""
        ids = np.zeros(self.size, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            restored_ids = np.empty_like(ids)
            restored_ids[np.flatnonzero(~bits)] = ids[: plane.zeros]
            restored_ids[np.flatnonzero(bits)] = ids[plane.zeros :] | (1 << shift)
            ids = restored_ids
        return ids.astype(np.int32)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.rank(1, positions + 1) - plane.rank(1, positions)
            ids = 2 * ids + bits
            positions = plane.descend(bits, positions)
        return ids.astype(np.int32)

    def count(self, token: int) -> int:
        """Count the occurrences of a token id."""
        start, end = self._range(token)
        return int(end - start)

    def locate(self, token: int) -> np.ndarray:
        """Return all positions of a token id in ascending order."""
        positions = np.arange(*self._range(token))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _range(self, token: int) -> np.ndarray:
        """Return the half-open range that a token id occupies after the last plane's sort."""
        bounds = np.array([0, self.size if 0 <= token < 2 ** len(self.planes) else 0])
        for plane, shift in zip(self.planes, reversed(range(len(self.planes)))):
            bounds = plane.descend(token >> shift & 1, bounds)
        return bounds
