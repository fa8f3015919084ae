"""A priority queue for the small integer ranks of byte-pair merges."""

from collections.abc import Iterator
from heapq import heappop, heappush

_LEAF_BITS = 256


class RankQueue:
    """A bucket queue with one bucket of positions per rank, indexed by a two-level bitmap of non-empty buckets.

    Each leaf has one bit for each of 256 ranks, and the root has one bit per leaf. The lowest rank maps
    to the highest bit, so ``int.bit_length`` acts as find-first-set, and two calls find the minimum
    queued rank regardless of queue size.
    """

    def __init__(self, rank_count: int):
        leaf_count = -(-rank_count // _LEAF_BITS)
        self._buckets: list[list[int]] = [[] for _ in range(rank_count)]
        self._leaves = [0] * leaf_count
        self._root = 0
        # Drops below the rank being drained if a lower rank is pushed during iteration.
        self._least = 0
        self._rank_bits = [1 << bit for bit in reversed(range(_LEAF_BITS))] * leaf_count
        self._leaf_bits = [1 << bit for bit in reversed(range(leaf_count))]

    def push(self, rank: int, position: int) -> None:
        bucket = self._buckets[rank]
        if not bucket:
            self._mark(rank)
        heappush(bucket, position)

    def fill(self, rank: int, positions: list[int]) -> None:
        """Bulk-load an empty bucket. ``positions`` must be non-empty and in ascending order."""
        self._buckets[rank] = positions
        self._mark(rank)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield the smallest ``(rank, position)`` until empty. Pushing during iteration is allowed."""
        while self._root:
            leaf = len(self._leaves) - self._root.bit_length()
            self._least = rank = (leaf + 1) * _LEAF_BITS - self._leaves[
                leaf
            ].bit_length()
            bucket = self._buckets[rank]
            while bucket and self._least == rank:
                yield rank, heappop(bucket)
            if not bucket:
                self._leaves[leaf] ^= self._rank_bits[rank]
                if not self._leaves[leaf]:
                    self._root ^= self._leaf_bits[leaf]

    def _mark(self, rank: int) -> None:
        leaf = rank // _LEAF_BITS
        self._leaves[leaf] |= self._rank_bits[rank]
        self._root |= self._leaf_bits[leaf]
        self._least = min(self._least, rank)
