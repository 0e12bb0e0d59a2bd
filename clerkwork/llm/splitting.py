"""Distribute per-source block quotas across shards, equivalently to a global shuffle of all blocks.

After a global shuffle, the per-source block counts in the first half of the shards would follow a
multivariate hypergeometric distribution. A binary tree samples these counts directly while
recursively halving the shard range. Each node's sample depends only on the seed and its shard
range, so any task can expand any subtree and task retries are deterministic.

No task needs to load all sources, because they are partitioned into bands. Each node first samples
the per-band counts, identically in every band's task, and then the per-source counts within its
own band. This leaves the distribution unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from clerkwork.llm.batches import combine_hashes

# A source's offset and size in words, its target word count, and its range of draws.
QUOTA_DTYPE = np.dtype(
    [(name, "<i8") for name in ("start", "size", "wanted", "first", "count")]
)


class Node(NamedTuple):
    """The shard range ``[low, high)`` and the draws of one band that are assigned to it."""

    low: int
    high: int
    band: int
    totals: np.ndarray
    """The draw count of each non-empty band in this node. ``band`` is an index into this array."""
    quotas: np.ndarray

    def packed(self) -> tuple[int, int, int, bytes, bytes]:
        return *self[:3], self.totals.astype("<i8").tobytes(), self.quotas.tobytes()

    @classmethod
    def unpacked(
        cls, low: int, high: int, band: int, totals: bytes, quotas: bytes
    ) -> Node:
        return cls(
            low,
            high,
            band,
            np.frombuffer(totals, "<i8"),
            np.frombuffer(quotas, QUOTA_DTYPE),
        )


@dataclass(frozen=True)
class SplittingTree:
    blocks: int
    shards: int
    seed: int

    def _random(self, *node_key: int) -> np.random.RandomState:
        """Return a random number generator seeded by the tree's seed and ``node_key``.

        Unlike ``Generator``, ``RandomState`` has a stable stream across NumPy releases and
        supports counts above 10^9.
        """
        return np.random.RandomState([*divmod(self.seed % 2**64, 2**32), *node_key])

    def descendants(self, node: Node, levels: int) -> Iterator[Node]:
        """Yield the band's nodes ``levels`` below ``node``, stopping early at single-shard leaves.

        Shard sizes differ by at most one block, and their draw ranges are disjoint.
        """
        low, high, band, totals, quotas = node
        if high - low == 1 or not levels:
            yield node
            return
        middle = (low + high) // 2
        sample_size = (
            self.blocks * middle // self.shards - self.blocks * low // self.shards
        )
        left_totals = sample_hypergeometric_counts(
            totals, sample_size, self._random(low, high)
        )
        left = quotas.copy()
        right = quotas.copy()
        band_rng = self._random(low, high, band)
        left["count"] = sample_hypergeometric_counts(
            quotas["count"], left_totals[band], band_rng
        )
        right["first"] += left["count"]
        right["count"] -= left["count"]
        halves = (low, middle, left_totals, left), (
            middle,
            high,
            totals - left_totals,
            right,
        )
        for *shard_range, counts, child_quotas in halves:
            if counts[band]:
                child_band = int(np.count_nonzero(counts[:band]))
                child = Node(
                    *shard_range,
                    child_band,
                    counts[counts > 0],
                    child_quotas[child_quotas["count"] > 0],
                )
                yield from self.descendants(child, levels - 1)

    def positions(self, shard: Node) -> np.ndarray:
        """Return the band's draw positions in the shard, sliced from a permutation of all draws."""
        permutation = self._random(shard.low, shard.high).permutation(
            shard.totals.sum()
        )
        return permutation[shard.totals[: shard.band].sum() :][
            : shard.totals[shard.band]
        ]


def sample_hypergeometric_counts(
    counts: np.ndarray, sample_size: int, rng: np.random.RandomState
) -> np.ndarray:
    """Sample per-category counts without replacement by recursively pairing up categories."""
    if len(counts) == 1:
        return np.array([sample_size])
    left, right = np.pad(counts, (0, len(counts) % 2)).reshape(-1, 2).T
    pair_draws = sample_hypergeometric_counts(left + right, sample_size, rng)
    left_draws = np.zeros_like(pair_draws)
    nonzero = pair_draws > 0
    left_draws[nonzero] = rng.hypergeometric(
        left[nonzero], right[nonzero], pair_draws[nonzero]
    )
    return np.column_stack([left_draws, pair_draws - left_draws]).ravel()[: len(counts)]


def permute_indices(
    indices: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through its key's pseudo-random permutation of ``range(count)``.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in
    range (Black and Rogaway, 2002). The permutation is never materialized.
    """
    half_bits = (np.frexp(counts)[1].astype(np.int64) + 1) // 2
    permuted, pending_rows = indices.copy(), np.arange(len(indices))
    while len(pending_rows):
        bits = half_bits[pending_rows]
        mask = (1 << bits) - 1
        left, right = permuted[pending_rows] >> bits, permuted[pending_rows] & mask
        for round_index in range(6):
            round_hash = combine_hashes(
                c.view(np.uint64)
                for c in (keys[pending_rows], right << 3 | round_index)
            )
            left, right = right, left ^ (round_hash & mask)
        permuted[pending_rows] = left << bits | right
        pending_rows = pending_rows[permuted[pending_rows] >= counts[pending_rows]]
    return permuted
