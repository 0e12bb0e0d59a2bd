"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

The space is randomly rotated and split into blocks, each with a small random codebook. A filter's
direction combines one codeword from each block. This gives a very large number of filters, yet
all those whose dot product with a vector exceeds a threshold can be enumerated from the few
per-block dot products.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa

from clerkwork.llm.batches import counts_to_bounds, ranges

FILTERS_PER_VECTOR = 8
MAX_CODEWORDS = 4096


@dataclass(frozen=True)
class ProductCode:
    blocks: int
    codewords: int
    margin: float
    """How far a returned filter's dot product may fall below the best, in standard deviations."""

    @classmethod
    def sized_for(cls, num_vectors: int, margin: float) -> ProductCode:
        num_filters = FILTERS_PER_VECTOR * max(num_vectors, 512)
        blocks = max(2, ceil(log(num_filters, MAX_CODEWORDS)))
        return cls(blocks, ceil(num_filters ** (1 / blocks)), margin)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return each unit vector's best filter and the list of filters within the margin of it.

        Partial codes are extended block by block and pruned once their total gap exceeds the margin.
        """
        best_codes = codes = np.zeros(len(unit_vectors), np.int64)
        rows, total_gaps = np.arange(len(unit_vectors)), np.zeros(len(unit_vectors))
        for codebook in _generate_codebooks(
            unit_vectors.shape[1], self.blocks, self.codewords
        ):
            dot_products = unit_vectors.astype(np.float32) @ codebook
            best_codes = best_codes * self.codewords + dot_products.argmax(1)
            gaps = dot_products.max(1, keepdims=True) - dot_products
            vector_indices, codeword_ids = np.nonzero(gaps <= self.margin)
            counts = np.bincount(vector_indices)
            codeword_ids = codeword_ids[
                ranges(counts_to_bounds(counts)[rows], counts[rows])
            ]
            rows, codes, total_gaps = (
                np.repeat(values, counts[rows]) for values in (rows, codes, total_gaps)
            )
            total_gaps += gaps[rows, codeword_ids]
            within_margin = total_gaps <= self.margin
            rows, codes, total_gaps = (
                rows[within_margin],
                (codes * self.codewords + codeword_ids)[within_margin],
                total_gaps[within_margin],
            )
        return best_codes, pa.ListArray.from_arrays(
            counts_to_bounds(np.bincount(rows)), codes
        )


@lru_cache(maxsize=2)
def _generate_codebooks(
    dimension: int, blocks: int, codewords: int
) -> list[np.ndarray]:
    """Return each block's codewords as columns, scaled so a filter's dot product has variance 1."""
    rng = np.random.default_rng(dimension)
    block_dim = max(16, ceil(dimension / blocks))
    rotation = np.linalg.qr(rng.normal(size=(blocks * block_dim, dimension)))[0]
    codebooks = rng.normal(size=(blocks, block_dim, codewords))
    codebooks *= sqrt(block_dim) / np.linalg.norm(codebooks, axis=1, keepdims=True)
    return [
        np.float32(projection.T @ codebook)
        for projection, codebook in zip(np.split(rotation, blocks), codebooks)
    ]


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, nonzero vectors of equal dimension into rows of a float64 matrix."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
