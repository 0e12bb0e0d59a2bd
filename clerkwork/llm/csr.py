"""Compressed sparse row (CSR) matrices, with the few operations that token alignment needs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from clerkwork.llm.batches import counts_to_bounds, ranges, find_run_bounds


@dataclass(frozen=True)
class CsrMatrix:
    """Row ``i`` has its entries at ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, offsets: np.ndarray) -> CsrMatrix:
        """Build the span-by-element incidence matrix of consecutive spans, from ``offsets[0]``."""
        width = int(offsets[-1] - offsets[0])
        return cls(
            offsets - offsets[0], np.arange(width), np.ones(width, np.int32), width
        )

    @property
    def height(self) -> int:
        return len(self.bounds) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(self.height), np.diff(self.bounds))

    def block(self, start: int, stop: int) -> CsrMatrix:
        """Return the rows from ``start`` (inclusive) to ``stop`` (exclusive)."""
        bounds = self.bounds[start : stop + 1]
        entries = slice(bounds[0], bounds[-1])
        return CsrMatrix(
            bounds - bounds[0], self.columns[entries], self.values[entries], self.width
        )

    def transposed(self) -> CsrMatrix:
        order = self.columns.argsort(kind="stable")
        bounds = counts_to_bounds(np.bincount(self.columns, minlength=self.width))
        return CsrMatrix(bounds, self.rows[order], self.values[order], self.height)

    def term_bounds(self, other: CsrMatrix) -> np.ndarray:
        """Count the terms of ``self @ other`` before each row, without computing the product."""
        return counts_to_bounds(np.diff(other.bounds)[self.columns])[self.bounds]

    def __matmul__(self, other: CsrMatrix) -> CsrMatrix:
        """Multiply two sparse matrices using Gustavson's algorithm (1978).

        Row i of the result is the sum of ``self[i, k]`` times row k of ``other``. All rows are
        expanded at once, and a sort replaces the dense accumulator.
        """
        starts = other.bounds[self.columns]
        counts = other.bounds[self.columns + 1] - starts
        other_indices = ranges(starts, counts)
        flat_indices = (
            np.repeat(self.rows * other.width, counts) + other.columns[other_indices]
        )
        terms = np.repeat(self.values, counts) * other.values[other_indices]
        order = flat_indices.argsort(kind="stable")
        flat_indices = flat_indices[order]
        run_bounds = find_run_bounds(flat_indices)
        rows, columns = np.divmod(flat_indices[run_bounds[:-1]], other.width)
        sums = np.diff(counts_to_bounds(terms[order])[run_bounds])
        return CsrMatrix(
            counts_to_bounds(np.bincount(rows, minlength=self.height)),
            columns,
            sums,
            other.width,
        )
