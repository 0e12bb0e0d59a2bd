"""Task-local operations on word shingle sets: bottom-k MinHash sketches and exact overlaps."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import floor, sqrt

import numpy as np
import pyarrow as pa

from clerkwork.llm.batches import (
    EncodedWords,
    counts_to_bounds,
    hash_texts,
    combine_hashes,
    ranges,
    find_run_bounds,
)

# Number of standard deviations by which a sketch's estimate may fall below the threshold.
MARGIN_STD_DEVS = 6
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class JaccardSimilarity:
    """A Jaccard similarity threshold of ``percent`` over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 96

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError("sizes must be positive and percent from 1 to 100")

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the hashes of each text's distinct shingles in ascending order."""
        words = EncodedWords.of(texts, lower=True)
        counts, columns = self._shingles(words)
        word_hashes = np.append(hash_texts(words.vocabulary), np.uint64(0))
        hashes = combine_hashes(word_hashes[codes] for codes in columns)
        for start, stop in pairwise(counts_to_bounds(counts)):
            sorted_hashes = np.sort(hashes[start:stop])
            # Truncate to 48 bits to speed up the shuffle; a collision only adds a candidate.
            yield sorted_hashes[find_run_bounds(sorted_hashes)[:-1]] >> 16

    def sketches(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's distinct shingle count and its ``sketch_size`` smallest hashes."""
        return (
            (len(hashes), hashes[: self.sketch_size].copy())
            for hashes in self.hashed_sets(texts)
        )

    def with_likely_partner(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the sketches that pass the size and union filters with another sketch.

        The batch must be bounded in size and have the columns ``sketch``, ``n_shingles``,
        ``needed`` (minimum sketch overlap), ``shareable`` (maximum number of shared shingles) and
        ``component``. Pairs within the same component are skipped.
        """
        sizes, min_overlap, shareable, component = (
            batch[name].to_numpy()
            for name in ("n_shingles", "needed", "shareable", "component")
        )
        max_shared = np.minimum.outer(shareable, shareable)
        is_candidate = 100 * max_shared >= self.percent * (
            np.add.outer(sizes, sizes) - max_shared
        )
        is_candidate &= np.not_equal.outer(component, component)
        ranks = _rank_shared_values(batch["sketch"])
        has_match = np.zeros(len(batch), bool)
        for row in np.flatnonzero(is_candidate.any(1)):
            if not has_match[row]:
                candidates = np.flatnonzero(is_candidate[row])
                columns = np.flatnonzero(ranks[row])
                candidate_ranks = ranks[np.ix_(candidates, columns)]
                union_ranks = (
                    candidate_ranks
                    + ranks[row, columns]
                    - (candidate_ranks > 0).cumsum(1)
                )
                overlap = (
                    (candidate_ranks > 0) & (union_ranks <= self.sketch_size)
                ).sum(1)
                matches = candidates[
                    overlap >= np.maximum(min_overlap[candidates], min_overlap[row])
                ]
                has_match[matches], has_match[row] = True, len(matches) > 0
        return has_match

    def least_agreement(self, num_shingles: int) -> int:
        """Return the minimum union-sketch overlap between a set of this size and any similar set.

        The union's sketch is a sample of the union without replacement. If it covers the whole
        union, the bound always holds. Otherwise the false negative rate is below one in ten
        million for pairs exactly at the threshold.
        """
        threshold = self.percent / 100
        k = self.sketch_size
        exact_bound = -(-num_shingles * self.percent // 100)
        max_union = num_shingles * 100 // self.percent
        if max_union <= k:
            return exact_bound
        variance = k * threshold * (1 - threshold) * (max_union - k) / (max_union - 1)
        return max(
            1, min(exact_bound, floor(k * threshold - MARGIN_STD_DEVS * sqrt(variance)))
        )

    def links(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of similar texts in a bounded batch, using exact comparison."""
        words = EncodedWords.of(texts, lower=True)
        counts, columns = self._shingles(words)
        shingle_ids = next(columns).astype(np.int64)
        for codes in columns:
            encoded = pa.array(shingle_ids << 32 | codes).dictionary_encode()
            shingle_ids = encoded.indices.to_numpy().astype(np.int64)
        postings = np.sort(
            shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), counts)
        )
        shingle_ids, text_indices = np.divmod(
            postings[find_run_bounds(postings)[:-1]], len(texts)
        )
        sizes = np.bincount(text_indices, minlength=len(texts))
        overlap = _count_co_occurrences(shingle_ids, text_indices, len(texts))
        is_similar = 100 * overlap >= self.percent * (sizes[:, None] + sizes - overlap)
        return np.nonzero(np.triu(is_similar & (overlap > 0), 1))

    def _shingles(self, words: EncodedWords) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return each text's shingle count and one array of word codes per shingle position.

        A text shorter than a shingle gets a single shingle, padded with an out-of-vocabulary code.
        """
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        starts = ranges(words.bounds[:-1], counts)
        ends = np.repeat(words.bounds[1:], counts)
        codes = np.append(words.codes, np.int32(len(words.vocabulary)))
        positions = (starts + offset for offset in range(self.shingle_words))
        return counts, (
            codes[np.where(position < ends, position, -1)] for position in positions
        )


def _rank_shared_values(sketches: pa.Array) -> np.ndarray:
    """Return a matrix of each shared value's 1-based rank in each sketch, or 0 if absent.

    Rows are sketches. Columns are the values found in more than one sketch, in ascending order.
    """
    lengths = sketches.value_lengths().to_numpy()
    _, inverse, counts = np.unique(
        sketches.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    columns = np.cumsum(counts > 1)[inverse] - 1
    ranks = np.zeros((len(sketches), np.count_nonzero(counts > 1)), np.int32)
    rows = np.repeat(np.arange(len(sketches)), lengths)
    ranks[rows[is_shared], columns[is_shared]] = ranges(1, lengths)[is_shared]
    return ranks


def _count_co_occurrences(
    sorted_ids: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the ids shared by each pair of texts by multiplying incidence matrices."""
    doc_freqs = np.diff(find_run_bounds(sorted_ids))
    text_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    batch_ids, columns = np.divmod(
        np.repeat(np.arange(len(doc_freqs)), doc_freqs), _COLUMN_BATCH_SIZE
    )
    overlap = np.zeros((num_texts, num_texts), np.int64)
    for start, stop in pairwise(find_run_bounds(batch_ids)):
        batch_texts, rows = np.unique(text_indices[start:stop], return_inverse=True)
        incidence = np.zeros((len(batch_texts), columns[stop - 1] + 1), np.float32)
        incidence[rows, columns[start:stop]] = 1
        overlap[np.ix_(batch_texts, batch_texts)] += (incidence @ incidence.T).astype(
            np.int64
        )
    return overlap
