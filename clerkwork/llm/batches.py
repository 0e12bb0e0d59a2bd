"""Arrow and NumPy helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def chunk_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Slices of the batches with at most ``max_bytes`` of ``text``, plus one row's."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for start, stop in pairwise(
            find_run_bounds((np.cumsum(sizes) - sizes) // max_bytes)
        ):
            yield batch.slice(start, stop - start)
        # Workers are reused, and Arrow would hold on to the memory of their largest task.
        pa.default_memory_pool().release_unused()


def runs(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """The consecutive rows with equal values of integer columns. They must fit into memory."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise(find_run_bounds(*columns)):
            previous = current
            current = [column[start] for column in columns]
            if held and current != previous:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.concat_batches(held)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows as tuples, converted a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    for some in batched(rows, 1024):
        yield pa.record_batch(list(zip(*some)), schema=schema)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by where the last one ends."""
    starts = np.ones(len(columns[0]) + 1, bool)
    starts[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(starts)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges from each start with its count, one after the other."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def find_component_roots(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` nodes, the smallest one that the links connect it with."""
    root = np.arange(count)
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((above := root[root]) != root).any():
            root = above
    return root


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 of each text, valid or not. Null is empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts)
    )


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine columns of 64-bit hashes row by row, in a way that depends on their order."""
    columns = iter(columns)
    state = next(columns).copy()
    for column in columns:
        state *= np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
        state += column
    # The output function of SplitMix64 (Steele et al., 2014).
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(factor)
    return (state ^ (state >> np.uint64(31))).view(np.int64)


@dataclass(frozen=True)
class EncodedWords:
    """Texts split at ASCII white space. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> EncodedWords:
        """``lower`` affects A-Z only. A null text has no words."""
        texts = texts.fill_null("")
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        words = split.flatten()
        bounds = split.offsets.to_numpy().astype(np.int64)
        empty = pc.binary_length(words).to_numpy() == 0
        if empty.any():
            words = words.filter(~empty)
            bounds -= np.flatnonzero(empty).searchsorted(bounds)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_texts(self.vocabulary)[self.codes]

    def joined(self, positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The words at the positions as texts of so many words each, with single spaces."""
        words = self.vocabulary.cast(pa.string()).take(self.codes[positions])
        return pc.binary_join(
            pa.ListArray.from_arrays(counts_to_bounds(counts), words), " "
        )
