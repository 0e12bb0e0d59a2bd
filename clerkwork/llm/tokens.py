"""Encode texts as token ids within a Spark task, using the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import batched, pairwise
from struct import pack
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clerkwork.llm.batches import EncodedWords, as_bytes, counts_to_bounds

ID = np.dtype("<u4")
MAX_CACHE_BYTES = 40 << 20
IDLE_TIMEOUT_SECONDS = 15


class WordCache:
    """Cache of packed token ids per word, limited to ``max_bytes``.

    Entries are never evicted, since the first words seen tend to include the frequent ones.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())

    def look_up(
        self, words: pa.Array, encode: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Return the packed token ids of distinct ``words``, calling ``encode`` on cache misses."""
        words = words.cast(pa.large_binary())
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, pa.array(encode(as_bytes(misses)), self._ids.type)]
        )
        if ids.nbytes + self._words.nbytes + misses.nbytes <= self._max_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)


class Encoder:
    """Encodes whole texts without special tokens, truncation or padding.

    With ``by_word``, each word is encoded once and cached, which is several times faster. This
    produces the same ids only if the tokenizer discards whitespace and never uses context across
    word boundaries.
    """

    def __init__(self, definition: str, by_word: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._cache = WordCache(MAX_CACHE_BYTES)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self._by_word:
            return [np.frombuffer(ids, ID) for ids in self._packed(as_bytes(texts))]
        words = EncodedWords.of(texts)
        packed_ids = self._cache.look_up(words.vocabulary, self._packed).take(
            words.codes
        )
        bounds = (
            counts_to_bounds(pc.binary_length(packed_ids).to_numpy())[words.bounds]
            // ID.itemsize
        )
        ids = np.frombuffer(packed_ids.buffers()[2] or b"", ID, bounds[-1])
        return [ids[start:stop] for start, stop in pairwise(bounds)]

    def _packed(self, texts: list[bytes]) -> list[bytes]:
        encode_batch = self._tokenizer.encode_batch_fast
        return [
            pack(f"<{len(encoding)}I", *encoding.ids)
            for batch in batched((text.decode(errors="replace") for text in texts), 256)
            for encoding in encode_batch(batch, add_special_tokens=False)
        ]


_get_encoder = lru_cache(maxsize=1)(Encoder)
_expiry_timers: list[Timer] = []


@contextmanager
def shared_encoder(definition: str, by_word: bool) -> Iterator[Encoder]:
    """Yield this worker process's encoder, reused across tasks until the idle timeout expires."""
    while _expiry_timers:
        _expiry_timers.pop().cancel()
    try:
        yield _get_encoder(definition, by_word)
    finally:
        _expiry_timers.append(timer := Timer(IDLE_TIMEOUT_SECONDS, _release_encoder))
        timer.daemon = True
        timer.start()


def _release_encoder() -> None:
    _get_encoder.cache_clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
