"""Tokenizers whose tokens decode to the exact input bytes: byte-level BPE and SentencePiece."""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clerkwork.llm.batches import EncodedWords, as_bytes, counts_to_bounds
from clerkwork.llm.tokens import WordCache

CACHE_BYTES = 24 << 20

_SPACE = ord(" ")
# Mask of UTF-8 leading bytes that can never start a whitespace character.
_STARTS_WORD = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file or a SentencePiece model."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        return cls(Path(path).read_bytes(), Path(path).suffix == ".json")


class ByteTokenizer(ABC):
    """Base class for encoding space-prefixed texts. Special tokens are treated as plain text."""

    def __init__(self, token_bytes: list[bytes]):
        self._spellings = token_bytes
        self._cache = WordCache(CACHE_BYTES)
        self.lengths = np.array([len(token) for token in token_bytes])

    @abstractmethod
    def _ids(self, texts: list[str]) -> list[list[int]]: ...

    def encode(self, words: EncodedWords) -> tuple[pa.Array, np.ndarray]:
        """Return each text's ids, packed as ``token_id_dtype``, and whether they round-trip."""
        distinct_word_ids = self._cache.look_up(words.vocabulary, self._packed)
        packed_ids = distinct_word_ids.take(words.codes)
        sizes = pc.binary_length(packed_ids).to_numpy()
        failure_counts = np.diff(counts_to_bounds(sizes == 0)[words.bounds])
        return (
            _cut(packed_ids.buffers()[2] or b"", counts_to_bounds(sizes)[words.bounds]),
            failure_counts == 0,
        )

    def _packed(self, texts: list[bytes]) -> list[bytes]:
        """Encode texts as packed ids. A text that does not round-trip gets no ids."""
        format_char = token_id_dtype(self.lengths).char
        packed_ids = []
        for batch in batched(texts, 256):
            for text, ids in zip(
                batch, self._ids([text.decode(errors="replace") for text in batch])
            ):
                is_lossless = b"".join(map(self._spellings.__getitem__, ids)) == text
                packed_ids.append(
                    pack(f"<{len(ids)}{format_char}", *ids) if is_lossless else b""
                )
        return packed_ids


class ByteLevelBpe(ByteTokenizer):
    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        if "ByteLevel" not in json.dumps(json.loads(tokenizer_json)["decoder"]):
            raise ValueError("a tokenizer in JSON must be a byte-level one")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        # Printable bytes map to themselves; the rest map to code points starting at U+0100.
        non_printable_bytes = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        codepoint_to_byte = dict(enumerate(non_printable_bytes, 0x100))
        added_tokens = tokenizer.get_added_tokens_decoder()
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        token_bytes = [
            (
                token.encode()
                if token_id in added_tokens
                else token.translate(codepoint_to_byte).encode("latin-1")
            )
            for token_id, token in enumerate(tokens)
        ]
        super().__init__(token_bytes)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class SentencePiece(ByteTokenizer):
    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        super().__init__(
            [self._spelling(n) for n in range(self._model.get_piece_size())]
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace("▁", " ").encode()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        """Encode texts without their leading space, which the model adds itself."""
        return self._model.encode([text[1:] for text in texts], num_threads=1)


@lru_cache(maxsize=2)
def load_tokenizer(file: TokenizerFile) -> ByteTokenizer:
    """Load a tokenizer. Each process caches the last two so its tasks share the word caches."""
    return (ByteLevelBpe if file.is_json else SentencePiece)(file.content)


def token_id_dtype(token_lengths: np.ndarray) -> np.dtype:
    """Return the narrowest little-endian id dtype for a vocabulary with these token lengths."""
    return np.dtype("<u2" if len(token_lengths) <= 1 << 16 else "<u4")


def pretokenize(texts: pa.Array, by_word: bool) -> EncodedWords:
    """Prefix each non-null, non-empty text with a space and, if ``by_word``, split it into words.

    Splits occur only before a single space followed by a visible character. Both tokenizer types
    start a new token there, unless their vocabulary has multi-word tokens.
    """
    prefixed = [text and b" " + text for text in as_bytes(texts)]
    content = b"".join(prefixed)
    text_bounds = counts_to_bounds([len(text) for text in prefixed])
    is_boundary = np.zeros(len(content) + 1, bool)
    if by_word and content:
        data = np.frombuffer(content, np.uint8)
        is_boundary[1:-2] = (
            (data[:-2] != _SPACE) & (data[1:-1] == _SPACE) & _STARTS_WORD[data[2:]]
        )
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    encoded = _cut(content, word_bounds).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_bounds.searchsorted(text_bounds),
    )


def _cut(content: bytes | pa.Buffer, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
