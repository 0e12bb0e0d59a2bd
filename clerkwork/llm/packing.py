"""Pack tokenized documents into fixed-length training sequences.

Documents are hash-partitioned into pools. This mixes sources and lengths and makes the result
independent of the input partitioning, so a retried task produces the same sequences.
Each document first fills as many full sequences as it can. The remainders in a pool are then
bin-packed with the differencing method, and are only split if large gaps are left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.batches import Batches, chunk_by_text_bytes
from clerkwork.llm.differencing import fit
from clerkwork.llm.frames import map_rows
from clerkwork.llm.tokens import ID, shared_encoder

POOL_DOCUMENTS = 2048
DOCUMENTS_PER_TASK = 32_768
MIN_GAP = 32

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 2048,
    by_word: bool = False,
    pool_documents: int = POOL_DOCUMENTS,
    min_gap: int = MIN_GAP,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    The output columns are doc_id, start, length, doc_tokens, sequence_id, offset and ids.

    Each document is encoded as its token ids followed by ``end_id``, and every token belongs to
    exactly one piece. ``start`` is the piece's position in its document and ``offset`` its position
    in its sequence. Sequences are contiguous and hold at most ``capacity`` tokens. ``ids`` stores
    the token ids as little-endian 32-bit integers. Sequence ids are unique but not consecutive.
    See ``tokens.Encoder`` for ``by_word``.

    A null or empty text encodes to just ``end_id``, and a very long one spans several sequences.
    Ties between remainders of equal length are broken by a hash of id and text. Every row is
    packed, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces empty output.
    """
    if min(capacity, pool_documents, min_gap) < 1:
        raise ValueError("capacity, pool_documents and min_gap must be positive")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    num_pools = max(1, ceil(docs.count() / pool_documents))

    def tokenize(batches: Batches) -> Iterator[tuple[int, _Piece]]:
        end_token = np.array([end_id], ID)
        with shared_encoder(tokenizer_json.value, by_word) as encoder:
            for chunk in chunk_by_text_bytes(batches):
                keys = zip(chunk["pool"].to_pylist(), chunk["doc_id"].to_pylist())
                for (pool, doc_id), ids in zip(keys, encoder.encode(chunk["text"])):
                    yield pool, _Piece(
                        doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token])
                    )

    def pack_partition(batches: Batches) -> Iterator[tuple]:
        for pool, pool_docs in groupby(tokenize(batches), itemgetter(0)):
            sequences = _pack_sequences(
                map(itemgetter(1), pool_docs), capacity, 2 * pool_documents, min_gap
            )
            for sequence_id, pieces in enumerate(sequences, pool << 32):
                offset = 0
                for doc_id, doc_tokens, start, ids in pieces:
                    yield doc_id, start, len(
                        ids
                    ), doc_tokens, sequence_id, offset, ids.tobytes()
                    offset += len(ids)

    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        min(num_pools, shuffle_partitions),
        ceil(num_pools * pool_documents / DOCUMENTS_PER_TASK),
    )
    hashed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("lot"))
    pooled = hashed.withColumn("pool", F.pmod("lot", F.lit(num_pools))).repartition(
        num_tasks, "pool"
    )
    return map_rows(
        pooled.sortWithinPartitions("pool", "lot", "doc_id"),
        pack_partition,
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence: sequence_id, piece ``lengths`` and ``ids``.

    The ids are padded to ``capacity``, unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    num_tokens = F.sum("length")
    pad_length = (
        F.when(F.bit_count(num_tokens) == 1, 0)
        .otherwise(capacity - num_tokens)
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(np.array(pad_id, ID).tobytes().hex()), pad_length))
    token_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return pieces.groupBy("sequence_id").agg(
        sorted_pieces["length"].alias("lengths"),
        F.concat(token_ids, padding).alias("ids"),
    )


def _pack_sequences(
    documents: Iterable[_Piece], capacity: int, max_buffered: int, min_gap: int
) -> Iterator[list[_Piece]]:
    remainders: list[_Piece] = []
    for remainder in documents:
        while len(remainder.ids) >= capacity:
            full_piece, remainder = remainder.cut(capacity)
            yield [full_piece]
        if len(remainder.ids):
            remainders.append(remainder._replace(ids=remainder.ids.copy()))
        if len(remainders) == max_buffered:
            yield from _pack_windows(remainders, capacity, min_gap)
            remainders = []
    yield from _pack_windows(remainders, capacity, min_gap)


def _pack_windows(
    pieces: list[_Piece], capacity: int, min_gap: int
) -> list[list[_Piece]]:
    """Bin-pack the pieces, then redistribute the emptiest windows into gaps in the others.

    Only gaps of at least ``min_gap`` tokens are filled.
    """
    bins = fit([len(piece.ids) for piece in pieces], capacity)
    windows = [[pieces[i] for i in indices] for _, indices in bins]
    gaps = [capacity - load if capacity - load >= min_gap else 0 for load, _ in bins]
    free_space, pending = sum(gaps), []
    while (
        windows
        and (required_space := gaps[-1] + bins[len(windows) - 1][0]) <= free_space
    ):
        free_space -= required_space
        gaps.pop()
        pending += windows.pop()
    for window, gap in zip(reversed(windows), reversed(gaps)):
        while pending and gap:
            piece, remainder = pending.pop().cut(gap)
            window.append(piece)
            gap -= len(piece.ids)
            if len(remainder.ids):
                pending.append(remainder)
    return windows
