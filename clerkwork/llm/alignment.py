"""Align two tokenizations of a corpus, as needed for cross-tokenizer distillation.

Both tokenizations decode to the same bytes. If A and B are their token-byte incidence matrices,
the nonzero entries of A times B transposed are the pairs of overlapping tokens (links). Token
boundaries shared by both split the text into groups, and the product of the two token-group
incidence matrices gives the pairs in the same group. Texts are tokenized once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clerkwork.llm.batches import (
    Batches,
    as_bytes,
    counts_to_bounds,
    find_run_bounds,
    chunk_by_text_bytes,
)
from clerkwork.llm.byte_tokenizers import (
    TokenizerFile,
    token_id_dtype,
    load_tokenizer,
    pretokenize,
)
from clerkwork.llm.csr import CsrMatrix
from clerkwork.operators.scratch import materialize

CHUNK_TEXT_BYTES = 2 << 20
CHUNK_ID_BYTES = 1 << 19
# Target size of one matrix product, in bytes or terms.
PRODUCT_SIZE = 1 << 16
# Maximum number of pair counts to broadcast, at 16 bytes per pair.
MAX_COMMON_PAIRS = 1 << 20

_COUNT_COLUMNS = (
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_group_links",
    "n_best",
    "count_sum",
)

ColumnBatches = Iterator[list[np.ndarray | pa.Array]]


class _Links(NamedTuple):
    a: np.ndarray
    b: np.ndarray


@dataclass(frozen=True)
class _Tokenization:
    """One tokenizer's tokens for a chunk of documents, concatenated."""

    ids: np.ndarray
    offsets: np.ndarray
    """Token boundaries, as byte offsets."""
    documents: np.ndarray
    """Document boundaries, as token offsets."""
    vocabulary: int

    @classmethod
    def of(cls, packed_ids: pa.Array, token_lengths: np.ndarray) -> _Tokenization:
        ids = np.frombuffer(
            b"".join(as_bytes(packed_ids)), token_id_dtype(token_lengths)
        )
        counts = pc.binary_length(packed_ids).to_numpy() // ids.itemsize
        return cls(
            ids.astype(np.int64),
            counts_to_bounds(token_lengths[ids]),
            counts_to_bounds(counts),
            len(token_lengths),
        )

    def owners(self, token_indices: np.ndarray) -> np.ndarray:
        return self.documents.searchsorted(token_indices, "right") - 1


class _Chunk:
    """Both tokenizations of a chunk of documents. Groups never cross document boundaries."""

    def __init__(self, rows: pa.RecordBatch, token_lengths: list[np.ndarray]):
        self.doc_ids = rows["doc_id"]
        self.a, self.b = map(
            _Tokenization.of, (rows["a_ids"], rows["b_ids"]), token_lengths
        )
        b_indices = self.b.offsets.searchsorted(self.a.offsets)
        a_bounds = np.flatnonzero(self.b.offsets[b_indices] == self.a.offsets)
        self.a_groups = CsrMatrix.of_spans(a_bounds)
        self.b_groups = CsrMatrix.of_spans(b_indices[a_bounds])

    def overlap_links(self) -> Iterator[_Links]:
        """Yield overlapping token pairs in batches of groups, as the product is block diagonal."""
        a_bounds = self.a_groups.bounds
        b_bounds = self.b_groups.bounds
        for start, stop in pairwise(
            find_run_bounds(self.a.offsets[a_bounds[:-1]] // PRODUCT_SIZE)
        ):
            a = CsrMatrix.of_spans(self.a.offsets[a_bounds[start] : a_bounds[stop] + 1])
            b = CsrMatrix.of_spans(self.b.offsets[b_bounds[start] : b_bounds[stop] + 1])
            product = a @ b.transposed()
            yield _Links(
                product.rows + a_bounds[start], product.columns + b_bounds[start]
            )

    def group_links(self) -> Iterator[_Links]:
        membership = self.a_groups.transposed()
        term_bounds = membership.term_bounds(self.b_groups)
        for start, stop in pairwise(find_run_bounds(term_bounds[:-1] // PRODUCT_SIZE)):
            product = membership.block(start, stop) @ self.b_groups
            yield _Links(product.rows + start, product.columns)

    def linked_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each overlap link's id pair as one integer key, and per-document link offsets."""
        empty_links = _Links(np.arange(0), np.arange(0))
        a, b = map(np.concatenate, zip(empty_links, *self.overlap_links()))
        return self.a.ids[a] * self.b.vocabulary + self.b.ids[b], a.searchsorted(
            self.a.documents
        )

    def spelled_groups(self) -> pa.Array:
        a_bounds = self.a_groups.bounds
        b_bounds = self.b_groups.bounds
        merged_ids = np.empty(len(self.a.ids) + len(self.b.ids), np.int64)
        merged_ids[self.a_groups.columns + b_bounds[self.a_groups.rows]] = self.a.ids
        merged_ids[self.b_groups.columns + a_bounds[self.b_groups.rows + 1]] = (
            self.b.ids
        )
        doc_bounds = self.a.documents + self.b.documents
        separator_codes = np.zeros(len(merged_ids) + 1, np.int8)
        for code, positions in enumerate(
            [a_bounds[1:] + b_bounds[:-1], a_bounds + b_bounds, doc_bounds], 1
        ):
            separator_codes[positions] = code
        id_strings = _build_id_strings(max(self.a.vocabulary, self.b.vocabulary))
        formatted_ids = id_strings.take(4 * merged_ids + separator_codes[:-1])
        return pc.binary_join(pa.ListArray.from_arrays(doc_bounds, formatted_ids), "")


@cache
def _build_id_strings(count: int) -> pa.Array:
    """Build a lookup table of every id formatted with each of the four separator prefixes.

    In order, they apply after another id, to a group's first B id, to a group's first A id, and
    at the start of a document.
    """
    return pa.array(
        [f"{separator}{n}" for n in range(count) for separator in (",", "|", ";", "")]
    )


@dataclass(frozen=True)
class Alignment:
    tokens: DataFrame
    """One materialized row per document: doc_id, a_ids and b_ids (packed as ``token_id_dtype``)."""
    lengths: Broadcast
    """The byte length of each token, for both vocabularies."""

    def links(self, shared_group: bool = False) -> DataFrame:
        """Return overlapping token pairs, or with ``shared_group`` all pairs in the same group.

        Each row has doc_id, a_position and b_position (token indices within the document), a_id,
        b_id and ``shared_bytes``.
        """

        def build_link_columns(chunk: _Chunk) -> ColumnBatches:
            for links in chunk.group_links() if shared_group else chunk.overlap_links():
                sides, doc_indices = list(
                    zip((chunk.a, chunk.b), links)
                ), chunk.a.owners(links.a)
                overlap_start = np.maximum(
                    *(side.offsets[indices] for side, indices in sides)
                )
                overlap_end = np.minimum(
                    *(side.offsets[indices + 1] for side, indices in sides)
                )
                yield [
                    chunk.doc_ids.take(doc_indices),
                    *(indices - side.documents[doc_indices] for side, indices in sides),
                    *(side.ids[indices] for side, indices in sides),
                    np.maximum(overlap_end - overlap_start, 0),
                ]

        column_names = (
            "doc_id",
            "a_position",
            "b_position",
            "a_id",
            "b_id",
            "shared_bytes",
        )
        return self._map(build_link_columns, dict.fromkeys(column_names, "long"))

    def groups(self) -> DataFrame:
        """Return the shortest spans that both tokenizers cover with whole tokens.

        The log probabilities of two models can be summed and compared over such a span. Each row
        has doc_id, first_byte and n_bytes (within the space-prefixed text), the a_position and
        b_position of its first tokens, and a_ids and b_ids. Documents without tokens yield no rows.
        """

        def build_group_columns(chunk: _Chunk) -> ColumnBatches:
            a, a_bounds = chunk.a, chunk.a_groups.bounds
            sides = [(a, a_bounds), (chunk.b, chunk.b_groups.bounds)]
            doc_indices = a.owners(a_bounds[:-1])
            offsets = a.offsets[a_bounds]
            yield [
                chunk.doc_ids.take(doc_indices),
                offsets[:-1] - a.offsets[a.documents[doc_indices]],
                np.diff(offsets),
                *(bounds[:-1] - side.documents[doc_indices] for side, bounds in sides),
                *(pa.ListArray.from_arrays(bounds, side.ids) for side, bounds in sides),
            ]

        position_cols = ("doc_id", "first_byte", "n_bytes", "a_position", "b_position")
        id_schema = dict.fromkeys(("a_ids", "b_ids"), "array<long>")
        return self._map(
            build_group_columns, dict.fromkeys(position_cols, "long") | id_schema
        )

    def pair_counts(self) -> DataFrame:
        """Count the ``documents`` in which each (a_id, b_id) pair overlaps.

        ``best`` flags the most frequent pairs for each a_id, including ties. These form a mapping
        from one vocabulary to the other.
        """

        def count_pairs(chunk: _Chunk) -> ColumnBatches:
            pairs, bounds = chunk.linked_pairs()
            num_docs = len(chunk.doc_ids)
            pair_doc_keys = np.sort(
                pairs * num_docs + np.repeat(np.arange(num_docs), np.diff(bounds))
            )
            deduplicated_pairs = (
                pair_doc_keys[find_run_bounds(pair_doc_keys)[:-1]] // num_docs
            )
            run_bounds = find_run_bounds(deduplicated_pairs)
            yield [
                *np.divmod(deduplicated_pairs[run_bounds[:-1]], chunk.b.vocabulary),
                np.diff(run_bounds),
            ]

        partial_counts_df = self._map(
            count_pairs, dict.fromkeys(("a_id", "b_id", "documents"), "long")
        )
        counts_df = partial_counts_df.groupBy("a_id", "b_id").agg(
            F.sum("documents").alias("documents")
        )
        # Each window partition is bounded by the size of the other vocabulary.
        max_count = F.max("documents").over(Window.partitionBy("a_id"))
        return counts_df.withColumn("best", F.col("documents") == max_count)

    def summaries(self, max_common_pairs: int = MAX_COMMON_PAIRS) -> DataFrame:
        """Return one row per document, including the corpus-wide frequency of its links.

        n_a, n_b, n_groups, n_links and n_group_links are counts. Over the overlap links, n_best
        counts the ``best`` pairs and count_sum sums the ``pair_counts``. ``groups`` serializes the
        ids as ``a1,a2|b1;a3|b2,b3`` and is empty for a document without tokens.

        Counts are broadcast for at most ``max_common_pairs`` pairs. The remaining pairs are
        joined; because they are rare, that join has no hot keys.
        """
        b_vocab_size = len(self.lengths.value[1])
        counts_df = materialize(self.pair_counts()).selectExpr(
            f"a_id * {b_vocab_size} + b_id AS pair", "documents", "best"
        )
        num_pairs, total_count = counts_df.agg(F.count("*"), F.sum("documents")).first()
        can_broadcast_all = num_pairs <= max_common_pairs
        common_df = (
            counts_df
            if can_broadcast_all
            else counts_df.where(f"documents > {total_count // max_common_pairs}")
        )
        lookup_table = (
            common_df.selectExpr("pair", "2 * documents + int(best)")
            .toArrow()
            .sort_by("pair")
        )
        lookup_broadcast = counts_df.sparkSession.sparkContext.broadcast(
            [c.to_numpy() for c in lookup_table.columns]
        )

        schema = dict.fromkeys(("doc_id", *_COUNT_COLUMNS), "long") | {
            "groups": "string"
        }
        if can_broadcast_all:
            return self._map(partial(_summarize_chunk, lookup_broadcast), schema)
        rare_stats_df = (
            self._map(
                partial(_extract_rare_pairs, lookup_broadcast),
                {"pairs": "array<long>"},
                "row",
            )
            .select("row", F.explode("pairs").alias("pair"))
            .join(counts_df, "pair")
            .groupBy("row")
            .agg(
                F.count_if("best").alias("rare_best"),
                F.sum("documents").alias("rare_sum"),
            )
        )
        with_rare_stats = replace(
            self, tokens=self.tokens.join(rare_stats_df, "row", "left")
        )
        return (
            with_rare_stats._map(
                partial(_summarize_chunk, lookup_broadcast),
                schema,
                "rare_best",
                "rare_sum",
            )
            .withColumn("n_best", F.expr("n_best + nvl(rare_best, 0)"))
            .withColumn("count_sum", F.expr("count_sum + nvl(rare_sum, 0)"))
            .select(*schema)
        )

    def _map(
        self,
        rows: Callable[[_Chunk], ColumnBatches],
        schema: dict,
        *passthrough_cols: str,
    ) -> DataFrame:
        """Apply ``rows`` to each chunk and append the long-typed ``passthrough_cols``."""
        schema, token_lengths = (
            schema | dict.fromkeys(passthrough_cols, "long"),
            self.lengths,
        )

        def map_batches(batches: Batches) -> Batches:
            for batch in batches:
                starts = counts_to_bounds(pc.binary_length(batch["a_ids"]).to_numpy())[
                    :-1
                ]
                for start, stop in pairwise(find_run_bounds(starts // CHUNK_ID_BYTES)):
                    batch_slice = batch.slice(start, stop - start)
                    for columns in rows(_Chunk(batch_slice, token_lengths.value)):
                        yield pa.record_batch(
                            [*columns, *batch_slice.select(passthrough_cols).columns],
                            list(schema),
                        )

        return self.tokens.mapInArrow(
            map_batches, ", ".join(map(" ".join, schema.items()))
        )


def _find_pair_indices(pairs: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Return the index of each pair in the sorted ``known`` array, or -1 if it is missing."""
    if not len(known):
        return np.full(len(pairs), -1)
    encoded = pa.array(pairs).dictionary_encode()
    distinct_pairs = encoded.dictionary.to_numpy()
    indices = known.searchsorted(distinct_pairs).clip(max=len(known) - 1)
    return np.where(known[indices] == distinct_pairs, indices, -1)[
        encoded.indices.to_numpy()
    ]


def _extract_rare_pairs(known: Broadcast, chunk: _Chunk) -> ColumnBatches:
    pairs, bounds = chunk.linked_pairs()
    is_rare = _find_pair_indices(pairs, known.value[0]) < 0
    yield [pa.ListArray.from_arrays(counts_to_bounds(is_rare)[bounds], pairs[is_rare])]


def _summarize_chunk(known: Broadcast, chunk: _Chunk) -> ColumnBatches:
    (pairs, link_bounds), (known_pairs, counts_and_flags) = (
        chunk.linked_pairs(),
        known.value,
    )
    indices = _find_pair_indices(pairs, known_pairs)
    packed_stats = np.zeros(len(pairs), np.int64)
    packed_stats[indices >= 0] = counts_and_flags[indices[indices >= 0]]
    cumulative_counts = [
        chunk.a.documents,
        chunk.b.documents,
        chunk.a_groups.bounds.searchsorted(chunk.a.documents),
        link_bounds,
        chunk.a_groups.transposed().term_bounds(chunk.b_groups)[chunk.a.documents],
        counts_to_bounds(packed_stats & 1)[link_bounds],
        counts_to_bounds(packed_stats >> 1)[link_bounds],
    ]
    yield [chunk.doc_ids, *map(np.diff, cumulative_counts), chunk.spelled_groups()]


def align_tokenizers(
    docs_df: DataFrame, a_path: str, b_path: str, by_word: bool = False
) -> Alignment:
    """Tokenize each space-prefixed text with two tokenizers and materialize the ids.

    Each path points to a byte-level BPE in ``tokenizers`` JSON format or a SentencePiece model.
    With ``by_word``, each word is encoded once and cached. This is several times faster and gives
    the same ids unless a vocabulary has multi-word tokens.

    A text gets no tokens if it is null or empty, or if it does not round-trip through both
    tokenizers. Very long texts are aligned in full, using matrix products of bounded size. Every
    row is treated as a document, including duplicates and rows without an id. Other columns are
    ignored, and empty input gives empty results.
    """
    sc = docs_df.sparkSession.sparkContext
    tokenizer_files = sc.broadcast(
        [TokenizerFile.read(path) for path in (a_path, b_path)]
    )

    def tokenize_batches(batches: Batches) -> Batches:
        tokenizers = [load_tokenizer(file) for file in tokenizer_files.value]
        for chunk in chunk_by_text_bytes(batches, CHUNK_TEXT_BYTES):
            words = pretokenize(chunk["text"], by_word)
            packed_ids, is_lossless = zip(
                *(tokenizer.encode(words) for tokenizer in tokenizers)
            )
            valid_ids = (
                pc.if_else(is_lossless[0] & is_lossless[1], ids.cast(pa.binary()), b"")
                for ids in packed_ids
            )
            yield pa.record_batch(
                [chunk["doc_id"], *valid_ids], ["doc_id", "a_ids", "b_ids"]
            )

    token_lengths = sc.broadcast(
        [load_tokenizer(file).lengths for file in tokenizer_files.value]
    )
    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text")
    tokens_df = texts_df.mapInArrow(
        tokenize_batches, "doc_id long, a_ids binary, b_ids binary"
    )
    indexed_df = tokens_df.withColumn("row", F.monotonically_increasing_id())
    return Alignment(materialize(indexed_df), token_lengths)
