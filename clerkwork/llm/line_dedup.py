"""Remove boilerplate lines repeated across documents, such as notices, signatures and licences.

Most lines are unique, and two Bloom filters are used to skip them. Every line sets its bits in
``once``; bits that were already set are also set in ``twice``. A repeated line therefore always
matches ``twice``. Only matching lines are shuffled, and they are compared by text, not by hash.

The filters are blocked: a line's four bits fall in one 64-bit word, so they can be built as a table
of words that scales with the corpus. Only ``twice`` is broadcast, folded to at most
``max_filter_bytes``. False positives increase the shuffle size but do not affect the result.
"""

from __future__ import annotations

from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.batches import (
    Batches,
    hash_texts,
    find_run_bounds,
    chunk_by_text_bytes,
)
from clerkwork.llm.frames import (
    join_to_documents,
    materialize_for_join,
    preserve_extra_columns,
    with_text_hash,
)
from clerkwork.operators.rows import with_columns_once
from clerkwork.operators.scratch import materialize, materialize_with_count

MAX_FILTER_BYTES = 64 << 20
LINES_PER_WORD = 4

_LANE_SHIFTS = (0, 16, 32, 48)
_FILTER_WORD_SCHEMA = "word_no long, once long, twice long"


@preserve_extra_columns("doc_id", "text")
def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove repeated lines from ``text``, adding ``n_lines`` (before removal) and ``n_dropped``.

    Lines are compared by a normalized key: ASCII whitespace is trimmed and A-Z is lowercased. If a
    key has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents,
    its lines are removed from all but the document with the smallest (``keep="first"``) or largest
    id.

    A null or empty text counts as one empty line and is unchanged. Rows with the same id count as
    one document, and all are returned. A row with a null id is cleaned, but does not count towards
    ``min_documents`` and is never chosen to retain a repeated line. Long texts and lines are not
    truncated. Other columns pass through, and empty input gives an empty result.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least two documents")
    keep_agg = {"first": F.min, "last": F.max}[keep]
    texts = with_text_hash(docs)
    candidates = materialize(_find_candidate_lines(texts, min_chars, max_filter_bytes))
    repeated_keys = (
        candidates.groupBy("key")
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            keep_agg("doc_id").alias("keeper"),
        )
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )
    lines_to_drop = (
        candidates.join(materialize_for_join(repeated_keys), "key")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    lines = F.col("lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
    )
    cleaned_text = F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")
    output_columns = {
        "text": F.when(F.isnull("dropped"), F.col("text")).otherwise(cleaned_text),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.zeroifnull(F.array_size("dropped")).cast("long"),
    }
    split_docs = with_columns_once(
        join_to_documents(docs, lines_to_drop),
        lines=F.split(F.nvl("text", F.lit("")), "\n"),
    )
    return split_docs.withColumns(output_columns).drop("lines", "dropped")


def _find_candidate_lines(
    texts: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return doc_id, text_hash, line_no and key for lines that may also occur in another row."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        _build_duplicate_filter(texts, min_chars, max_filter_bytes)
    )

    def probe_filter(batches: Batches) -> Batches:
        bloom_filter = broadcast_filter.value
        for chunk in chunk_by_text_bytes(batches):
            row_indices, line_indices, keys = _keys(chunk["text"], min_chars)
            word_indices, bitmasks = _place(
                hash_texts(keys).view(np.int64), len(bloom_filter)
            )
            is_candidate = (bloom_filter[word_indices] & bitmasks) == bitmasks
            candidates = chunk.drop_columns("text").take(row_indices[is_candidate])
            candidates = candidates.append_column(
                "line_no", pa.array(line_indices[is_candidate], pa.int32())
            )
            yield candidates.append_column("key", keys.filter(is_candidate))

    schema = texts.drop("text").schema.add("line_no", "integer").add("key", "string")
    return texts.mapInArrow(probe_filter, schema)


def _build_duplicate_filter(
    texts: DataFrame, min_chars: int, max_bytes: int
) -> np.ndarray:
    """Build the ``twice`` Bloom filter as an array of 64-bit words, sized to a power of two."""

    def hash_lines(batches: Batches) -> Batches:
        for chunk in chunk_by_text_bytes(batches):
            row_indices, _, keys = _keys(chunk["text"], min_chars)
            hashes = hash_texts(keys).view(np.int64)
            hashes = hashes[np.lexsort((hashes, row_indices))]
            yield pa.record_batch(
                {"hash": hashes[find_run_bounds(row_indices, hashes)[:-1]]}
            )

    hashes, num_lines = materialize_with_count(
        texts.select("text").mapInArrow(hash_lines, "hash long")
    )
    num_words = _next_power_of_two(num_lines // LINES_PER_WORD)

    def build_partial_filters(batches: Batches) -> Batches:
        for batch in batches:
            word_indices, bitmasks = _place(batch["hash"].to_numpy(), num_words)
            yield _merge_filter_words(
                pa.record_batch(
                    {"word_no": word_indices, "once": bitmasks, "twice": bitmasks * 0}
                )
            )

    def merge_sorted(batches: Batches) -> Batches:
        carryover = []
        for batch in batches:
            words = _merge_filter_words(pa.concat_batches([*carryover, batch]))
            carryover = [words[-1:]]
            yield words[:-1]
        yield from carryover

    partial_words = hashes.mapInArrow(
        build_partial_filters, _FILTER_WORD_SCHEMA
    ).repartition("word_no")
    merged_words = partial_words.sortWithinPartitions("word_no").mapInArrow(
        merge_sorted, _FILTER_WORD_SCHEMA
    )
    all_lanes_nonzero = " AND ".join(
        f"(shiftright(twice, {shift}) & 65535) <> 0" for shift in _LANE_SHIFTS
    )
    matchable_words, num_matchable = materialize_with_count(
        merged_words.where(all_lanes_nonzero).drop("once")
    )
    folded_filter = np.zeros(
        min(num_words, _next_power_of_two(min(num_matchable // 2, max_bytes // 16))),
        np.int64,
    )
    words = (
        matchable_words.groupBy(F.col("word_no") % len(folded_filter))
        .agg(F.bit_or("twice"))
        .toArrow()
    )
    folded_filter[words[0].to_numpy()] = words[1].to_numpy()
    return folded_filter


def _keys(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, line index and normalized key of each line that meets ``min_chars``."""
    lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    key_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    row_indices = pc.list_parent_indices(lines).to_numpy()[key_indices]
    return (
        row_indices,
        key_indices - lines.offsets.to_numpy()[row_indices],
        keys.take(key_indices),
    )


def _place(hashes: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index in the filter and a bitmask with one bit per 16-bit lane."""
    lane_bits = [
        1 << (shift + ((hashes >> (48 + shift // 4)) & 15)) for shift in _LANE_SHIFTS
    ]
    return hashes & (num_words - 1), np.bitwise_or.reduce(lane_bits)


def _merge_filter_words(words: pa.RecordBatch) -> pa.RecordBatch:
    """Merge filter words by index, adding to ``twice`` any bit set in more than one ``once``."""
    word_indices, inverse = np.unique(words["word_no"].to_numpy(), return_inverse=True)
    input_once = words["once"].to_numpy()
    once, twice = np.zeros((2, len(word_indices)), np.int64)
    np.bitwise_or.at(once, inverse, input_once)
    np.bitwise_or.at(twice, inverse, words["twice"].to_numpy())
    for bit in 1 << np.arange(64):
        twice[
            np.bincount(inverse[(input_once & bit) != 0], minlength=len(twice)) > 1
        ] |= bit
    return pa.record_batch([word_indices, once, twice], schema=words.schema)


def _next_power_of_two(n: int) -> int:
    """Return the smallest power of two strictly greater than ``n``."""
    return 1 << n.bit_length()
