"""Remove long word spans that also occur in an earlier document, using suffix automata.

The corpus is matched against itself, and streaming all of it through every shard's automaton would
be quadratic. Seeds are therefore used to route each passage to only the relevant shards:

1. A window's seed is its minimizer (the smallest k-gram hash), so equal windows have equal seeds.
2. When a seed occurs in several documents, the first document's passage becomes reference text for
   a shard. Passages from later documents are streamed through that shard's suffix automaton, whose
   matching statistics give the maximal repeated spans.
3. A window that shares a seed with the first document but does not match it may still occur in
   another one. These few windows go through a second pass, seeded by the hash of the whole window.

Regardless of input size, the automata of the hottest shards are broadcast, up to a fixed word
limit, so their passages are matched without a shuffle. The remaining passages are shuffled to
their shard, whose reference text is replicated across as many tasks as the load requires.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.batches import (
    Batches,
    EncodedWords,
    as_bytes,
    combine_hashes,
    ranges,
    batches_to_rows,
    find_run_bounds,
    chunk_by_text_bytes,
)
from clerkwork.llm.frames import (
    join_to_documents,
    broadcast_if_fits,
    by_key,
    materialize_for_join,
    preserve_extra_columns,
    with_text_hash,
    map_rows,
)
from clerkwork.llm.suffix_automaton import SuffixAutomaton
from clerkwork.operators.scratch import materialize, materialize_with_count

_PASSAGE_SCHEMA = "doc_id long, text_hash long, start long"
_MAX_BROADCAST_SHARDS = 256


@dataclass(frozen=True)
class ShardingConfig:
    """Limits on memory use and work per task. They do not affect the result."""

    seeds_per_shard: int = 8_000
    max_broadcast_words: int = 400_000
    words_per_task: int = 5_000_000


@preserve_extra_columns("doc_id", "text")
def remove_repeated_spans(
    docs: DataFrame, *, min_words: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove repeated spans from ``text`` and add ``n_words`` (before removal) and ``n_removed``.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are
    removed if the word is part of a span of ``min_words`` words that also occurs in a document with
    a smaller id. Spans are matched against the original input, and those that only repeat within
    one document are kept.

    Null and empty texts are unchanged, and very long texts are split across several shards. Rows
    with the same id are not matched against each other, and all are returned. Rows with a null id
    are excluded from matching. Other columns pass through, and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    passages = (
        with_text_hash(docs)
        .where("doc_id IS NOT NULL")
        .withColumn("start", F.lit(0).cast("long"))
    )
    first_pass = materialize(
        _match_spans(
            passages, _SeedExtractor(min_words, (min_words + 1) // 2), sharding
        )
    )
    unmatched = first_pass.where("text IS NOT NULL").withColumn(
        "text", F.col("text").cast("string")
    )
    second_pass = _match_spans(
        unmatched, _SeedExtractor(min_words, min_words), sharding
    )
    spans = (
        first_pass.union(second_pass)
        .where("text IS NULL")
        .groupBy("doc_id", "text_hash")
        .agg(F.flatten(F.collect_set(F.array("start", "stop"))).alias("spans"))
    )
    cut_udf = F.arrow_udf(_cut, "struct<text: binary, n_words: long, n_removed: long>")
    output_cols = {
        "text": F.when(F.isnotnull("text"), F.col("cut.text").cast("string")),
        "n_words": F.col("cut.n_words"),
        "n_removed": F.col("cut.n_removed"),
    }
    cleaned = (
        join_to_documents(docs, spans)
        .withColumn("cut", cut_udf("text", "spans"))
        .withColumns(output_cols)
    )
    return cleaned.drop("cut", "spans")


@dataclass(frozen=True)
class _SeedExtractor:
    window: int
    gram: int

    def stretches(
        self, words: EncodedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, seed, first window and last window of each run of equal seeds.

        A window is identified by the offset of its first word in the flattened word array.
        """
        counts = np.maximum(words.counts - self.window + 1, 0)
        starts = ranges(words.bounds[:-1], counts)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        gram_hashes = combine_hashes(_shifted_slices(words.hashes(), self.gram))
        seeds = reduce(
            np.minimum, _shifted_slices(gram_hashes, self.window - self.gram + 1)
        )[starts]
        bounds = find_run_bounds(text_indices, seeds)
        return (
            text_indices[bounds[:-1]],
            seeds[bounds[:-1]],
            starts[bounds[:-1]],
            starts[bounds[1:] - 1],
        )


def _shifted_slices(values: np.ndarray, window_size: int) -> Iterator[np.ndarray]:
    """Yield one slice per window offset, holding the value at that offset of every sliding window."""
    num_windows = max(len(values) - window_size + 1, 0)
    return (values[offset : offset + num_windows] for offset in range(window_size))


def _match_spans(
    passages: DataFrame, extractor: _SeedExtractor, sharding: ShardingConfig
) -> DataFrame:
    """Return the spans whose seeds occur in an earlier document.

    The output columns are doc_id, text_hash, start, stop and text. The text is null if the span
    itself was found in an earlier document.
    """
    routed = materialize(
        _route_passages(
            passages, _build_seed_routes(passages, extractor, sharding), extractor
        )
    )
    is_broadcast = F.col("shard").isin(
        _find_hot_shards(routed, sharding.max_broadcast_words)
    )
    automata = _build_automata(routed.where(is_broadcast & ~F.col("streamed")))
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(automata)

    def match_partition(batches: Batches) -> Iterator[tuple]:
        for shard, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            pickled = broadcast_automata.value.get(shard)
            automaton = pickle.loads(pickled) if pickled else SuffixAutomaton()
            for _, streamed, doc_id, text_hash, start, text in rows:
                if streamed:
                    spans = _iter_spans(
                        automaton, text.split(), doc_id, extractor.window
                    )
                    for span_start, span_stop, unmatched_text in spans:
                        yield doc_id, text_hash, start + span_start, start + span_stop, unmatched_text
                else:
                    automaton.add(text.split(), doc_id)

    def find_spans(sorted_passages: DataFrame) -> DataFrame:
        rows = sorted_passages.select(
            "shard", "streamed", "doc_id", "text_hash", "start", "text"
        )
        return map_rows(
            rows, match_partition, f"{_PASSAGE_SCHEMA}, stop long, text binary"
        )

    local_passages = routed.where(
        is_broadcast & F.col("streamed")
    ).sortWithinPartitions("shard")
    shuffled_passages = _colocate_with_references(
        routed.where(~is_broadcast), sharding.words_per_task
    )
    return find_spans(local_passages).union(find_spans(shuffled_passages))


def _find_hot_shards(routed: DataFrame, max_words: int) -> list[int]:
    """Return the shards with the most streamed words, up to ``max_words`` of total reference text."""
    shard_stats = routed.groupBy("shard").agg(
        F.expr("sum(if(streamed, words, 0)) AS traffic"),
        F.expr("sum(if(streamed, 0, words)) AS size"),
    )
    ranked = shard_stats.orderBy(F.desc("traffic"), "shard").take(_MAX_BROADCAST_SHARDS)
    running_totals = accumulate(row.size for row in ranked)
    return [
        row.shard for row, total in zip(ranked, running_totals) if total <= max_words
    ]


def _build_seed_routes(
    passages: DataFrame, extractor: _SeedExtractor, sharding: ShardingConfig
) -> DataFrame:
    """Return each passage's shared seeds with their routes.

    A route is ``2 * shard`` for the first document with the seed and ``2 * shard + 1`` for the rest.
    """

    def extract_seeds(batches: Batches) -> Batches:
        for chunk in chunk_by_text_bytes(batches):
            text_indices, seeds, _, _ = extractor.stretches(
                EncodedWords.of(chunk["text"])
            )
            _, unique_indices = np.unique(seeds + text_indices, return_index=True)
            unique_indices.sort()
            keys = chunk.drop_columns("text").take(text_indices[unique_indices])
            yield keys.append_column("seed", pa.array(seeds[unique_indices]))

    texts = passages.select("doc_id", "start", "text")
    seeds = texts.mapInArrow(extract_seeds, "doc_id long, start long, seed long")
    seed_stats = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    shared_seeds, num_shared = materialize_with_count(
        seed_stats.where("n > 1").drop("n")
    )
    # Keep a document's reference text in one shard, unless it alone would exceed the shard limit.
    num_parts = F.ceil(F.count("*") / sharding.seeds_per_shard).alias("parts")
    oversized_docs = materialize_for_join(
        shared_seeds.groupBy("first").agg(num_parts).where("parts > 1")
    )
    salt = F.pmod("seed", F.nvl("parts", F.lit(1)))
    shard = F.pmod(
        F.xxhash64("first", salt),
        F.lit(max(1, ceil(num_shared / sharding.seeds_per_shard))),
    )
    shared_seeds = shared_seeds.join(oversized_docs, "first", "left").select(
        "seed", "first", shard.alias("shard")
    )
    route = 2 * F.col("shard") + (F.col("doc_id") > F.col("first")).cast("long")
    routes = F.collect_set(F.struct("seed", route.alias("route"))).alias("routes")
    by_passage = seeds.join(shared_seeds, "seed").repartition("doc_id", "start")
    return materialize(by_passage.groupBy("doc_id", "start").agg(routes))


def _route_passages(
    passages: DataFrame, routes: DataFrame, extractor: _SeedExtractor
) -> DataFrame:
    """Split passages into maximal runs of windows with the same route, each tagged with its shard."""

    def split_by_route(batches: Batches) -> Batches:
        for chunk in chunk_by_text_bytes(batches):
            words = EncodedWords.of(chunk["text"])
            text_indices, seeds, first_windows, last_windows = extractor.stretches(
                words
            )
            route = _lookup_routes(chunk["routes"], text_indices, seeds)
            bounds = find_run_bounds(text_indices, route)
            has_route = route[bounds[:-1]] >= 0
            run_starts = bounds[:-1][has_route]
            run_ends = bounds[1:][has_route] - 1
            text_indices = text_indices[run_starts]
            first_windows = first_windows[run_starts]
            route = route[run_starts]
            word_counts = last_windows[run_ends] - first_windows + extractor.window
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(text_indices),
                    "text_hash": chunk["text_hash"].take(text_indices),
                    "start": chunk["start"].to_numpy()[text_indices]
                    + first_windows
                    - words.bounds[text_indices],
                    "shard": route // 2,
                    "streamed": route % 2 == 1,
                    "words": word_counts,
                    "text": words.joined(
                        ranges(first_windows, word_counts), word_counts
                    ).cast(pa.binary()),
                }
            )

    candidates = passages.join(
        broadcast_if_fits(routes.select("doc_id")), "doc_id", "semi"
    )
    schema = f"{_PASSAGE_SCHEMA}, shard long, streamed boolean, words long, text binary"
    return candidates.join(routes, ["doc_id", "start"]).mapInArrow(
        split_by_route, schema
    )


def _lookup_routes(
    route_lists: pa.Array, text_indices: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Look up each seed in its text's route list, returning -1 if it has no route."""
    route_seeds, routes = route_lists.flatten().flatten()
    route_keys = route_seeds.to_numpy() + pc.list_parent_indices(route_lists).to_numpy()
    return (
        routes.take(pc.index_in(seeds + text_indices, pa.array(route_keys)))
        .fill_null(-1)
        .to_numpy()
    )


def _build_automata(references: DataFrame) -> dict[int, bytes]:
    """Build the automata in parallel and return them pickled, keyed by shard."""

    def build_partition(batches: Batches) -> Iterator[tuple]:
        for shard, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            automaton = SuffixAutomaton()
            for _, doc_id, text in rows:
                automaton.add(text.split(), doc_id)
            yield shard, pickle.dumps(automaton)

    partitioned = by_key(
        references.select("shard", "doc_id", "text"), "shard", order=["doc_id"]
    )
    return dict(
        map_rows(partitioned, build_partition, "shard long, automaton binary").collect()
    )


def _colocate_with_references(routed: DataFrame, words_per_task: int) -> DataFrame:
    """Partition passages by shard, with reference passages sorted before streamed ones.

    Skewed shards are salted, and their reference passages are replicated to every salt value.
    """
    required_copies = F.ceil(F.sum("words") / words_per_task).alias("copies")
    skewed = materialize_for_join(
        routed.where("streamed")
        .groupBy("shard")
        .agg(required_copies)
        .where("copies > 1")
    )
    num_copies = F.nvl("copies", F.lit(1))
    doc_salt = F.array(F.pmod(F.xxhash64("doc_id"), num_copies))
    all_salts = F.sequence(F.lit(0), num_copies - 1)
    salted = (
        routed.join(skewed, "shard", "left")
        .withColumn(
            "copy", F.explode(F.when(F.col("streamed"), doc_salt).otherwise(all_salts))
        )
        .withColumn("shard", F.shiftleft("copy", 36) + F.col("shard"))
    )
    return by_key(salted, "shard", order=["streamed", "doc_id"])


def _iter_spans(
    automaton: SuffixAutomaton, words: list[bytes], doc_id: int, window_size: int
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield (start, stop, text) for each maximal span of all-repeated or all-unmatched windows.

    The text is None for repeated spans.
    """
    is_repeated = (
        np.array(automaton.matching_statistics(words, doc_id))[window_size - 1 :]
        >= window_size
    )
    for start, run_end in pairwise(find_run_bounds(is_repeated).tolist()):
        stop = run_end + window_size - 1
        yield start, stop, None if is_repeated[start] else b" ".join(words[start:stop])


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word spans from each text. Spans are flattened as [start, stop, start, stop, ...]."""
    rows = []
    for text, bounds in zip(as_bytes(texts), spans.to_pylist()):
        text_bytes = np.frombuffer(text, np.uint8)
        is_space = np.append(True, (text_bytes == 32) | (text_bytes - np.uint8(9) <= 4))
        word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        keep_mask = np.ones(len(word_starts) + 1, bool)
        if bounds:
            for start, stop in zip(bounds[::2], bounds[1::2]):
                keep_mask[start + 1 : stop + 1] = False
            text = text_bytes[
                np.repeat(keep_mask, np.diff(word_starts, prepend=0, append=len(text)))
            ].tobytes()
        rows.append(
            (text, len(word_starts), len(keep_mask) - np.count_nonzero(keep_mask))
        )
    fields = {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(rows, pa.struct(fields))
