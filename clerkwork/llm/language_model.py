"""Train a recurrent language model on a full corpus and use it to score documents.

The network predicts symbols: each frequent word has its own symbol, and all other words are hashed
into symbols by suffix. Within a symbol, a word's probability is based on its count with add-0.5
smoothing. The network therefore has a fixed size while the vocabulary is unbounded: word counts
stay in a table, only the most frequent words (the head) are broadcast, and rarer words are looked
up with a join.

Training runs for one epoch, split into a few rounds. Documents are assigned by hash to rounds and
fixed-size shards. Each shard trains a replica of the network, and the replicas' parameters are
averaged after every round (McDonald et al., 2010).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from math import ceil, log, log10
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.batches import (
    Batches,
    EncodedWords,
    counts_to_bounds,
    hash_texts,
    batches_to_rows,
    chunk_by_text_bytes,
)
from clerkwork.llm.frames import map_rows
from clerkwork.llm.gru import END, GruNetwork
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.scratch import materialize

WORD_SYMBOLS = 2048
SUFFIX_SYMBOLS = 2048
HEAD_WORDS = 250_000
MAX_HEAD_WORD_BYTES = 64
# Cumulative corpus fractions at which replicas are averaged, and the learning rate for each round.
AVERAGING_POINTS = (0, 1 / 16, 5 / 16, 1)
LEARNING_RATES = (0.1, 0.05, 0.025)
SHARD_TOKENS = 2_500_000

_STREAM_TOKENS = 3_000_000
_PARAMETER_BLOCK_SIZE = 16_384
_AGGREGATION_FAN_IN = 64
# The end-of-text token is the empty string, which cannot collide with a real word.
_END_TOKEN = ""


@dataclass(frozen=True)
class Vocabulary:
    """The end token followed by the most frequent words, plus each symbol's smoothed count."""

    head: pa.Array
    counts: np.ndarray
    masses: np.ndarray

    def encode(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as one symbol stream, and each distinct word's head index (-1 if absent)."""
        ranks = pc.index_in(words.vocabulary, self.head).fill_null(-1).to_numpy()
        n_word_symbols = len(self.masses) - SUFFIX_SYMBOLS
        symbols = np.where(
            (0 <= ranks) & (ranks < n_word_symbols),
            ranks,
            n_word_symbols + _suffix_buckets(words.vocabulary),
        )
        return (
            np.insert(symbols.astype(np.uint16)[words.codes], words.bounds[1:], END),
            ranks,
        )


@dataclass(frozen=True)
class LanguageModel:
    network: GruNetwork
    vocabulary: Broadcast[Vocabulary]
    word_counts: DataFrame
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    *,
    hidden: int = 16,
    head_words: int = HEAD_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Train on every ``text`` without truncation. The only other input is ``doc_id``, for sharding.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or
    empty text consists of just the end token, and duplicate rows are counted each time. Empty input
    yields an untrained model. Frequency ties in the head are broken by ascending word order. Counts
    and weights are independent of the input partitioning.
    """
    texts_df = docs.select("text")
    partial_counts_df = texts_df.mapInArrow(
        _count_words, "word string, n long, ending int"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word", "ending").agg(F.sum("n").alias("n"))
    )
    suffix_stats = counts_df.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    vocabulary = _build_vocabulary(counts_df, suffix_stats, head_words)
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    network = GruNetwork.initial(vocabulary.masses, hidden)
    n_tokens, n_distinct = (sum(row[i] for row in suffix_stats) for i in (1, 2))
    hashed_df = docs.select(
        "text", F.expr("(xxhash64(doc_id, text) >>> 11) / pow(2, 53) AS lot")
    )
    for (low, high), learning_rate in zip(
        pairwise(AVERAGING_POINTS), LEARNING_RATES, strict=True
    ):
        n_shards = max(1, ceil(n_tokens * (high - low) / shard_tokens))
        shard_id = F.floor((F.col("lot") - low) / (high - low) * n_shards).cast("int")
        sharded_df = hashed_df.where(f"{low} <= lot AND lot < {high}").repartitionById(
            n_shards, shard_id
        )
        network = _train_and_average(
            network,
            sharded_df.sortWithinPartitions("lot"),
            n_shards,
            vocabulary_bc,
            learning_rate,
        )
    return LanguageModel(
        network, vocabulary_bc, counts_df.drop("ending"), n_tokens, n_distinct
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known (tokens seen in training), base_score and score per row.

    ``score`` is the model's log10 probability of the full text, including the end token.
    ``base_score`` is the same under a unigram model with add-0.5 smoothing. Both depend only on
    the text.

    A null or empty text consists of just the end token. Rows with duplicate or null IDs are scored
    normally. Other columns are ignored; empty input gives empty output.
    """
    vocabulary_bc = model.vocabulary
    network_bc = docs.sparkSession.sparkContext.broadcast(model.network)

    def score_partition(batches: Batches) -> Batches:
        encoded = (
            _encode_and_count(chunk, vocabulary_bc.value)
            for chunk in chunk_by_text_bytes(batches)
        )
        for stream, stats_batches in _concat_streams(encoded):
            stats = pa.concat_batches(stats_batches)
            log_probs = network_bc.value.log_likelihoods(
                stream, stats["n_tokens"].to_numpy()
            )
            yield stats.append_column("log_symbols", pa.array(log_probs / log(10)))

    schema = (
        "doc_id long, n_tokens long, n_known long, log_counts double, log_masses double, "
        "rare array<string>, log_symbols double"
    )
    scored_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        score_partition, schema
    )
    scored_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    # Words outside the head were scored as unseen above; look up their actual counts.
    rare_words_df = scored_df.select("row", F.explode("rare").alias("word"))
    rare_stats_df = (
        lookup_join(rare_words_df, model.word_counts, ["word"], spread_by=["row"])
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(2 * F.col("n") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
    log_total = log10(model.tokens + 0.5 * (model.distinct_tokens + 1))
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("log_symbols") + log_counts - F.col("log_masses")).alias("score"),
    )


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -3).dictionary_encode()
    buckets = hash_texts(suffixes.dictionary) % SUFFIX_SYMBOLS
    return buckets.astype(np.int32)[suffixes.indices.to_numpy()]


def _count_words(batches: Batches) -> Batches:
    for batch in chunk_by_text_bytes(batches, 64 << 20):
        partial_counts = [pa.table({"word": [_END_TOKEN], "n": [len(batch)]})]
        for chunk in chunk_by_text_bytes([batch]):
            words = EncodedWords.of(chunk["text"], lower=True)
            counts = np.bincount(words.codes)
            partial_counts.append(
                pa.table({"word": words.vocabulary.cast(pa.string()), "n": counts})
            )
        grouped = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
        totals = grouped.aggregate([("n", "sum")])
        for counts_batch in totals.rename_columns(["word", "n"]).to_batches():
            yield counts_batch.append_column(
                "ending", pa.array(_suffix_buckets(counts_batch["word"]))
            )


def _build_vocabulary(
    counts_df: DataFrame, suffix_stats: list[tuple], head_words: int
) -> Vocabulary:
    end_token = counts_df.where(F.col("word") == _END_TOKEN).toArrow()
    eligible_df = counts_df.where(
        F.octet_length("word").between(1, MAX_HEAD_WORD_BYTES)
    )
    # Filter by a minimum count first so that each task does not have to send its own full top-k.
    histogram = (
        eligible_df.groupBy("n")
        .count()
        .orderBy(F.desc("n"))
        .limit(head_words)
        .toArrow()
    )
    top_counts = histogram["n"].to_numpy()[
        counts_to_bounds(histogram["count"].to_numpy())[:-1] < head_words
    ]
    top_words = eligible_df.where(
        F.col("n") >= int(top_counts.min(initial=2**62))
    ).orderBy(F.desc("n"), "word")
    top_words = top_words.limit(head_words).toArrow()
    head = pa.concat_arrays(
        [pa.array([_END_TOKEN]), top_words["word"].combine_chunks().cast(pa.string())]
    )
    head_counts = np.append(sum(end_token["n"].to_pylist()), top_words["n"].to_numpy())
    # Each suffix bucket reserves the smoothed count of one unseen word.
    suffix_masses = np.full(SUFFIX_SYMBOLS, 0.5)
    for bucket, n_tokens, n_distinct in suffix_stats:
        suffix_masses[bucket] += n_tokens + 0.5 * n_distinct
    for symbol_words in (end_token, top_words[: WORD_SYMBOLS - 1]):
        np.subtract.at(
            suffix_masses,
            symbol_words["ending"].to_numpy(),
            symbol_words["n"].to_numpy() + 0.5,
        )
    return Vocabulary(
        head, head_counts, np.append(head_counts[:WORD_SYMBOLS] + 0.5, suffix_masses)
    )


def _concat_streams[T](
    chunks: Iterable[tuple[np.ndarray, T]],
) -> Iterator[tuple[np.ndarray, list[T]]]:
    """Concatenate short symbol streams until they can fill many lanes, collecting their metadata."""
    streams, metadata = [], []
    for stream, chunk_metadata in chunks:
        streams.append(stream)
        metadata.append(chunk_metadata)
        if sum(map(len, streams)) >= _STREAM_TOKENS:
            yield np.concatenate(streams), metadata
            streams, metadata = [], []
    if streams:
        yield np.concatenate(streams), metadata


def _train_and_average(
    network: GruNetwork,
    texts_df: DataFrame,
    n_shards: int,
    vocabulary_bc: Broadcast[Vocabulary],
    learning_rate: float,
) -> GruNetwork:
    """Train one replica per shard and tree-aggregate parameter blocks into a token-weighted mean."""
    network_bc = texts_df.sparkSession.sparkContext.broadcast(network)

    def train_shard(batches: Batches) -> Iterator[tuple]:
        replica = replace(
            network_bc.value, parameters=network_bc.value.parameters.copy()
        )
        n_tokens = 0
        tokenized = (
            EncodedWords.of(chunk["text"], lower=True)
            for chunk in chunk_by_text_bytes(batches)
        )
        for stream, _ in _concat_streams(map(vocabulary_bc.value.encode, tokenized)):
            replica.train(stream, learning_rate)
            n_tokens += len(stream)
        for offset in (
            range(0, len(replica.parameters), _PARAMETER_BLOCK_SIZE) if n_tokens else ()
        ):
            values = replica.parameters[
                offset : offset + _PARAMETER_BLOCK_SIZE
            ].tobytes()
            yield offset, TaskContext.get().partitionId(), n_tokens, values

    def average_blocks(batches: Batches) -> Iterator[tuple]:
        for key, replica_blocks in groupby(batches_to_rows(batches), itemgetter(0, 1)):
            weighted_sum = n_tokens = 0
            for *_, weight, values in replica_blocks:
                weighted_sum += weight * np.frombuffer(values, np.float32).astype(float)
                n_tokens += weight
            yield *key, n_tokens, np.float32(weighted_sum / n_tokens).tobytes()

    schema = "offset int, copy long, tokens long, values binary"
    key_cols = ["offset", "copy"]
    blocks_df = map_rows(texts_df, train_shard, schema)
    while n_shards > 1:
        rekeyed_df = blocks_df.withColumn(
            "copy", F.expr(f"copy div {_AGGREGATION_FAN_IN}")
        )
        blocks_df = map_rows(
            rekeyed_df.repartition(*key_cols).sortWithinPartitions(*key_cols),
            average_blocks,
            schema,
        )
        n_shards = ceil(n_shards / _AGGREGATION_FAN_IN)
    blocks = [row["values"] for row in sorted(blocks_df.collect())]
    network_bc.destroy()
    return (
        replace(network, parameters=np.frombuffer(b"".join(blocks), "f4"))
        if blocks
        else network
    )


def _encode_and_count(
    chunk: pa.RecordBatch, vocabulary: Vocabulary
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the chunk's symbol stream, plus each text's head statistics and words outside the head."""
    words = EncodedWords.of(chunk["text"], lower=True)
    stream, ranks = vocabulary.encode(words)
    head_counts = np.where(ranks >= 0, vocabulary.counts[ranks], 0)
    counts = np.insert(
        head_counts[words.codes], words.bounds[1:], vocabulary.counts[END]
    )
    starts = counts_to_bounds(words.counts + 1)[:-1]
    rare_indices = np.flatnonzero(ranks[words.codes] < 0)
    rare_words = words.vocabulary.take(words.codes[rare_indices])
    return stream, pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(np.arange(len(chunk))),
            "n_tokens": words.counts + 1,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "log_counts": np.add.reduceat(np.log10(counts + 0.5), starts),
            "log_masses": np.add.reduceat(np.log10(vocabulary.masses)[stream], starts),
            "rare": pa.ListArray.from_arrays(
                rare_indices.searchsorted(words.bounds), rare_words
            ),
        }
    )
