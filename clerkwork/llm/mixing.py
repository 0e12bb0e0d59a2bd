"""Sample the sources of a corpus by target weight into shuffled, equally sized shards.

Each source's documents are concatenated in hash order and split into blocks of words. Its target is
converted to an exact quota of block draws: some full epochs plus one partial epoch. A splitting
tree distributes the draws across shards; each shard maps its draws to blocks using a permutation
per source and epoch, then shuffles them. These steps use only counts and offsets; text is not
shuffled until ``Mixture.texts``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import starmap
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.batches import Batches, combine_hashes, ranges, batches_to_rows, runs
from clerkwork.llm.frames import map_rows
from clerkwork.llm.layout import with_start_offsets
from clerkwork.llm.splitting import QUOTA_DTYPE, Node, SplittingTree, permute_indices
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.rows import with_columns_once, union_all
from clerkwork.operators.scratch import materialize

BLOCK_WORDS = 2048
SHARD_BLOCKS = 4096
MAX_REPEATS = 3
# Each splitting tree node uses 40 bytes per source in its band.
SOURCES_PER_BAND = 250_000
LEVELS_PER_STAGE = 8

_NODE_SCHEMA = "low long, high long, band long, totals binary, quotas binary"
_DRAW_COLUMNS = ("shard", "position", "epoch", "block_start", "block_length")
_PIECE_COLUMNS = ("shard", "position", "offset", "epoch", "first_word", "length")


@dataclass(frozen=True)
class Mixture:
    documents: DataFrame
    """One row per document: doc_id, text_hash, source, size and word offsets from ``with_start_offsets``."""
    sources: DataFrame
    """One row per source: source, source_size and target."""
    draws: DataFrame
    """One row per sampled block, with its ``shard``, ``position`` and its source's ``epoch``."""
    block_words: int

    def _overlaps(self, how: str) -> DataFrame:
        """Join each non-empty document to every draw of the blocks it overlaps."""
        block_words = self.block_words
        first_block_start = f"start - (start - group_start) % {block_words}"
        block_starts = F.expr(
            f"explode(sequence({first_block_start}, start + size - 1, {block_words}L))"
        )
        doc_blocks = self.documents.where("size > 0").withColumn(
            "block_start", block_starts
        )
        overlap_start = "greatest(start, block_start)"
        overlap_end = "least(start + size, block_start + block_length)"
        return doc_blocks.join(self.draws, "block_start", how).selectExpr(
            "*",
            f"{overlap_start} - block_start AS offset",
            f"{overlap_start} - start AS first_word",
            f"if(shard IS NULL, 0, greatest({overlap_end} - {overlap_start}, 0)) AS length",
        )

    def usage(self) -> DataFrame:
        """Return each document's doc_id, size, source_size, source target and words sampled (``taken``)."""
        doc_cols = ["doc_id", "source", "size"]
        sampled_counts = (
            self._overlaps("left")
            .groupBy("start", *doc_cols)
            .agg(F.sum("length").alias("taken"))
        )
        empty_docs = self.documents.where("size = 0").selectExpr(
            *doc_cols, "0L AS taken"
        )
        doc_usage = _with_source_key(union_all([sampled_counts, empty_docs])).drop(
            "source"
        )
        keyed_docs = _with_source_key(self.documents)
        return lookup_join(
            doc_usage,
            _with_source_key(self.sources),
            ["key"],
            spread_by=["doc_id", "start"],
            outline=keyed_docs,
        ).select("doc_id", "size", "source_size", "target", "taken")

    def pieces(self) -> DataFrame:
        """Return the mixture as document spans of ``length`` words starting at ``first_word``.

        The intended read order is by shard, then block position, then offset within the block.
        """
        return (
            self._overlaps("inner")
            .where("length > 0")
            .select("doc_id", "source", *_PIECE_COLUMNS)
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the ``pieces`` with their text, preserving the whitespace after each word.

        ``docs`` must be the documents passed to ``mix_sources``. Each text is tokenized once,
        however often it is sampled.
        """
        text_key = F.struct("doc_id", "text_hash").alias("key")
        doc_pieces = (
            self._overlaps("inner")
            .where("length > 0")
            .groupBy("start", "source", text_key)
        )
        doc_pieces = doc_pieces.agg(
            F.collect_list(F.struct(*_PIECE_COLUMNS)).alias("pieces")
        )
        texts = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")
        joined = doc_pieces.join(
            texts.select(text_key, "text").dropDuplicates(["key"]), "key"
        )
        tokenized = with_columns_once(
            joined, words=F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0)
        )
        piece_text_expr = (
            "array_join(slice(words, int(first_word) + 1, int(length)), '') AS text"
        )
        pieces = tokenized.select("key.doc_id", "source", "words", F.inline("pieces"))
        return pieces.selectExpr("doc_id", "source", *_PIECE_COLUMNS, piece_text_expr)

    def write_shards(self, docs: DataFrame, path: str) -> None:
        """Write the ``texts`` to a new directory, partitioned by shard and sorted in read order."""
        shards = (
            self.texts(docs)
            .repartition("shard")
            .sortWithinPartitions(*_PIECE_COLUMNS[:3])
        )
        shards.write.partitionBy("shard").parquet(path)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_words: int | None = None,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    band_sources: int = SOURCES_PER_BAND,
    seed: int = 0,
) -> Mixture:
    """Mix documents (doc_id, source, text) according to ``weights`` (source, weight).

    The mixture has ``total_words`` words, which defaults to the corpus size. Each source contributes
    its target, rounded to a whole word; see ``compute_source_targets``. Within a source, the number
    of times each word is sampled varies by at most one. The result depends on the seed but not on
    partitioning. The number of sources is unbounded; a task holds about ``band_sources`` at a time.

    A null source is treated like any other source. Null or blank texts have no words and are never
    sampled. Long texts span multiple blocks. Every row counts as a document, including duplicates
    and rows with a null id. Other columns are ignored, and empty input gives an empty mixture.
    """
    if (
        min(max_repeats, block_words, shard_blocks, band_sources) < 1
        or (total_words or 0) < 0
    ):
        raise ValueError("the repeats and all sizes must be positive")
    doc_sizes = docs.selectExpr(
        "doc_id",
        "source",
        "xxhash64(text) AS text_hash",
        r"bigint(nvl(regexp_count(text, r'\S+'), 0)) AS size",
    )
    hashed_docs = doc_sizes.withColumn(
        "lot", F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    )
    documents = with_start_offsets(
        hashed_docs, ["lot", "doc_id", "text_hash"], "size", group="source"
    ).drop("lot")
    source_sizes = documents.selectExpr(
        "source", "group_start", "group_size AS source_size"
    ).distinct()
    sources = compute_source_targets(source_sizes, weights, total_words, max_repeats)
    quotas = _compute_quotas(sources, block_words, band_sources)
    draws = _sample_blocks(quotas, block_words, shard_blocks, seed)
    return Mixture(
        documents, sources.drop("group_start"), materialize(draws), block_words
    )


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join ``key`` derived from ``source``."""
    return df.withColumn("key", F.array("source"))


def compute_source_targets(
    source_sizes: DataFrame,
    weights: DataFrame,
    total_words: int | None,
    max_repeats: int,
) -> DataFrame:
    """Add ``target``, the source's weighted share of the words, to each (source, source_size) row.

    Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed by
    weight among the other sources until none exceeds its cap. Duplicate weights for a source are
    summed; a source without a positive weight gets a target of zero.
    """
    # Sum as decimals so that the result does not depend on row order.
    weight_sum = F.sum(F.col("weight").cast("decimal(27, 12)")).alias("weight")
    positive_weights = (
        _with_source_key(weights).groupBy("key").agg(weight_sum).where("weight > 0")
    )
    sources = materialize(
        _with_source_key(source_sizes).join(positive_weights, "key", "left").drop("key")
    )
    if total_words is None:
        (total_words,) = sources.agg(F.zeroifnull(F.sum("source_size"))).first()

    weight = F.col("weight").cast("double")
    max_words = F.col("source_size") * max_repeats
    words_per_weight = -1.0
    next_words_per_weight = 0.0
    while next_words_per_weight > words_per_weight:
        words_per_weight = next_words_per_weight
        is_capped = weight * next_words_per_weight >= max_words
        capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, max_words))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else inf
        )
    target = F.when(
        weight > 0, F.least(weight * words_per_weight, max_words)
    ).otherwise(0.0)
    return sources.select(*source_sizes.columns, target.alias("target"))


def _compute_quotas(
    sources: DataFrame, block_words: int, band_sources: int
) -> DataFrame:
    """Return the ``QUOTA_DTYPE`` fields and a ``band`` (hash bucket) for each sampled source."""

    def block_count_expr(words_expr: str) -> str:
        return f"(({words_expr} + {block_words - 1}) div {block_words})"

    sampled_sources = sources.selectExpr(
        "group_start AS start", "source_size AS size", "bigint(rint(target)) AS wanted"
    ).where("wanted > 0")
    return sampled_sources.selectExpr(
        "*",
        "0L AS first",
        f"(wanted div size) * {block_count_expr('size')} + {block_count_expr('wanted % size')} AS count",
        f"pmod(xxhash64(start), {max(1, ceil(sampled_sources.count() / band_sources))}) AS band",
    )


def _sample_blocks(
    quotas: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Expand the splitting tree several levels per stage, then sample the blocks for each shard."""
    band_counts = quotas.groupBy("band").sum("count").toArrow().sort_by("band")
    bands, band_totals = (column.to_numpy() for column in band_counts.columns)
    num_blocks = int(band_totals.sum())
    tree = SplittingTree(num_blocks, max(1, ceil(num_blocks / shard_blocks)), seed)

    def build_root_nodes(batches: Batches) -> Iterator[Node]:
        for rows in runs(batches, "band"):
            band_quotas = np.zeros(len(rows), QUOTA_DTYPE)
            for name in QUOTA_DTYPE.names:
                band_quotas[name] = rows[name].to_numpy()
            band_index = int(bands.searchsorted(rows["band"][0].as_py()))
            yield Node(0, tree.shards, band_index, band_totals, band_quotas)

    def expand_nodes(level: int, batches: Batches) -> Iterator[Node]:
        for node in (
            starmap(Node.unpacked, batches_to_rows(batches))
            if level
            else build_root_nodes(batches)
        ):
            yield from tree.descendants(node, LEVELS_PER_STAGE)

    def expand_and_serialize(level: int, batches: Batches) -> Iterator[tuple]:
        return map(Node.packed, expand_nodes(level, batches))

    def expand_and_sample(level: int, batches: Batches) -> Batches:
        return (
            _sample_shard_blocks(shard, tree, block_words)
            for shard in expand_nodes(level, batches)
        )

    num_partitions = quotas.sparkSession.sparkContext.defaultParallelism
    nodes = quotas.repartition(num_partitions, "band").sortWithinPartitions(
        "band", "start"
    )
    *upper_levels, final_level = range(
        0, max(1, (tree.shards - 1).bit_length()), LEVELS_PER_STAGE
    )
    for level in upper_levels:
        nodes = map_rows(
            nodes, partial(expand_and_serialize, level), _NODE_SCHEMA
        ).repartition(num_partitions, "low", "band")
    return nodes.mapInArrow(
        partial(expand_and_sample, final_level),
        ", ".join(f"{name} long" for name in _DRAW_COLUMNS),
    )


def _sample_shard_blocks(
    shard: Node, tree: SplittingTree, block_words: int
) -> pa.RecordBatch:
    """Map a shard's draws to blocks.

    A source's trailing partial block comes last in each epoch, and the source's final draw is
    truncated to meet its target.
    """
    draw_quotas = np.repeat(shard.quotas, shard.quotas["count"])
    draw_index = ranges(shard.quotas["first"], shard.quotas["count"])
    source_size = draw_quotas["size"]
    epoch, index_in_epoch = np.divmod(draw_index, -(-source_size // block_words))
    seeds = np.full(len(draw_index), tree.seed)
    permutation_keys = combine_hashes(
        part.astype(np.uint64) for part in (seeds, draw_quotas["start"], epoch)
    )
    block_index = index_in_epoch.copy()
    is_full = index_in_epoch < source_size // block_words
    block_index[is_full] = permute_indices(
        index_in_epoch[is_full],
        source_size[is_full] // block_words,
        permutation_keys[is_full],
    )
    remaining_words = (
        np.minimum(source_size, draw_quotas["wanted"] - epoch * source_size)
        - index_in_epoch * block_words
    )
    columns = [
        np.full(len(draw_index), shard.low),
        tree.positions(shard),
        epoch,
        draw_quotas["start"] + block_index * block_words,
        np.minimum(remaining_words, block_words),
    ]
    return pa.record_batch(columns, list(_DRAW_COLUMNS))
