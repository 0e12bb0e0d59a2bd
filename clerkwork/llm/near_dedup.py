"""Cluster near-duplicate documents using bottom-k MinHash sketches (Broder, 1997).

1. Sketch each text as its k smallest shingle hashes, and collapse exact duplicates into one text.
2. Generate candidate pairs by prefix filtering: similar texts share most of their sketch values,
   and therefore some of their rarest ones. An inverted index on those values yields overlapping
   pairs, and the sketch of each pair's union estimates its similarity.
3. Group the remaining candidates' texts and verify them against their full shingle sets.

Posting lists are never truncated, and long ones are never expanded into pairs. A long list becomes
a candidate group whose similarities are estimated from sketches in tiles, and only texts with a
likely match are shuffled to their tile. Large groups are processed in blocks. Cross-block
comparisons are then needed only for texts outside the group's largest connected component that
have few enough unique shingles to match another text. The cost is therefore linear in group size
for clusters of near duplicates and for pages that share a template.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.batches import (
    Batches,
    as_bytes,
    find_component_roots,
    batches_to_rows,
    runs,
    chunk_by_text_bytes,
)
from clerkwork.llm.frames import (
    join_to_documents,
    broadcast_if_fits,
    by_key,
    explode_range,
    materialize_for_join,
    preserve_extra_columns,
    with_text_hash,
    map_rows,
    with_component,
    with_component_id,
)
from clerkwork.llm.shingles import JaccardSimilarity
from clerkwork.operators.scratch import materialize

MAX_PAIRWISE_GROUP_SIZE = 16
BLOCK_BYTES = 1 << 20
MIN_OVERLAP = 3

# Minimum size in bytes attributed to a text, which bounds the number of texts per block.
_MIN_WEIGHT = 4096
_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, digest binary, weight long, n_shingles long, needed int, "
    "sketch array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    max_paired: int = MAX_PAIRWISE_GROUP_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, text_hash, n_shingles, component_id and kept for each input row.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    size forms a single shingle. ``component_id`` is the smallest id in the row's connected component
    of similar texts, and ``kept`` is true if it equals the row's id. ``max_paired`` and
    ``block_bytes`` only affect performance.

    Null or blank texts match nothing, and long texts are not truncated. Rows are linked only by
    text, never by a shared id, and duplicate rows are all returned with the same result.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input gives an empty result.
    """
    sketches = materialize(_compute_sketches(docs, similarity))
    non_empty = sketches.where("n_shingles > 0")
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("node").alias("other"), F.count("*").alias("n")
    )
    exact_duplicates = non_empty.join(
        materialize_for_join(digest_groups.where("n > 1")), "digest"
    ).where("node <> other")
    exact_duplicates = materialize(exact_duplicates.select("node", "other"))
    deduplicated = non_empty.join(
        broadcast_if_fits(exact_duplicates.select("node")), "node", "anti"
    )

    groups = _find_candidate_groups(deduplicated, similarity, max_paired)
    groups = groups.groupBy("node").agg(F.collect_set("group").alias("groups"))
    candidates = materialize(
        sketches.drop("digest").join(materialize_for_join(groups), "node")
    )
    texts = join_to_documents(
        with_text_hash(docs), candidates.select("doc_id", "text_hash", "node"), "inner"
    )
    texts = materialize(texts.select("node", "text").distinct())
    members = candidates.withColumn("group", F.explode("groups")).drop(
        "groups", "doc_id", "text_hash"
    )
    edges = _verify_candidates(members, texts, similarity, block_bytes).union(
        exact_duplicates
    )

    nodes = sketches.select("doc_id", "text_hash", "n_shingles", "node")
    clustered = with_component_id(nodes, edges, "doc_id").drop("node")
    return clustered.withColumn("kept", F.expr("doc_id <=> component_id"))


@preserve_extra_columns("doc_id", "text")
def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` cluster, with all columns.

    All rows that share that id are kept, as are null or blank texts. However, rows with the same id
    and text are deduplicated, using the smallest row hash as the tie-breaker. Only those rows are
    shuffled for that step.
    """
    key_cols = ["doc_id", "text_hash"]
    key_counts = (
        find_near_duplicates(docs, similarity).groupBy(*key_cols, "kept").count()
    )
    affected_keys = materialize(key_counts.where("NOT kept OR count > 1"))
    unaffected_docs = join_to_documents(docs, affected_keys.select(*key_cols), "anti")
    duplicate_keys = affected_keys.where("kept").select(*key_cols)
    if duplicate_keys.isEmpty():
        return unaffected_docs
    row_struct = F.struct(*docs.columns)
    min_hash_row = F.min_by(row_struct, F.xxhash64(F.to_json(row_struct))).alias("row")
    deduplicated = (
        join_to_documents(docs, duplicate_keys, "semi")
        .groupBy("doc_id", F.xxhash64("text"))
        .agg(min_hash_row)
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _compute_sketches(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Sketch each row and assign a unique ``node`` id. Materialize the result to keep ids stable."""

    def sketch_batches(batches: Batches) -> Iterator[tuple]:
        for chunk in chunk_by_text_bytes(batches, BLOCK_BYTES):
            keys = batches_to_rows([chunk.drop_columns("text")])
            texts = chunk["text"]
            for key, text, (n_shingles, sketch) in zip(
                keys, as_bytes(texts), similarity.sketches(texts)
            ):
                weight = max(len(text), _MIN_WEIGHT)
                min_matches = similarity.least_agreement(n_shingles)
                yield *key, sha256(
                    text
                ).digest(), weight, n_shingles, min_matches, sketch

    sketches = map_rows(with_text_hash(docs), sketch_batches, _SKETCH_SCHEMA)
    return sketches.withColumn("node", F.monotonically_increasing_id())


def _find_candidate_groups(
    sketches: DataFrame, similarity: JaccardSimilarity, max_paired: int
) -> DataFrame:
    """Return (group, node) rows such that any two similar texts share at least one group."""
    postings = materialize(_select_rarest_values(sketches))
    list_sizes = postings.groupBy("value").agg(
        F.count("*").alias("n"), F.min("node").alias("group")
    )
    shared_postings = materialize(
        postings.join(materialize(list_sizes.where("n > 1")), "value")
    )
    overlapping_pairs = materialize(
        _find_overlapping_pairs(
            shared_postings.where(F.col("n") <= max_paired), similarity
        )
    )
    candidate_pairs = _filter_by_estimated_similarity(
        overlapping_pairs, sketches, similarity.sketch_size
    )
    long_list_members = shared_postings.where(F.col("n") > max_paired).select(
        "group", "node"
    )
    return long_list_members.union(
        candidate_pairs.select("group", _explode_pair_nodes())
    )


def _find_overlapping_pairs(
    postings: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the pairs that share enough short posting lists and pass the Jaccard length filter."""
    sorted_by_size = F.sort_array(F.collect_list(F.struct("n_shingles", "node"))).alias(
        "texts"
    )
    posting_lists = postings.groupBy("value").agg(
        sorted_by_size, F.min("needed").alias("needed")
    )
    candidates = F.filter(
        F.slice("texts", F.col("place") + 2, F.size("texts")),
        lambda other: similarity.percent * other["n_shingles"]
        <= 100 * F.col("own.n_shingles"),
    )
    return (
        posting_lists.groupBy("texts", "needed")
        .count()
        .select("*", F.posexplode("texts").alias("place", "own"))
        .withColumn("group", F.array_min("texts.node"))
        .withColumn("other", F.explode(candidates["node"]))
        .groupBy(F.col("own.node").alias("one"), "other")
        .agg(
            F.min("group").alias("group"),
            (F.sum("count") >= F.least(F.min("needed"), F.lit(MIN_OVERLAP))).alias(
                "enough"
            ),
        )
        .where("enough")
    )


def _select_rarest_values(sketches: DataFrame) -> DataFrame:
    """Select enough of each sketch's rarest values that similar texts share MIN_OVERLAP of them.

    Values unique to one sketch are the rarest, but are omitted because they cannot produce a pair.
    """
    node_cols = ["node", "n_shingles", "needed"]
    postings = sketches.select(*node_cols, F.explode("sketch").alias("value"))
    shared_values = materialize(postings.groupBy("value").count().where("count > 1"))
    sorted_by_frequency = F.sort_array(F.collect_list(F.struct("count", "value")))[
        "value"
    ]
    prefix_length = F.greatest(
        F.size("values") - F.col("needed") + MIN_OVERLAP, F.lit(0)
    )
    return (
        postings.join(shared_values, "value")
        .repartition("node")
        .groupBy(*node_cols)
        .agg(sorted_by_frequency.alias("values"))
        .where("size(values) >= needed")
        .select(
            *node_cols, F.explode(F.slice("values", 1, prefix_length)).alias("value")
        )
    )


def _explode_pair_nodes() -> Column:
    return F.explode(F.array("one", "other")).alias("node")


def _filter_by_estimated_similarity(
    pairs: DataFrame, sketches: DataFrame, sketch_size: int
) -> DataFrame:
    """Keep the pairs whose sketches share enough of the bottom-k values of their union."""
    paired_sketches = sketches.join(
        materialize_for_join(pairs.select(_explode_pair_nodes()).distinct()),
        "node",
        "semi",
    )
    for side in ("one", "other"):
        side_sketches = paired_sketches.select("node", "needed", "sketch").toDF(
            side, f"{side}_needs", f"{side}_has"
        )
        pairs = pairs.join(side_sketches, side)
    union_sketch = F.slice(
        F.sort_array(F.array_union("one_has", "other_has")), 1, sketch_size
    )
    num_matches = F.size(
        F.array_intersect(F.array_intersect("one_has", "other_has"), union_sketch)
    )
    return pairs.where(num_matches >= F.greatest("one_needs", "other_needs"))


def _verify_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_bytes: int,
) -> DataFrame:
    """Return edges that give the same connected components as all similar pairs in each group."""

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / block_bytes)

    def hash_bucket(salt: int, num_buckets_col: str) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(salt)), F.col(num_buckets_col))

    block_counts = members.groupBy("group").agg(
        count_blocks(F.sum("weight")).alias("blocks")
    )
    large_groups = materialize_for_join(block_counts.where("blocks > 1"))
    members_with_counts = members.join(large_groups, "group", "left").fillna(
        {"blocks": 1}
    )
    # Hash each text into two blocks so that large components are connected across blocks.
    block_ids = F.array_distinct(
        F.array(hash_bucket(0, "blocks"), hash_bucket(1, "blocks"))
    )
    block_members = members_with_counts.withColumn("block", F.explode(block_ids))
    block_members = block_members.withColumns(
        {"shareable": F.col("n_shingles"), "component": F.col("node")}
    )
    edges = _find_spanning_links(block_members, texts, similarity, "group", "block")
    if large_groups.isEmpty():
        return edges

    edges = materialize(edges)
    candidates = _prune_candidates(
        members.join(large_groups, "group", "semi"), texts, similarity
    )
    clustered = with_component(candidates, edges)
    multi_component_groups = materialize_for_join(
        clustered.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max_by("component", "weight").alias("core"),
            count_blocks(F.max("weight")).alias("inner"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        .where(F.col("outer") > 0)
    )
    in_largest_component = F.col("component") == F.col("core")
    num_outer_blocks = F.col("outer")
    cross_block_members = (
        clustered.join(multi_component_groups, "group")
        .withColumn(
            "own",
            F.when(
                in_largest_component, num_outer_blocks + hash_bucket(0, "inner")
            ).otherwise(hash_bucket(0, "outer")),
        )
        .select(
            "*",
            explode_range(
                F.when(in_largest_component, num_outer_blocks).otherwise(
                    num_outer_blocks + F.col("inner")
                ),
                "met",
            ),
        )
        .where("own <> met")
        .withColumns({"low": F.least("own", "met"), "high": F.greatest("own", "met")})
    )
    return edges.union(
        _find_spanning_links(
            cross_block_members, texts, similarity, "group", "low", "high"
        )
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep members with enough ``shareable`` shingles, meaning those also found in another member."""

    def count_shingles(batches: Batches) -> Batches:
        for chunk in chunk_by_text_bytes(batches):
            shingle_sets = list(similarity.hashed_sets(chunk["text"]))
            nodes = np.repeat(
                chunk["node"].to_numpy(), [len(shingles) for shingles in shingle_sets]
            )
            values, first_indices, counts = np.unique(
                np.concatenate(shingle_sets), True, return_counts=True
            )
            yield pa.record_batch(
                [values, nodes[first_indices], counts], ["value", "node", "holders"]
            )

    member_texts = texts.join(
        materialize_for_join(members.select("node").distinct()), "node", "semi"
    )
    unshared_counts = (
        member_texts.mapInArrow(count_shingles, "value long, node long, holders long")
        .groupBy("value")
        .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
        .where("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    return (
        members.join(materialize_for_join(unshared_counts), "node", "left")
        .withColumn("shareable", F.expr("n_shingles - zeroifnull(unshared)"))
        .where(f"100 * shareable >= {similarity.percent} * n_shingles")
    )


def _find_spanning_links(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity, *tile_cols: str
) -> DataFrame:
    """Return at most one edge per text and tile, to the first node of its component in that tile."""

    def filter_by_sketch(batches: Batches) -> Iterator[tuple]:
        for tile_rows in runs(batches, *tile_cols):
            candidates = tile_rows.select([*tile_cols, "node"]).filter(
                similarity.with_likely_partner(tile_rows)
            )
            yield from batches_to_rows([candidates])

    def build_edges(batches: Batches) -> Iterator[tuple]:
        for tile_rows in runs(batches, *tile_cols):
            nodes = tile_rows["node"].to_numpy()
            roots = nodes[
                find_component_roots(
                    *similarity.links(tile_rows["text"]), len(tile_rows)
                )
            ]
            yield from np.column_stack([nodes, roots])[nodes != roots].tolist()

    tile_assignments = members.select(*tile_cols, "node")
    sketch_cols = ["sketch", "n_shingles", "needed", "shareable", "component"]
    sketches = by_key(
        members.select(*tile_assignments.columns, *sketch_cols), *tile_cols
    )
    candidates = materialize_for_join(
        map_rows(sketches, filter_by_sketch, tile_assignments.schema.toDDL())
    )
    texts_by_tile = by_key(texts.join(candidates, "node"), *tile_cols, order=["node"])
    return map_rows(texts_by_tile, build_edges, "node long, other long")
