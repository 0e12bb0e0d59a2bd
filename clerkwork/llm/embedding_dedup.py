"""Cluster near-duplicate embeddings by cosine similarity, using spherical-cap filters.

Each vector is indexed in its best-scoring filter (``home``) and probes every filter that scores
within a margin of the best. A filter's indexed vectors (hosts) are compared exactly with the
vectors that probe it (guests). A pair is missed only if neither probes the other's home filter.
With the default margin, that is about one in 20,000 pairs exactly at the threshold, and far fewer
above it.

Pairs are never materialized as rows. Dense filters are split into tiles, each of which emits a
link count and one spanning edge per vector. Exact duplicates are collapsed first. Vectors within
half the threshold angle of a shared centroid are all linked by the triangle inequality, so links
in these cliques are counted without pairwise comparison. Every dense filter contributes candidate
centroids, which avoids quadratic cost on tight clusters of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.batches import Batches, find_component_roots, runs
from clerkwork.llm.cap_filters import ProductCode, normalize_vectors
from clerkwork.llm.frames import (
    by_key,
    explode_range,
    materialize_for_join,
    map_rows,
    with_component_id,
)
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.scratch import materialize, materialize_with_count

FILTER_MARGIN = 2.5
TILE_ROWS = 1024
DENSE_FILTER_THRESHOLD = 16

_NO_CLIQUE = -1
_ROUNDING_TOLERANCE = 1e-7
_HOST_KEY = ["space", "filter", "hosts"]
_TILE_KEY = [*_HOST_KEY, "host_block", "guest_block"]


def find_embedding_duplicates(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.98,
    margin: float = FILTER_MARGIN,
    tile_rows: int = TILE_ROWS,
    crowd: int = DENSE_FILTER_THRESHOLD,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each (vec_id, embedding, label) row.

    Vectors with the same label and dimension are linked if their cosine similarity, in double
    precision, is at least ``min_cosine``. ``component_id`` is the smallest id in the row's
    connected component, and ``kept`` is true if that is the row's own id. A larger ``margin``
    improves recall at a higher cost. Clique centroids are computed for filters with at least
    ``crowd`` indexed vectors. Neither ``crowd`` nor ``tile_rows`` reduces recall.

    A row has no links if its label or vector is null, or if the vector is empty, zero or has a
    null or non-finite element. Duplicate rows count as separate vectors. ``component_id`` is null
    only if all ids in the component are null. Other columns are ignored, and empty input gives
    empty output.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    vector_hash = F.struct(
        *(F.xxhash64(F.lit(n), "label", "embedding") for n in (0, 1))
    )
    distinct_vectors, count = materialize_with_count(
        vectors.where(is_valid)
        .groupBy("label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("space", F.xxhash64("label", F.size("embedding")))
        .withColumns({"identity": vector_hash, "node": F.monotonically_increasing_id()})
        .sortWithinPartitions("space")
    )
    code = ProductCode.sized_for(count, margin * sqrt(2 - 2 * min_cosine))
    decoded = materialize(_assign_filters(distinct_vectors, code))
    centroids = _compute_centroids(decoded, min_cosine, crowd, tile_rows)
    assigned = _assign_cliques(decoded, centroids, min_cosine)
    tiles = _build_tiles(
        assigned, _build_probes(assigned, centroids, min_cosine, tile_rows), tile_rows
    )
    tile_links = materialize(_compared(tiles, min_cosine))

    clique_members = assigned.where(F.col("clique") != _NO_CLIQUE)
    clique_totals = clique_members.groupBy("space", "clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    members_with_totals = clique_members.join(
        materialize_for_join(clique_totals), ["space", "clique"]
    )
    links = tile_links.union(
        members_with_totals.selectExpr("node", "other", "total - copies")
    )
    nodes = distinct_vectors.select("node", "identity", "first_id", "copies")
    components = materialize(
        with_component_id(nodes, links.select("node", "other"), "first_id")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr(
            "identity", "copies - 1 + zeroifnull(links) AS links", "component_id"
        )
    )
    rows = vectors.select("vec_id", F.when(is_valid, vector_hash).alias("identity"))
    return lookup_join(
        rows, components, ["identity"], "left", spread_by=["vec_id"]
    ).selectExpr(
        "vec_id",
        "zeroifnull(links) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
        "vec_id <=> nvl(component_id, vec_id) AS kept",
    )


def _assign_filters(distinct_vectors: DataFrame, code: ProductCode) -> DataFrame:
    """Add each vector's ``home`` filter and the ``filters`` that it probes."""

    def decode(batches: Batches) -> Batches:
        chunks = (
            batch[n : n + 1024] for batch in batches for n in range(0, len(batch), 1024)
        )
        for rows in (rows for chunk in chunks for rows in runs([chunk], "space")):
            columns = [
                *rows.columns,
                *code.decode(normalize_vectors(rows["embedding"])),
            ]
            yield pa.record_batch(columns, [*rows.schema.names, "home", "filters"])

    df = distinct_vectors.select("node", "space", "copies", "embedding")
    return df.mapInArrow(decode, f"{df.schema.toDDL()}, home long, filters array<long>")


def _compute_centroids(
    decoded: DataFrame, min_cosine: float, crowd: int, tile_rows: int
) -> DataFrame:
    """Compute the unit centroids of each dense filter's clusters from a tile-sized sample."""

    def find_centroids(batches: Batches) -> Iterator[tuple]:
        for rows in runs(batches, "space", "home"):
            unit_vectors = normalize_vectors(rows["embedding"])
            adjacency = unit_vectors @ unit_vectors.T >= min_cosine
            for seed in np.argsort(-adjacency.sum(1), kind="stable"):
                if len(cluster := np.flatnonzero(adjacency[seed])) >= 4:
                    adjacency[:, cluster] = False
                    vector_sum, (seed_row,) = (
                        unit_vectors[cluster].sum(0),
                        rows.slice(seed, 1).to_pylist(),
                    )
                    centroid = vector_sum / np.linalg.norm(vector_sum)
                    fraction = len(cluster) / len(rows)
                    yield seed_row["space"], seed_row["home"], seed_row[
                        "node"
                    ], fraction * seed_row["count"], centroid

    dense_filters = (
        decoded.groupBy("space", "home").count().where(F.col("count") >= crowd)
    )
    dense_vectors = decoded.drop("filters").join(
        materialize_for_join(dense_filters), ["space", "home"]
    )
    sample = dense_vectors.where(F.pmod(F.xxhash64("embedding"), "count") < tile_rows)
    schema = "space long, filter long, clique long, size double, centre array<double>"
    return materialize(
        map_rows(
            by_key(sample, "space", "home", order=["node"]), find_centroids, schema
        )
    )


def _assign_cliques(
    decoded: DataFrame, centroids: DataFrame, min_cosine: float
) -> DataFrame:
    """Assign each vector to the largest ``clique`` with a nearby centroid in its probed filters.

    This lets a cluster share one centroid even if its members have different home filters.
    """
    if centroids.isEmpty():
        return decoded.withColumn("clique", F.lit(_NO_CLIQUE).cast("long"))
    probes = decoded.select("node", "space", F.explode("filters").alias("filter"))
    assignments = (
        lookup_join(probes, centroids, ["space", "filter"], spread_by=["node"])
        .join(decoded.select("node", "embedding"), "node")
        .where(_angle_to_centroid() <= acos(min_cosine) / 2 - _ROUNDING_TOLERANCE)
        .groupBy("node")
        .agg(F.max_by("clique", F.struct("size", "clique")).alias("clique"))
    )
    return materialize(
        decoded.join(assignments, "node", "left").fillna({"clique": _NO_CLIQUE})
    )


def _angle_to_centroid() -> Column:
    """Return the angle between ``embedding`` and ``centre``.

    The angle is null if the norm overflows or underflows. Such a vector is compared with all of
    its candidates.
    """

    def dot(other_col: str) -> Column:
        terms = F.zip_with("embedding", other_col, lambda a, b: a.cast("double") * b)
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)

    norm = F.sqrt(dot("embedding"))
    return F.when(
        norm.between(1e-100, 1e100), F.acos(F.least(dot("centre") / norm, F.lit(1.0)))
    )


def _build_index_entries(assigned: DataFrame) -> DataFrame:
    """Key each vector by its home filter (``filter``) and its clique (``hosts``)."""
    return assigned.withColumns({"filter": F.col("home"), "hosts": F.col("clique")})


def _block_count(name: str, tile_rows: int) -> Column:
    return F.ceil(F.count("*") / tile_rows).alias(name)


def _build_probes(
    assigned: DataFrame, centroids: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Build id-only probes of non-empty filters, pruning a vector's own clique and distant ones."""
    singleton_node = F.when(F.count("*") == 1, F.min("node")).alias("alone")
    buckets = (
        _build_index_entries(assigned)
        .groupBy(*_HOST_KEY)
        .agg(_block_count("host_blocks", tile_rows), singleton_node)
    )
    probes = materialize(
        assigned.select("node", "space", "clique", F.explode("filters").alias("filter"))
        .join(materialize(buckets), ["space", "filter"])
        .where(f"(clique = {_NO_CLIQUE} OR clique <> hosts) AND NOT node <=> alone")
        .select("node", *_HOST_KEY, "host_blocks")
    )
    targets_clique = F.col("hosts") != _NO_CLIQUE
    centroid_lookup = centroids.selectExpr("clique AS hosts", "centre")
    nearby_probes = (
        lookup_join(
            probes.where(targets_clique), centroid_lookup, ["hosts"], spread_by=["node"]
        )
        .join(assigned.select("node", "embedding"), "node")
        .where(
            F.zeroifnull(_angle_to_centroid())
            <= 1.5 * acos(min_cosine) + _ROUNDING_TOLERANCE
        )
    )
    return probes.where(~targets_clique).union(
        materialize(nearby_probes.select(*probes.columns))
    )


def _build_tiles(assigned: DataFrame, probes: DataFrame, tile_rows: int) -> DataFrame:
    """Partition the indexed and probing vectors, with their embeddings, by tile."""

    def assign_block(count_col: str, name: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col)).alias(name)

    index_entries = _build_index_entries(assigned)
    guest_blocks = _block_count("guest_blocks", tile_rows)
    probed_buckets = materialize(
        probes.groupBy(*_HOST_KEY, "host_blocks").agg(guest_blocks)
    )
    columns = [*_HOST_KEY, "node", "copies", "embedding", "home"]
    hosts = index_entries.join(probed_buckets, _HOST_KEY).select(
        *columns,
        assign_block("host_blocks", "host_block"),
        explode_range("guest_blocks", "guest_block"),
        "filters",
    )
    guests = (
        probes.drop("host_blocks")
        .join(probed_buckets, _HOST_KEY)
        .join(assigned.drop("space"), "node")
        .select(
            *columns,
            explode_range("host_blocks", "host_block"),
            assign_block("guest_blocks", "guest_block"),
        )
    )
    return by_key(
        hosts.unionByName(guests, allowMissingColumns=True), *_TILE_KEY, order=["node"]
    )


def _compared(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Compare the vectors in each tile and return one row per linked vector and tile.

    ``other`` is a node in the same connected component, and ``links`` is the link count.
    """

    def compare_tiles(batches: Batches) -> Iterator[tuple]:
        for tile in runs(batches, *_TILE_KEY):
            is_host = tile["filters"].is_valid().to_numpy(zero_copy_only=False)
            unit_vectors = normalize_vectors(tile["embedding"])
            left, right = np.nonzero(
                unit_vectors[is_host] @ unit_vectors[~is_host].T >= min_cosine
            )
            hosts = np.flatnonzero(is_host)[left]
            guests = np.flatnonzero(~is_host)[right]
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            if (nodes[hosts] != nodes[guests]).any():
                is_canonical = _canonical_pair_mask(tile, hosts, guests)
                hosts = hosts[is_canonical]
                guests = guests[is_canonical]
                link_counts = np.zeros(len(tile), np.int64)
                np.add.at(link_counts, hosts, copies[guests])
                np.add.at(link_counts, guests, copies[hosts])
                roots = nodes[find_component_roots(hosts, guests, len(tile))]
                yield from np.column_stack([nodes, roots, link_counts])[
                    link_counts > 0
                ].tolist()

    return map_rows(tiles, compare_tiles, "node long, other long, links long")


def _canonical_pair_mask(
    tile: pa.RecordBatch, hosts: np.ndarray, guests: np.ndarray
) -> np.ndarray:
    """Return a mask that deduplicates symmetric pairs.

    Two vectors that probe each other's home filter are paired twice. Keep the pair whose host has
    the lower home filter, breaking ties by node id.
    """
    nodes = tile["node"].to_numpy()
    home_filters = tile["home"].to_numpy()
    unique_filters, home_indices = np.unique(home_filters, return_inverse=True)
    probe_lists = tile["filters"]
    probe_indices = (
        pc.index_in(probe_lists.flatten(), pa.array(unique_filters))
        .fill_null(len(unique_filters))
        .to_numpy()
    )
    probe_matrix = np.zeros((len(tile), len(unique_filters) + 1), bool)
    probe_matrix[pc.list_parent_indices(probe_lists).to_numpy(), probe_indices] = True
    host_is_lower = np.where(
        home_filters[hosts] == home_filters[guests],
        nodes[hosts] < nodes[guests],
        home_filters[hosts] < home_filters[guests],
    )
    return host_is_lower | ~probe_matrix[hosts, home_indices[guests]]
