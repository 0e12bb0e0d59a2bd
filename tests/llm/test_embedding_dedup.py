from __future__ import annotations

from math import inf, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clerkwork.llm import embedding_dedup, queries
from clerkwork.llm.cap_filters import ProductCode, _generate_codebooks
from clerkwork.llm.embedding_dedup import FILTER_MARGIN, find_embedding_duplicates
from tests.llm.support import (
    make_df,
    connected_component_labels,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_table_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    component_ids = connected_component_labels(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = (adjacency.sum(1) - 1).tolist()
    return [
        (n, degree, component_ids[n], component_ids[n] == n)
        for n, degree in zip(component_ids, degrees)
    ]


def test_decode_returns_exactly_the_filters_within_margin():
    unit_vectors = unit(np.random.default_rng(0).normal(size=(50, 20)))
    best_filters, filter_lists = ProductCode(3, 12, 0.8).decode(unit_vectors)
    a, b, c = (unit_vectors @ codebook for codebook in _generate_codebooks(20, 3, 12))
    products = (
        a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]
    ).reshape(50, -1)
    assert best_filters.tolist() == products.argmax(1).tolist()
    assert filter_lists.to_pylist() == [
        np.flatnonzero(p >= p.max() - 0.8).tolist() for p in products
    ]


def test_high_recall_for_pairs_at_similarity_threshold():
    base, noise = unit(np.random.default_rng(1).normal(size=(2, 5000, 64)))
    orthogonal = unit(noise - base * (noise * base).sum(1, keepdims=True))
    code = ProductCode.sized_for(50_000, FILTER_MARGIN * 0.2)
    best_filters, filter_lists = zip(
        code.decode(base), code.decode(0.98 * base + (1 - 0.98**2) ** 0.5 * orthogonal)
    )
    pairs = zip(*best_filters, *(filters.to_pylist() for filters in filter_lists))
    assert (
        np.mean(
            [a in b_filters or b in a_filters for a, b, a_filters, b_filters in pairs]
        )
        > 0.999
    )


def test_query_matches_brute_force(spark, medium_data):
    rows = [tuple(row.values()) for row in read_table_rows(medium_data, "embeddings")]
    assert_rows(queries.embedding_dedup(spark, medium_data), brute_force(rows))


def test_skewed_groups_in_small_tiles_match_brute_force(shuffling_spark):
    rng = np.random.default_rng(2)
    centroids = unit(rng.normal(size=(100, 32)))
    cluster_ids = np.concatenate([np.zeros(400, int), rng.integers(100, size=400)])
    vectors = centroids[cluster_ids] + rng.normal(size=(800, 32)) * rng.uniform(
        0, 0.04, (800, 1)
    )
    vectors = np.concatenate([vectors, vectors[rng.integers(380, 420, size=200)]])
    rows = [
        (n * 37 % 1000, vector, int(n % 7 == 0))
        for n, vector in enumerate(vectors.tolist())
    ]
    vectors = make_df(shuffling_spark, rows, VECTOR_SCHEMA)
    result_df = find_embedding_duplicates(vectors, margin=4, tile_rows=40, crowd=4)
    assert_rows(result_df, brute_force(rows))


def test_small_dense_clusters_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    num_clusters = 1100
    cluster_size = 80
    rng = np.random.default_rng(3)
    vectors = unit(rng.normal(size=(num_clusters, 24))).repeat(cluster_size, 0)
    vectors += rng.normal(scale=0.002, size=vectors.shape)
    columns = {"vec_id": range(len(vectors)), "embedding": list(vectors)}
    comparison_counts = []
    original_compare = embedding_dedup._compared

    def compare_spy(tiles, min_cosine):
        per_tile = F.expr("count(filters) * count_if(filters IS NULL) AS products")
        comparison_counts.extend(
            tiles.groupBy(*embedding_dedup._TILE_KEY)
            .agg(per_tile)
            .toArrow()["products"]
        )
        return original_compare(tiles, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_compared", compare_spy)
    result_df = find_embedding_duplicates(
        spark.createDataFrame(pa.table(columns)).withColumn("label", F.lit(0))
    )
    is_correct = f"n_links = {cluster_size - 1} AND component_id = vec_id - vec_id % {cluster_size}"
    assert result_df.where(is_correct).count() == len(vectors)
    assert (
        sum(count.as_py() for count in comparison_counts) < num_clusters * cluster_size
    )


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    expected = [
        *[(1, [1.0, 0.0], 1, 4, 1, True)] * 2,
        (2, [1e300, -0.0], 1, 4, 1, False),
        (3, [1.0, -0.0], 1, 4, 1, False),
        (None, [1.0, 0.1], 1, 4, 1, False),
        (4, [1.0, 0.0], 2, 0, 4, True),
        (5, [1.0, 0.0, 0.0], 1, 0, 5, True),
        (6, [-1.0], 1, 0, 6, True),
        *[(7, [1.0, 0.0], None, 0, 7, True)] * 2,
        *[
            (10 + n, vector, 1, 0, 10 + n, True)
            for n, vector in enumerate(invalid_vectors * 2)
        ],
    ]
    vectors = with_conflicting_columns(
        make_df(spark, [row[:3] for row in expected], VECTOR_SCHEMA), "node", "kept"
    )
    assert_rows(
        find_embedding_duplicates(vectors), [(row[0], *row[3:]) for row in expected]
    )


def test_empty_table(spark):
    assert find_embedding_duplicates(make_df(spark, [], VECTOR_SCHEMA)).collect() == []
