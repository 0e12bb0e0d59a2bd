from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest

from clerkwork.operators import propagation
from clerkwork.operators.components import connected_components
from tests.support import assert_rows


@pytest.mark.parametrize("edges_per_contraction", [4, 1_000_000])
def test_connected_components_handles_shuffled_chain_star_and_self_loop(
    spark, edges_per_contraction
):
    chain = Random(1).sample(range(300), 300)
    star = [(500, leaf) for leaf in range(400, 460)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, *star, (900, 900)], "a long, b long"
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (n, 400) for n in [*range(401, 460), 500]
    ]
    assert_rows(
        connected_components(edges_df.repartition(5), edges_per_contraction), expected
    )


def propagate_labels_iteratively(
    labels: list[tuple], edges: list[tuple]
) -> list[tuple]:
    visited, propagated, hops = set(labels), [], 1
    while (
        frontier := {
            (dst, label) for node, label in visited for src, dst in edges if src == node
        }
        - visited
    ):
        propagated += [(*node_label, hops) for node_label in frontier]
        visited, hops = visited | frontier, hops + 1
    return propagated


GRAPHS = {
    "long cycle": [(node, (node + 1) % 70) for node in range(70)],
    "hub with a tail": [
        *((node, 99) for node in range(40)),
        *((99, node) for node in range(40, 80)),
        *pairwise(range(79, 84)),
    ],
    "random": [tuple(Random(seed).sample(range(40), 2)) for seed in range(55)],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_propagate_labels_returns_minimum_hop_counts(spark, graph):
    labels = [(0, "x"), (9, "x"), (5, "y"), (12, "z"), (1000, "alone")]
    propagated_df = propagation.propagate_labels(
        spark.createDataFrame(labels, "node int, label string"),
        spark.createDataFrame(GRAPHS[graph], "source int, target int"),
    )
    assert_rows(propagated_df, propagate_labels_iteratively(labels, GRAPHS[graph]))
