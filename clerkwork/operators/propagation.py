"""Label propagation along the edges of a directed graph until convergence."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.concurrency import run_concurrently
from clerkwork.operators.joins import many_to_many_join
from clerkwork.operators.rows import union_all
from clerkwork.operators.scratch import materialize, materialize_with_count

# The stride doubles only while the jump table stays within this multiple of the edge count.
MAX_JUMPS_PER_EDGE = 8
# Compact the per-iteration results beyond this count to keep the query plan from growing.
MAX_LAYERS = 6


def propagate_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, label, hops) for each label a node inherits, with the minimum hop count.

    ``labels`` is (node, label) and ``edges`` is (source, target).

    Breadth-first search would take one iteration per hop. This uses path doubling over jumps,
    which are walks of exactly ``stride`` edges: the labels from the last ``stride`` hops produce
    those of the next ``stride``. Doubling the stride after each iteration covers a chain in a
    logarithmic number of iterations. The stride stays unchanged when high-degree nodes would make
    the jump table too large.
    """
    jumps, edge_count = materialize_with_count(
        edges.select("source", "target").distinct()
    )
    nodes = jumps.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    layers = [
        materialize(labels.join(nodes, "node", "semi").withColumn("hops", F.lit(0)))
    ]
    reached = 0
    stride = 1
    budget = MAX_JUMPS_PER_EDGE * edge_count
    while True:
        if len(layers) > MAX_LAYERS:
            layers = [materialize(union_all(layers))]
        (new_labels, max_hops), doubled_jumps = run_concurrently(
            edges.sparkSession,
            partial(_advance, union_all(layers), jumps, reached, stride),
            partial(_double_jumps, jumps, budget),
        )
        layers.append(new_labels)
        reached += stride
        if max_hops != reached:
            return union_all(layers).where("hops > 0")
        if doubled_jumps is not None:
            jumps, stride = doubled_jumps, 2 * stride


def _advance(
    known: DataFrame, jumps: DataFrame, reached: int, stride: int
) -> tuple[DataFrame, int | None]:
    """Return the new labels in the ``stride`` hops after ``reached``, and their maximum hop count."""
    frontier = known.where(F.col("hops") > reached - stride).withColumnRenamed(
        "node", "source"
    )
    candidates = (
        many_to_many_join(frontier, jumps, ["source"])
        .groupBy(F.col("target").alias("node"), "label")
        .agg((F.min("hops") + stride).alias("hops"))
    )
    new_labels = materialize(candidates.join(known, ["node", "label"], "anti"))
    return new_labels, new_labels.agg(F.max("hops")).first()[0]


def _double_jumps(jumps: DataFrame, budget: int) -> DataFrame | None:
    """Return jumps of twice the length, or None if the degree-based estimate exceeds ``budget``."""
    endpoints = jumps.selectExpr(
        "stack(2, target, 1D, 0D, source, 0D, 1D) AS (node, arriving, leaving)"
    )
    walk_counts = endpoints.groupBy("node").agg(
        (F.sum("arriving") * F.sum("leaving")).alias("walks")
    )
    if (walk_counts.agg(F.sum("walks")).first()[0] or 0) > budget:
        return None
    first_jump = jumps.withColumnRenamed("target", "via")
    second_jump = jumps.withColumnRenamed("source", "via")
    return materialize(
        first_jump.join(second_jump, "via").select("source", "target").distinct()
    )
