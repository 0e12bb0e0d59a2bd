"""Connected components of a graph represented as an edge table.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), which take about log(n) iterations regardless of graph diameter.
Between iterations, each task contracts the edges in its partition, like a map-side combiner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.joins import lookup_join
from clerkwork.operators.scratch import materialize

EDGES_PER_CONTRACTION = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_contraction: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Return (node, component) for the nodes in the two-column ``edges`` table.

    The component ID is its smallest node. That node has no row of its own in the output.
    """
    src_col, dst_col = edges.columns
    parent_edges = edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    while True:
        parent_edges = materialize(
            _contract_within_partitions(parent_edges, edges_per_contraction).distinct()
        )
        if _is_star_forest(parent_edges):
            return parent_edges.withColumnRenamed("parent", "component")
        parent_edges = _small_star(
            materialize(_large_star(parent_edges))
        ).repartitionByRange("parent", "node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, parents)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.count("*").alias("n")
    )
    return degrees.where("parents > 0 AND n > 1").isEmpty()


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined_df = lookup_join(edges, grandparents, ["parent"], "left", spread_by=["node"])
    return joined_df.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = lookup_join(
        edges, _min_parent_per_node(edges), ["node"], spread_by=["parent"]
    )
    return joined_df.select(child.alias("node"), F.col("smallest").alias("parent"))


def _contract_within_partitions(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each partition's edges, in bounded chunks, into stars with the same connectivity."""

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(chunk["node"].chunks + chunk["parent"].chunks)
        node_ids = pc.unique(endpoints).sort()
        left, right = np.split(pc.index_in(endpoints, node_ids).to_numpy(), 2)
        indices = np.arange(len(node_ids))
        root = indices.copy()
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparent := root[root]) != root).any():
                root = grandparent
        children = indices[root != indices]
        return pa.record_batch(
            {"node": node_ids.take(children), "parent": node_ids.take(root[children])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while len(buffer) > chunk_size:
                yield contract_chunk(buffer.slice(0, chunk_size))
                buffer = buffer.slice(chunk_size)
        if buffer:
            yield contract_chunk(buffer)

    # Sort for determinism: a retried task forms the same chunks and so emits the same stars.
    return edges.sortWithinPartitions("parent", "node").mapInArrow(
        contract_partition, edges.schema
    )
