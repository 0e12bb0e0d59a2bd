"""Merkle trees whose nodes are labelled with nested intervals instead of parent pointers.

Each node has a ``tree`` ID, that tree's leaf count (``size``), the ranks of the ``first`` and
``last`` leaves it covers, and a ``digest``. A node's ancestors are the higher-level nodes whose
intervals contain its own. Its siblings under an ancestor are the children of that ancestor whose
intervals do not overlap its own.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.rows import union_all
from clerkwork.operators.scratch import materialize

LABEL_COLUMNS = ("tree", "size", "first", "last")
IS_ROOT = "last - first + 1 = size"
# A containment join bucket spans as many levels as possible within this many bottom-level nodes.
BUCKET_WIDTH = 100


def _max_tree_height(leaves: DataFrame, arity: int) -> int:
    """Return the number of levels above the leaves in the largest tree, with a minimum of one."""
    (max_size,) = leaves.agg(F.max("size")).first()
    return next(height for height in count(1) if arity**height >= (max_size or 0))


def build_inner_nodes(leaves: DataFrame, arity: int) -> DataFrame:
    """Build all inner nodes, each with its ``level`` and its ``children`` in left-to-right order.

    Until a tree is reduced to its root, every ``arity`` consecutive nodes (possibly fewer in the
    last group) get a parent whose digest is the SHA-256 of their concatenated hex digests.
    """
    level_dfs, current_df = [], leaves
    children = F.sort_array(F.collect_list(F.struct("first", "last", "digest")))
    for level in range(1, _max_tree_height(leaves, arity) + 1):
        parent_index = F.expr(f"first div {arity**level}").alias("run")
        parents_df = (
            current_df.where(f"NOT {IS_ROOT}")
            .groupBy("tree", "size", parent_index)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sha2(F.array_join(children["digest"], ""), 256).alias("digest"),
                children.alias("children"),
            )
        )
        current_df = materialize(parents_df.drop("run"))
        level_dfs.append(current_df.withColumn("level", F.lit(level)))
    return union_all(level_dfs)


def with_merkle_paths(
    leaves: DataFrame, nodes: DataFrame, roots: DataFrame, arity: int
) -> DataFrame:
    """Add a Merkle ``path`` to distinct leaf rows: the ``before`` and ``after`` siblings per level.

    ``roots`` has one row per tree: tree, size, the ``path`` that continues above its root, and any
    other columns to propagate to its leaves.

    Levels are processed top-down, a few at a time, in buckets of one small subtree each. This
    avoids skewed join keys, even for roots. The upper part of a path is built once per bucket,
    which keeps shuffle size linear in the number of leaves; full leaf paths are never shuffled.
    """
    bucket_depth = next(
        levels for levels in count(1) if arity ** (levels + 1) > BUCKET_WIDTH
    )
    inherited_cols = roots.drop("tree", "size").columns
    upper_paths: list[DataFrame] = []
    for base_level in reversed(range(0, _max_tree_height(roots, arity), bucket_depth)):
        span = arity ** (base_level + bucket_depth)
        bucket = F.expr(f"first div {span}").alias("bucket")
        base_df = (
            nodes.where(f"level = {base_level} AND NOT {IS_ROOT}").select(
                *LABEL_COLUMNS
            )
            if base_level
            else leaves
        )
        ancestors_df = nodes.where(
            F.col("level").between(base_level + 1, base_level + bucket_depth)
        )
        bucket_roots_df = union_all(
            [
                roots.where(f"size <= {span}").selectExpr("*", "0L AS first"),
                *upper_paths,
            ]
        )
        paths_df = (
            _join_ancestor_siblings(
                base_df.select("*", bucket), ancestors_df.select("*", bucket)
            )
            .join(
                bucket_roots_df.select("tree", bucket, *inherited_cols),
                ["tree", "bucket"],
            )
            .withColumn("path", F.concat("steps", "path"))
            .select(*base_df.columns, *inherited_cols)
        )
        upper_paths = [paths_df]
    return upper_paths[0]


def _join_ancestor_siblings(base_df: DataFrame, ancestors_df: DataFrame) -> DataFrame:
    """Join nodes to same-bucket ancestors by interval containment and collect siblings per level."""
    aliased_cols = (
        f"{name} AS _{name}" for name in ("tree", "bucket", "first", "last")
    )
    ancestors_df = ancestors_df.selectExpr(*aliased_cols, "level", "children")
    join_condition = F.expr(
        "tree = _tree AND bucket = _bucket AND _first <= first AND last <= _last"
    )
    step = F.struct(
        F.filter("children", lambda child: child.last < F.col("first"))["digest"].alias(
            "before"
        ),
        F.filter("children", lambda child: child.first > F.col("last"))["digest"].alias(
            "after"
        ),
    )
    steps = F.collect_list(
        F.when(F.isnotnull("level"), F.struct("level", step.alias("step")))
    )
    joined_df = base_df.join(ancestors_df, join_condition, "left")
    return joined_df.groupBy(*base_df.columns).agg(
        F.sort_array(steps)["step"].alias("steps")
    )


def compute_root_from_path(digest: Column | str, path: Column | str) -> Column:
    """Compute the Merkle root from a leaf's digest and the siblings on its path."""
    return F.aggregate(
        path,
        digest,
        lambda acc, step: F.sha2(F.concat_ws("", step.before, acc, step.after), 256),
    )


def flatten_siblings(path: Column | str) -> Column:
    """Return all sibling digests on a path, ordered by level and then from left to right."""
    return F.flatten(F.transform(path, lambda step: F.concat(step.before, step.after)))
