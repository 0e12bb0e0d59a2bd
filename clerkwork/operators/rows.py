"""Common DataFrame transformations shared across pipelines."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a column's expression into every filter that references it, so a document
    would be parsed again for each condition. It cannot inline through a generator, and a
    generator that emits one row per input row has no other effect.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, using partial aggregation before the shuffle."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, using partial aggregation before the shuffle."""
    return _one_per_key(df, keys, order_by, F.max_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_fn(value_struct, F.struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching ``target`` rows with the non-key columns of ``changes``, including nulls.

    Include the row version in ``keys`` for optimistic locking: a row edited since the change was
    planned keeps its values. ``changes`` must not contain duplicate keys.
    """
    update_cols = [name for name in changes.columns if name not in keys]
    updates_df = changes.select(*keys, F.struct(*update_cols).alias("_change"))
    change = F.col("_change")
    update_exprs = {
        name: F.when(change.isNotNull(), change[name]).otherwise(
            F.col(name) if name in target.columns else None
        )
        for name in update_cols
    }
    new_cols = [name for name in update_cols if name not in target.columns]
    joined_df = target.join(updates_df, list(keys), "left")
    return joined_df.withColumns(update_exprs).select(*target.columns, *new_cols)
