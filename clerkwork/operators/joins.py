"""Skew-resistant joins for data in which one key has a large share of the rows.

Spark's adaptive skew join handling does not apply when the other side was just aggregated on the
join key or a later step relies on the join's partitioning, and it only considers input bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.scratch import materialize_with_count
from clerkwork.operators.skew import SkewEstimate

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SHARD = 256


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is within the limit."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize the distinct keys for use as a join filter, with a broadcast hint if small."""
    return broadcast_if_small(*materialize_with_count(df.select(*keys).distinct()))


def repartition_across_cores(df: DataFrame, *keys: str, tasks: int = 1) -> DataFrame:
    """Repartition small but compute-heavy rows into at least ``tasks`` partitions.

    Adaptive query execution sizes partitions by bytes and would coalesce such rows into a few
    tasks. It does not override an explicit partition count.
    """
    spark = df.sparkSession
    return df.repartition(max(tasks, spark.sparkContext.defaultParallelism), *keys)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    outline: DataFrame | None = None,
) -> DataFrame:
    """Inner, left or semi join many rows per key to a lookup table with one or a few per key.

    Unless ``df`` is small or Spark will broadcast the lookup table, the rows of each hot key
    (including null) are salted and the key's lookup rows are replicated to every salt value.
    The salt is a hash of ``spread_by``, columns that distinguish rows with the same key.
    ``outline`` is a cheaper DataFrame with roughly the same keys as ``df``, used to detect hot keys.
    """
    keys = list(keys)
    skip_salting = _has_small_inputs(df) or _will_be_broadcast(lookup_df)
    skew = (
        None
        if skip_salting
        else SkewEstimate.of(df if outline is None else outline, keys)
    )
    if skew is None:
        return df.join(lookup_df, keys, how)
    shard_counts = broadcast_if_small(*materialize_with_count(skew.pieces("_shards")))
    salted_df = _salt_rows(df, shard_counts, keys, spread_by)
    replicated_df = _replicate_rows(lookup_df, shard_counts, keys)
    return salted_df.join(replicated_df, [*keys, "_shard"], how).drop("_shard")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Inner join two DataFrames, salting keys that have modest input but large join output.

    The right rows of such a key are salted into shards, and its left rows are replicated to each
    shard so the shards can be joined in separate tasks.
    """
    keys = list(keys)
    shards_per_key = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_shard).alias("_shards")
    )
    shard_counts, hot_key_count = materialize_with_count(
        shards_per_key.where("_shards > 1")
    )
    if not hot_key_count:
        return lookup_join(left, right, keys, spread_by=left.columns)
    shard_counts = broadcast_if_small(shard_counts, hot_key_count)
    join_keys = [*keys, "_shard"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated_df = _replicate_rows(left, shard_counts, keys).repartition(
        num_partitions, *join_keys
    )
    salted_df = _salt_rows(right, shard_counts, keys, right.columns).repartition(
        num_partitions, *join_keys
    )
    return replicated_df.join(salted_df, join_keys).drop("_shard")


def _has_small_inputs(df: DataFrame) -> bool:
    """Return whether the total size of the input files is within Spark's broadcast threshold."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return _within_broadcast_threshold(df, map(scans.apply, range(scans.size())))


def _will_be_broadcast(df: DataFrame) -> bool:
    return _within_broadcast_threshold(df, [df._jdf.queryExecution().optimizedPlan()])


def _within_broadcast_threshold(df: DataFrame, plans: Iterable) -> bool:
    """Check the size estimates shown by ``explain("cost")``, which PySpark does not expose."""
    size_bytes = sum(int(str(plan.stats().sizeInBytes())) for plan in plans)
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _salt_rows(
    df: DataFrame, shard_counts: DataFrame, keys: list[str], spread_by: Sequence[str]
) -> DataFrame:
    row_hash = F.xxhash64(*spread_by)
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    shard = F.when(has_null_key, row_hash).otherwise(
        F.pmod(row_hash, F.nvl("_shards", F.lit(1)))
    )
    return df.join(shard_counts, keys, "left").select(
        *df.columns, shard.alias("_shard")
    )


def _replicate_rows(
    df: DataFrame, shard_counts: DataFrame, keys: list[str]
) -> DataFrame:
    shard_ids = F.expr("explode(sequence(0, coalesce(_shards, 1) - 1)) AS _shard")
    return df.join(shard_counts, keys, "left").select(*df.columns, shard_ids)
