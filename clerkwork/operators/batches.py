"""Utilities for splitting a DataFrame into batches for sequential processing."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.filesystem import FileSystem
from clerkwork.operators.scratch import materialize_with_count, new_scratch_path


def iter_batches(df: DataFrame, key: str, batch_size: int) -> Iterator[DataFrame]:
    """Yield batches of roughly ``batch_size`` rows. Empty input yields one empty batch.

    The data is written once, partitioned by batch, so each batch reads only its own rows.
    """
    if batch_size < 1:
        raise ValueError("the size of a batch must be positive")
    df, row_count = materialize_with_count(df)
    if row_count <= batch_size:
        yield df
        return
    spark = df.sparkSession
    num_batches = ceil(row_count / batch_size)
    fs = FileSystem(spark, root := new_scratch_path(spark))
    batched_df = df.withColumn("batch_no", F.pmod(F.xxhash64(key), F.lit(num_batches)))
    batched_df.repartition("batch_no").write.partitionBy("batch_no").parquet(root)
    for batch_no in range(num_batches):
        if fs.exists(partition_dir := f"{root}/batch_no={batch_no}"):
            yield spark.read.schema(df.schema).parquet(partition_dir)


def split_by_range(
    df: DataFrame, range_col: Column, max_batches: int
) -> list[DataFrame]:
    """Split into at most ``max_batches`` similarly sized batches by ascending ``range_col``.

    Intended for a small number of batches. ``range_col`` must be a non-null number, date or time.
    Every row is in exactly one batch, and rows with equal values are in the same batch.
    """
    if max_batches < 1:
        raise ValueError("the number of batches must be positive")
    probabilities = [i / max_batches for i in range(1, max_batches + 1)]
    quantiles = (
        df.agg(F.percentile_approx(range_col, probabilities, 50 * max_batches)).first()[
            0
        ]
        or []
    )
    batches, remaining_df = [], df
    for upper_bound in sorted(set(quantiles))[:-1]:
        batches.append(remaining_df.where(range_col <= upper_bound))
        remaining_df = df.where(range_col > upper_bound)
    return [*batches, remaining_df]
