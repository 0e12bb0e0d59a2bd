"""Compute row offsets with a distributed prefix sum, without forcing any group into a single task.

Rows are range-partitioned by the sort key. Each partition computes its own cumulative sum, and only
one total per partition is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clerkwork.llm.batches import Batches, counts_to_bounds
from clerkwork.llm.frames import materialize_for_join
from clerkwork.operators.scratch import materialize


def with_start_offsets(
    df: DataFrame,
    order_by: Sequence[str],
    size_expr: str = "1",
    group: str | None = None,
) -> DataFrame:
    """Add ``start``, the sum of ``size_expr`` over all preceding rows (by default, the row index).

    If ``group`` is given, rows are sorted by that column first (nulls first) and also get their
    group's ``group_start`` and ``group_size``. Rows with equal sort keys are placed consecutively.
    """
    sort_cols = [*filter(None, [group]), *order_by, "_row"]
    indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    sorted_df = (
        indexed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("_row")
    )
    sized_df = sorted_df.selectExpr(
        "*", f"bigint({size_expr}) AS _size", "spark_partition_id() AS _slice"
    )
    local_offsets_df = materialize(
        sized_df.mapInArrow(
            _append_start_offsets, f"{sized_df.schema.toDDL()}, start long"
        )
    )

    totals = (
        local_offsets_df.groupBy("_slice")
        .agg(F.sum("_size").alias("size"))
        .toArrow()
        .sort_by("_slice")
    )
    offsets = {
        "_slice": totals["_slice"],
        "_offset": counts_to_bounds(totals["size"].to_numpy())[:-1],
    }
    partition_offsets_df = F.broadcast(
        df.sparkSession.createDataFrame(pa.table(offsets))
    )
    result_df = local_offsets_df.join(partition_offsets_df, "_slice").withColumn(
        "start", F.expr("start + _offset")
    )
    if group is None:
        return result_df.select(*df.columns, "start")

    # Wrap the group in an array to make the join null-safe: arrays containing null compare equal.
    result_df = result_df.withColumn("_group", F.array(group))
    join_keys = ["_group", "_slice"]
    group_window = Window.partitionBy("_group")
    group_extents_df = result_df.groupBy(*join_keys).agg(
        F.min(F.min("start")).over(group_window).alias("group_start"),
        F.sum(F.sum("_size")).over(group_window).alias("group_size"),
    )
    result_df = result_df.join(materialize_for_join(group_extents_df), join_keys)
    return result_df.select(*df.columns, "start", "group_start", "group_size")


def _append_start_offsets(batches: Batches) -> Batches:
    running_total = np.int64(0)
    for batch in batches:
        bounds = running_total + counts_to_bounds(batch["_size"].to_numpy())
        running_total = bounds[-1]
        yield batch.append_column("start", pa.array(bounds[:-1]))
