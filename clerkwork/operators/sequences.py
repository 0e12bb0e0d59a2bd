"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task, which fails when one device or client
has a third of all rows. This module range-partitions such hot groups into contiguous slices,
using sampled boundaries. A running aggregate is then the window result within the slice, merged
with the aggregate of the preceding slices. Sampling only affects load balancing; results are
exact for any boundaries. Without a hot group, a regular window is used.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clerkwork.operators.joins import broadcast_if_small
from clerkwork.operators.rows import with_columns_once
from clerkwork.operators.scratch import materialize, materialize_with_count
from clerkwork.operators.skew import SAMPLES_PER_SPLIT, SkewEstimate, get_min_hot_rows

_SLICE_COLUMN = "_slice"
_UNSPLIT_SLICE = 0


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate within a group, including or excluding the current row."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    """Combines the result within a slice with the aggregate of the preceding slices."""
    includes_current: bool = True
    depends_on_order: bool = False

    def over(self, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.includes_current else -1
        return self.fold(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def of_slice(self, sort_key: Column) -> Column:
        if self.depends_on_order:
            return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))
        return self.fold(self.value)


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum, including the current row. ``value`` must not be null."""
    return RunningAggregate(value, F.sum, operator.add)


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Return the cumulative count of all rows, or those matching ``condition``, including the current row."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def previous_max(value: Column) -> RunningAggregate:
    return replace(running_max(value), includes_current=False)


def running_last(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(
        value, partial(F.last, ignorenulls=True), F.coalesce, depends_on_order=True
    )


def previous_value(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return replace(running_last(value), includes_current=False)


@dataclass(frozen=True)
class _SliceBoundaries:
    points: DataFrame
    """One row per hot group, with the sorted array of sort keys at which new slices start."""
    count: int
    slice_rows: int
    within_copies: bool
    """Whether the duplicates of a single row fill an entire slice."""


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and sorted within each group. Chained scans share one shuffle and sort."""

    _rows: DataFrame
    _keys: list[str]
    _order: list[str]
    _cuts: _SliceBoundaries | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group and order ``df``, which is evaluated several times and should be cheap to compute.

        Within a group, only exact duplicates may tie on ``order_by``. If duplicates are possible,
        call ``without_copies`` before counting.
        """
        keys, order_by = list(keys), list(order_by)
        boundaries = _find_slice_boundaries(df, keys, order_by)
        if boundaries is not None:
            df = df.distinct() if boundaries.within_copies else df
            df = _assign_slices(df, boundaries, keys, order_by)
        return cls(df, keys, order_by, boundaries)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN)

    @property
    def is_sliced(self) -> bool:
        return self._cuts is not None

    @property
    def _partition(self) -> list[str]:
        return [*self._keys, _SLICE_COLUMN] if self.is_sliced else self._keys

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*self._order)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a row-wise transformation, which may only add columns or filter rows."""
        return replace(self, _rows=func(self._rows))

    def partitioned(self) -> OrderedGroups:
        """Repartition now, so the shuffle happens before later steps widen the rows."""
        return replace(self, _rows=self._rows.repartition(*self._partition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return replace(self, _rows=self._rows.withColumns(columns))

    def where(self, condition: Column | str) -> OrderedGroups:
        return replace(self, _rows=self._rows.where(condition))

    def select(self, *columns: Column | str) -> OrderedGroups:
        """Select the given columns along with the group keys and sort columns."""
        return replace(
            self, _rows=self._rows.select(*self._partition, *self._order, *columns)
        )

    def join(self, lookup_df: DataFrame, how: str) -> OrderedGroups:
        """Join a table with one row per key, replicating each hot group's row across its slices."""
        if self.is_sliced:
            slice_ids = F.when(
                F.isnotnull("_cuts"), F.sequence(F.lit(1), F.size("_cuts") + 1)
            )
            lookup_df = lookup_df.join(self._cuts.points, self._keys, "left").select(
                *lookup_df.columns,
                F.explode(slice_ids.otherwise(F.lit([_UNSPLIT_SLICE]))).alias(
                    _SLICE_COLUMN
                ),
            )
        return replace(self, _rows=self._rows.join(lookup_df, self._partition, how))

    def without_copies(self, uneventful: Column | None = None) -> OrderedGroups:
        """Deduplicate the rows and optionally collapse runs of rows matching ``uneventful``.

        Only the first and last row of each run are guaranteed to be kept, so later scans process
        far less data. ``weight`` is the number of distinct rows that each retained row represents.
        """
        window = self._window
        is_inside_run = F.lit(False)
        if uneventful is not None:
            prev_matches, next_matches = (
                shift(uneventful, 1, False).over(window) for shift in (F.lag, F.lead)
            )
            is_inside_run = prev_matches & uneventful & next_matches
        deduped_df = (
            self._rows.withColumns(
                {"_rank": F.dense_rank().over(window), "_inside": is_inside_run}
            )
            .where("NOT _inside")
            .withColumn("weight", F.col("_rank") - F.lag("_rank", 1, 0).over(window))
            .where("weight > 0")
            .drop("_rank", "_inside")
        )
        if self.is_sliced:
            deduped_df = materialize(deduped_df)
            if deduped_df.where(
                F.col(_SLICE_COLUMN) != _UNSPLIT_SLICE
            ).count() <= get_min_hot_rows(deduped_df.sparkSession):
                return replace(self, _rows=deduped_df.drop(_SLICE_COLUMN), _cuts=None)
        return replace(self, _rows=deduped_df)

    def scan(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one column per running aggregate."""
        window = self._window
        windowed = self.with_columns(
            **{name: agg.over(window) for name, agg in aggregates.items()}
        )
        if not self.is_sliced:
            return windowed
        joined_df = windowed._rows.join(
            self._carried(aggregates), self._partition, "left"
        )
        merged_columns = {
            name: F.coalesce(agg.merge(F.col(name), F.col(f"_carried.{name}")), name)
            for name, agg in aggregates.items()
        }
        return replace(
            self, _rows=joined_df.withColumns(merged_columns).drop("_carried")
        )

    def mark_slice_ends(self, flag_col: str) -> OrderedGroups:
        """Flag the last row of each slice, a small subset that includes every group's last row."""
        return self.with_columns(
            **{flag_col: F.lead(F.lit(True)).over(self._window).isNull()}
        )

    def with_neighbours(
        self,
        position_col: str,
        max_offset: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window columns that read at most ``max_offset`` preceding or following rows.

        ``position_col`` names a ``running_count`` column. Rows near a block boundary are
        replicated into the adjacent block.
        """
        if not self.is_sliced:
            return self._rows.withColumns(build_columns(self._window))
        block_size = max(self._cuts.slice_rows, 4 * max_offset)
        first_block, own_block, last_block = (
            F.floor((F.col(position_col) + offset) / block_size)
            for offset in (-max_offset, 0, max_offset)
        )
        window = Window.partitionBy(*self._keys, "_block").orderBy(position_col)
        return (
            self.rows.withColumn(
                "_block",
                F.explode(F.sequence(F.greatest(first_block, F.lit(0)), last_block)),
            )
            .withColumns(build_columns(window))
            .where(F.col("_block") == own_block)
            .drop("_block")
        )

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per slice of a hot group, with each aggregate over the preceding slices."""
        sort_key = F.struct(*self._order)
        slice_totals_df = (
            self._rows.where(F.col(_SLICE_COLUMN) != _UNSPLIT_SLICE)
            .groupBy(*self._partition)
            .agg(
                *(
                    agg.of_slice(sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        preceding_window = (
            Window.partitionBy(*self._keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = (
            agg.fold(F.col(name)).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        )
        prefix_df = slice_totals_df.select(
            *self._partition, F.struct(*prefix_aggs).alias("_carried")
        )
        return broadcast_if_small(*materialize_with_count(prefix_df))


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a consecutive global row number starting at 1, computed in parallel."""
    single_group = OrderedGroups.of(
        with_columns_once(df, _all=F.lit(0)), ["_all"], order_by
    )
    return single_group.scan(**{output_col: running_count()}).rows.drop("_all")


def _find_slice_boundaries(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> _SliceBoundaries | None:
    if (skew := SkewEstimate.of(df, keys)) is None:
        return None
    slice_rows = skew.piece_rows
    samples_per_slice = min(SAMPLES_PER_SPLIT, slice_rows)
    group_window = Window.partitionBy(*keys)
    boundaries_df = (
        df.select(*keys, F.struct(*order_by).alias("_cut"))
        .sample(samples_per_slice / slice_rows, seed=0)
        .withColumn("_rank", F.row_number().over(group_window.orderBy("_cut")))
        .withColumn("_sampled", F.count("*").over(group_window))
        .where(
            (F.col("_sampled") > 4 * samples_per_slice)
            & (F.col("_rank") % samples_per_slice == 0)
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
    )
    boundaries_df = materialize(boundaries_df)
    count, has_duplicates = boundaries_df.selectExpr(
        "sum(size(_cuts))",
        "bool_or(size(filter(_cuts, (cut, i) -> cut = get(_cuts, i + 1))) > 0)",
    ).first()
    return (
        _SliceBoundaries(
            broadcast_if_small(boundaries_df, count), count, slice_rows, has_duplicates
        )
        if count
        else None
    )


def _assign_slices(
    df: DataFrame, boundaries: _SliceBoundaries, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Assign 1-based slice ids within hot groups, using a binary search unrolled into projections."""
    split_points = F.col("_cuts")
    search_index = F.col("_passed")
    sort_key = F.col("_place")
    df = df.join(boundaries.points, keys, "left")
    df = df.withColumns({"_passed": F.lit(0), "_place": F.struct(*order_by)})
    for bit in reversed(range(boundaries.count.bit_length())):
        reaches_boundary = F.get(split_points, search_index + (2**bit - 1)) <= sort_key
        df = df.withColumn(
            "_passed",
            F.when(reaches_boundary, search_index + 2**bit).otherwise(search_index),
        )
    slice_id = F.when(split_points.isNull(), _UNSPLIT_SLICE).otherwise(search_index + 1)
    return with_columns_once(df, **{_SLICE_COLUMN: slice_id}).drop(
        "_cuts", "_passed", "_place"
    )
