from __future__ import annotations

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from clerkwork.operators import sequences
from clerkwork.operators.sequences import OrderedGroups
from tests.support import assert_rows, physical_plan

SCHEMA = "key string, at int, value int"


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows for one hot key with a long run of null values, plus several small groups."""
    rng = Random(3)
    keys = ["hot"] * 400 + [rng.choice("abcdefgh") for _ in range(60)]
    values = [
        None if 100 < at < 200 else rng.choice([None, *range(9)]) for at in range(460)
    ]
    return list(zip(keys, range(460), values))


def groups(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]


def test_groups_are_sliced_only_in_strained_session(spark, strained_spark, rows):
    assert not OrderedGroups.of(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["at"]
    ).is_sliced
    assert OrderedGroups.of(
        strained_spark.createDataFrame(rows, SCHEMA), ["key"], ["at"]
    ).is_sliced


def test_running_aggregates_match_python_reference(session, rows):
    value = F.col("value")
    scanned = OrderedGroups.of(
        session.createDataFrame(rows, SCHEMA), ["key"], ["at"]
    ).scan(
        count=sequences.running_count(value.isNotNull()),
        highest=sequences.running_max(value),
        highest_before=sequences.previous_max(value),
        latest=sequences.running_last(value),
        previous=sequences.previous_value(value),
    )
    expected = []
    for group in groups(rows):
        seen = []
        for row in group:
            preceding = [*seen]
            seen += [] if row[2] is None else [row[2]]
            maxima = (max(seen, default=None), max(preceding, default=None))
            expected.append(
                (*row, len(seen), *maxima, [None, *seen][-1], [None, *preceding][-1])
            )
    assert_rows(scanned.rows, expected)


def test_deduplication_collapses_runs_but_preserves_boundaries_and_counts(
    session, rows
):
    duplicated_df = session.createDataFrame(rows + rows[::3] + [rows[50]] * 300, SCHEMA)
    collapsed = (
        OrderedGroups.of(duplicated_df, ["key"], ["at"])
        .without_copies(uneventful=F.isnull("value"))
        .scan(position=sequences.running_sum(F.col("weight")))
    )
    positions = [(row.at, row.position) for row in collapsed.rows.collect()]
    retained_positions = dict(positions)
    assert len(positions) == len(retained_positions) < len(rows)
    for group in groups(rows):
        for position, (_, at, _) in enumerate(group, 1):
            window_rows = group[max(position - 2, 0) : position + 1]
            assert at in retained_positions or (
                len(window_rows) == 3 and all(row[2] is None for row in window_rows)
            )
            assert retained_positions.get(at, position) == position


def test_lag_and_lead_cross_slice_boundaries(session, rows):
    def build_offset_columns(window):
        return {
            "back": F.lag("at", 3).over(window),
            "ahead": F.lead("at", 3).over(window),
        }

    ordered_groups = OrderedGroups.of(
        session.createDataFrame(rows, SCHEMA), ["key"], ["at"]
    )
    result_df = ordered_groups.scan(n=sequences.running_count()).with_neighbours(
        "n", 3, build_offset_columns
    )
    expected = []
    for group in groups(rows):
        padded = [None] * 3 + [row[1] for row in group] + [None] * 3
        expected += zip(padded[3:], padded, padded[6:])
    assert_rows(result_df.select("at", "back", "ahead"), expected)


def test_join_matches_lookup_row_in_every_slice(session, rows):
    names = {"hot": "H", "a": "A", "absent": "X"}
    lookup_df = session.createDataFrame(list(names.items()), "key string, name string")
    ordered_groups = OrderedGroups.of(
        session.createDataFrame(rows, SCHEMA), ["key"], ["at"]
    )
    assert_rows(
        ordered_groups.join(lookup_df, "left").rows,
        [(*r, names.get(r[0])) for r in rows],
    )


def test_hot_key_with_a_third_of_rows_is_spread_across_partitions(spark):
    # Disable AQE coalescing, which would merge this table of a few megabytes into two partitions.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(600_000).selectExpr(
        "if(id < 200000, 0, id div 100) AS key", "id"
    )
    counted_df = (
        OrderedGroups.of(skewed_df, ["key"], ["id"])
        .scan(n=sequences.running_count())
        .rows
    )
    hot_key_df = counted_df.withColumn("task", F.spark_partition_id()).where(
        "key = 0 AND n = id + 1"
    )
    partition_sizes = [
        row["count"] for row in hot_key_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 120_000


def test_chained_scans_share_one_shuffle_and_sort(spark, rows):
    ordered_groups = OrderedGroups.of(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["at"]
    ).without_copies()
    chained = ordered_groups.scan(n=sequences.running_count()).scan(
        m=sequences.previous_max(F.col("n"))
    )
    plan = physical_plan(chained.rows)
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_row_numbers_are_consecutive(session, rows):
    numbered_df = sequences.with_row_number(
        session.createDataFrame(rows, SCHEMA), "n", ["at"]
    )
    assert_rows(numbered_df, [(*row, row[1] + 1) for row in rows])
