from __future__ import annotations

import random
from collections import defaultdict

from clerkwork.llm import line_dedup, queries
from clerkwork.llm.frames import with_text_hash
from clerkwork.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    make_df,
    lower,
    prose,
    run_reference_query,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan

NOTICE = "All rights are reserved."


def brute_force(rows, select_owner):
    def normalize(line):
        return lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        k: select_owner(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_query_matches_reference_sql(spark, medium_data):
    assert_rows(
        queries.line_dedup(spark, medium_data),
        run_reference_query("line_dedup", medium_data),
    )


def test_edge_case_rows(spark):
    short_line = "é" * 19
    min_length_line = "é" * 20
    rare_line = "only two documents have this line"
    rows = [
        (1, f"{NOTICE}\n{NOTICE}\n{short_line}\n{min_length_line}"),
        (
            2,
            f"a\n \t{NOTICE.upper()}\r\n\n{short_line}\n{min_length_line}\n{rare_line}",
        ),
        *[(3, f"{rare_line}\n{short_line}\n{min_length_line}\n{NOTICE}")] * 2,
        (3, "the same id with another text"),
        (4, min_length_line.upper()),
        (5, None),
        (6, ""),
        (None, f"{NOTICE}\n{rare_line}"),
        (7, NOTICE),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows), "lines", "_id", "a.b", "N_LINES"
    )
    cleaned_df = drop_repeated_lines(docs)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "lines",
        "_id",
        "a.b",
        "n_lines",
        "n_dropped",
    ]
    expected = [
        (*rows[0], 4, 0),
        (2, f"a\n\n{short_line}\n{rare_line}", 6, 2),
        *[(3, f"{rare_line}\n{short_line}", 4, 2)] * 2,
        (3, "the same id with another text", 1, 0),
        (4, min_length_line.upper(), 1, 0),
        (5, None, 1, 0),
        (6, "", 1, 0),
        (None, rare_line, 2, 1),
        (7, "", 1, 1),
    ]
    assert_rows(
        cleaned_df, [(*row[:2], "lines", "_id", "a.b", *row[2:]) for row in expected]
    )


def test_matches_brute_force_with_saturated_filter_hot_key_and_long_text(
    shuffling_spark,
):
    rng = random.Random(1)
    lines = [prose(n, 6) for n in range(600)] + [NOTICE] * 300
    rows = [(n, "\n".join(rng.choices(lines, k=6))) for n in range(300)]
    rows.append((-1, "\n".join(rng.choices(lines, k=40_000))))
    cleaned_df = drop_repeated_lines(
        make_df(shuffling_spark, rows), keep="last", max_filter_bytes=8
    )
    assert_rows(cleaned_df, brute_force(rows, max))
    assert physical_plan(cleaned_df.where("text <> ''")).count("split(") == 1


def test_candidate_lines_have_low_false_positive_rate(spark):
    unique_lines = ([prose(10 * n + k, 6) for k in range(10)] for n in range(999))
    rows = [(n, "\n".join([NOTICE, *lines])) for n, lines in enumerate(unique_lines)]
    candidates_df = line_dedup._find_candidate_lines(
        with_text_hash(make_df(spark, rows)), 20, 1 << 20
    )
    keys = candidates_df.toArrow()["key"].to_pylist()
    assert keys.count(NOTICE.lower()) == 999
    assert len(keys) - 999 < 0.02 * 9990


def test_empty_table(spark):
    assert drop_repeated_lines(make_df(spark, [])).collect() == []
