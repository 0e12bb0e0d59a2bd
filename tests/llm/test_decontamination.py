from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from clerkwork.llm import queries
from clerkwork.llm.decontamination import (
    MAX_WINDOW,
    WINDOWS_PER_BLOCK,
    mark_contamination,
)
from tests.llm.support import make_df, lower, prose, with_conflicting_columns
from tests.support import assert_rows, read_table_rows

ITEM_SCHEMA = "item_id long, text string"


def brute_force(docs, items, window=10):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(1, len(words) - window + 1)):
                item_ids_by_window[words[start : start + window]].add(item_id)
    lengths = set(map(len, item_ids_by_window))
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(matched_ids), bool(
            matched_positions
        )


def test_query_matches_brute_force(spark, medium_data):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_data, "documents")
    ]
    items = [tuple(row.values()) for row in read_table_rows(medium_data, "benchmark")]
    expected = []
    for doc_id, word_count, positions, item_ids, is_contaminated in brute_force(
        docs, items
    ):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (doc_id, word_count, len(positions), len(item_ids), digest, is_contaminated)
        )
    assert any(row[-1] for row in expected)
    assert_rows(queries.decontamination(spark, medium_data), expected)


def test_edge_case_rows(spark):
    ten_words = "a b c d e f g h i j"
    items = [(10, f"{ten_words} k"), (9, ten_words), (9, ten_words), (2, "Émile?")]
    items += [(None, "x y"), (3, None), (4, "?")]
    expected = [
        (1, "z A-b_c,d\ne f g h i J z", 12, list(range(1, 11)), [9, 10], True),
        (1, "b c d e f g h i j", 9, [], [], False),
        *[(2, "émile ÉMILE", 2, [1], [2], True)] * 2,
        (None, "x y x y", 4, [0, 1, 2, 3], [], True),
        (3, None, 0, [], [], False),
        (4, "", 0, [], [], False),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [row[:2] for row in expected]), "length", "contaminated"
    )
    marked_df = mark_contamination(
        docs,
        with_conflicting_columns(make_df(spark, items, ITEM_SCHEMA), "doc_id", "words"),
    )
    assert_rows(marked_df, [(*row[:2], "length", *row[2:]) for row in expected])


@pytest.mark.parametrize("gram", [1, 5])
def test_finds_all_windows_with_tied_hashes_and_long_texts(shuffling_spark, gram):
    items = [(n, prose(n, 6 + n, vocabulary=3)) for n in range(30)] + [
        (99, "w0 " * 600)
    ]
    docs = [(n, prose(100 + n, 5 * n, vocabulary=3)) for n in range(80)]
    docs += [(100, prose(0, 60_000, vocabulary=3)), (101, "w0 " * 700)]
    marked_df = mark_contamination(
        make_df(shuffling_spark, docs),
        make_df(shuffling_spark, items, ITEM_SCHEMA),
        gram=gram,
    )
    assert_rows(marked_df.drop("text"), brute_force(docs, items))


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (6, 5), (3, 5), (MAX_WINDOW, 5)])
def test_finds_windows_across_block_boundaries(spark, window, gram):
    items = [(1, prose(1, window)), (2, prose(2, window - 1)), (3, "alone")]
    prefix_lengths = [
        *range(WINDOWS_PER_BLOCK - 11, WINDOWS_PER_BLOCK + 2),
        0,
        2 * WINDOWS_PER_BLOCK - 1,
    ]
    texts = [
        f"{prose(9, n)} {text}{suffix}"
        for n in prefix_lengths
        for _, text in items
        for suffix in ("", " z")
    ]
    docs = list(enumerate(texts))
    marked_df = mark_contamination(
        make_df(spark, docs),
        make_df(spark, items, ITEM_SCHEMA),
        window=window,
        gram=gram,
    )
    assert_rows(marked_df.drop("text"), brute_force(docs, items, window))


def test_empty_tables(spark):
    docs = make_df(spark, [(1, "a b")])
    items = make_df(spark, [(1, "a b")], ITEM_SCHEMA)
    assert mark_contamination(docs.limit(0), items).collect() == []
    assert_rows(
        mark_contamination(docs, items.limit(0)), [(1, "a b", 2, [], [], False)]
    )
