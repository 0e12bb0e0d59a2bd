from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import comb

import pyarrow as pa
import pytest

from clerkwork.llm import near_dedup, queries
from clerkwork.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from clerkwork.llm.shingles import JaccardSimilarity
from tests.llm.support import (
    make_df,
    lower,
    prose,
    connected_component_labels,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, read_table_rows


def brute_force(rows, shingle_size):
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[n : n + shingle_size]) for n in starts}
    edges = (
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if 0 < 4 * len(a) <= 5 * len(b) and 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    component_ids = connected_component_labels(shingle_sets, edges)
    return [
        (n, len(shingles), component_ids[n], component_ids[n] == n)
        for n, shingles in shingle_sets.items()
    ]


def edited(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def test_query_matches_brute_force(spark, medium_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_data, "documents")
    ]
    assert_rows(queries.near_dedup(spark, medium_data), brute_force(rows, 2))


def test_long_posting_lists_in_small_blocks_match_brute_force(shuffling_spark):
    texts = [edited(prose(0, 200), n % 9, n) for n in range(150)]
    texts += [f"{prose(1, 150)} {prose(100 + n, n)}" for n in range(80)]
    texts += [edited(texts[n], 2, -n) for n in range(8, 230, 9)]
    texts += [prose(2, 30_000), edited(prose(2, 30_000), 600, 0), prose(3, 300)]
    for step in range(30):
        texts.append(edited(texts[-1], 5, step))
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    docs = make_df(shuffling_spark, rows)
    groups = find_near_duplicates(docs, max_paired=4, block_bytes=50_000)
    assert_rows(groups.drop("text_hash"), brute_force(rows, 5))


def test_shuffled_rows_scale_linearly_for_pages_sharing_a_template(spark, monkeypatch):
    rows = [(n, f"{prose(0, 140)} {prose(n + 1, 60)}") for n in range(4000)]
    rows += [(4000 + n, edited(rows[n][1], 1, n)) for n in range(20)]
    row_counts = Counter()
    original_by_key = near_dedup.by_key

    def counting_by_key(tiles, *keys, **options):
        row_counts["texts" if "text" in tiles.columns else "sketches"] += tiles.count()
        return original_by_key(tiles, *keys, **options)

    monkeypatch.setattr(near_dedup, "by_key", counting_by_key)
    dropped = find_near_duplicates(make_df(spark, rows)).where("NOT kept")
    assert_rows(
        dropped.select("doc_id", "component_id"), [(4000 + n, n) for n in range(20)]
    )
    assert row_counts["texts"] <= row_counts["sketches"] < 3 * len(rows)


def test_tile_estimate_matches_pairwise_union_sketches():
    similarity = JaccardSimilarity(sketch_size=12)
    rng = random.Random(3)
    sketches = [sorted(rng.sample(range(40), 12)) for _ in range(30)]
    sizes = dict.fromkeys(["n_shingles", "shareable"], [50] * 30)
    tile = pa.record_batch(
        {"sketch": sketches, "needed": [5] * 30, "component": range(30)} | sizes
    )
    expected = [
        any(
            len({*a} & {*b} & {*sorted({*a, *b})[:12]}) >= 5
            for b in sketches
            if b is not a
        )
        for a in sketches
    ]
    assert (
        similarity.with_likely_partner(tile).tolist() == expected
        and 0 < sum(expected) < 30
    )


def test_edge_case_rows(spark):
    expected = [
        (1, "a b c d e", 5, 1, True),
        (2, " A\tb\nc d d", 4, 1, False),
        (3, "a b c x", 4, 3, True),
        *[(4, "é", 1, 4, True)] * 2,
        (4, "a b c d", 4, 1, False),
        (5, "É", 1, 5, True),
        (None, "é", 1, 4, False),
        (None, "alone", 1, None, True),
        (6, None, 0, 6, True),
        (7, " ", 0, 7, True),
        (8, " ", 0, 8, True),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [row[:2] for row in expected]), "node", "kept"
    )
    groups = find_near_duplicates(docs, JaccardSimilarity(shingle_words=1))
    assert_rows(groups.drop("text_hash"), [(row[0], *row[2:]) for row in expected])
    deduplicated = drop_near_duplicates(docs, JaccardSimilarity(shingle_words=1))
    assert_rows(
        deduplicated, {(*row[:2], "node", "kept") for row in expected if row[-1]}
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []


@pytest.mark.parametrize("union", [5, 95, 100, 110, 125, 150, 200, 500, 5000])
def test_false_negative_rate_at_threshold_is_negligible(union):
    similarity = JaccardSimilarity()
    intersection = union * 4 // 5
    sample_size = min(union, similarity.sketch_size)
    min_matches = max(map(similarity.least_agreement, range(intersection, union + 1)))
    false_negatives = sum(
        comb(intersection, n) * comb(union - intersection, sample_size - n)
        for n in range(min_matches)
    )
    assert false_negatives / comb(union, sample_size) < 1e-7
