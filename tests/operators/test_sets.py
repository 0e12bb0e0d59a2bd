from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from clerkwork.operators import bloom
from clerkwork.operators.similarity import set_similarity_join
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("threshold", "crowded"), [(0.8, 256), (0.8, 2), (0.5, 6), (1.0, 2)]
)
def test_set_similarity_join_matches_brute_force_jaccard(spark, threshold, crowded):
    rng = Random(5)
    letters = "abcdefghijklmnopqrst"
    sets = []
    for _ in range(40):
        original = set(rng.sample(letters, rng.randrange(1, 16)))
        for _ in range(6):
            variant = original ^ set(rng.sample(letters, rng.randrange(3))) or original
            sets.append((len(sets), rng.choice("xxxy"), variant))
    expected = [
        (id_a, id_b, len(set_a & set_b) / len(set_a | set_b))
        for (id_a, block_a, set_a), (id_b, block_b, set_b) in combinations(sets, 2)
        if block_a == block_b and len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    rows = [(set_id, block, sorted(tokens)) for set_id, block, tokens in sets]
    sets_df = spark.createDataFrame(
        rows, "set_id long, block string, tokens array<string>"
    )
    actual = set_similarity_join(sets_df, threshold, crowded).collect()
    assert_rows([(*sorted(row[:2]), row[2]) for row in actual], expected)


def test_multi_page_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probes_df = spark.range(120_000).selectExpr(
        "1 AS day", "string(id) AS value", "id < 60000 AS hit"
    )
    values_df = probes_df.where("hit")
    sizes_df = bloom.compute_filter_sizes(values_df, "day")
    pages_df = bloom.build_filters(values_df, sizes_df, "day", "value")
    page_count, stored_bytes = pages_df.selectExpr(
        "count(*)", "8 * sum(size(words))"
    ).first()
    assert page_count > 1
    assert stored_bytes == sizes_df.first().size_bytes <= 2 * 60_000

    result_df = bloom.probe_filters(
        probes_df, pages_df, sizes_df, "day", "value", "passed"
    )
    positive_counts = dict(result_df.where("passed").groupBy("hit").count().collect())
    assert positive_counts[True] == 60_000
    assert positive_counts[False] < 0.01 * 60_000
