from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clerkwork.llm import queries
from clerkwork.llm.layout import with_start_offsets
from clerkwork.llm.mixing import mix_sources
from clerkwork.llm.splitting import (
    QUOTA_DTYPE,
    Node,
    SplittingTree,
    sample_hypergeometric_counts,
    permute_indices,
)
from tests.llm.support import make_df, with_conflicting_columns, split_words
from tests.support import assert_rows, read_table_rows

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"hot": 1, "tiny": 30, None: 2, "blank": 5}


def numbered_words(doc_id: int | None, count: int) -> str:
    return "\n" + "".join(f"{doc_id}.{n}" + " \t\n"[n % 3] for n in range(count))


EDGE_CASE_ROWS = [
    *((n, "hot", numbered_words(n, n % 23)) for n in range(100, 400)),
    (1, "tiny", numbered_words(1, 9)),
    (1, "tiny", numbered_words(1, 9)),
    (None, None, numbered_words(None, 3000)),
    (2, "blank", None),
    (3, "blank", ""),
    (4, "unweighted", "no\u00a0break words"),
]


def expected_targets(sizes: Counter, weights: dict, total: int) -> dict:
    targets = dict.fromkeys(sizes, 0)
    uncapped_sources, remaining = set(weights), Fraction(total)
    while remaining and uncapped_sources:
        share = remaining / sum(weights[source] for source in uncapped_sources)
        for source in uncapped_sources:
            targets[source] = min(
                targets[source] + share * weights[source], 3 * sizes[source]
            )
        uncapped_sources = {s for s in uncapped_sources if targets[s] < 3 * sizes[s]}
        remaining = total - sum(targets.values())
    return targets


def compute_source_sizes(rows: list[tuple]) -> Counter:
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    return sizes


def run_mix_sources(spark, rows: list[tuple], **options):
    docs = with_conflicting_columns(
        make_df(spark, rows, SCHEMA), "size", "start", "lot", "key", "text_hash"
    )
    weights = make_df(spark, WEIGHTS.items(), "source string, weight int")
    return docs, mix_sources(docs, weights, block_words=5, shard_blocks=4, **options)


def test_query_meets_target_word_counts(spark, medium_data):
    rows = [
        (r["doc_id"], r["source"], r["text"])
        for r in read_table_rows(medium_data, "documents")
    ]
    sizes = compute_source_sizes(rows)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_targets(
        sizes, {s: n % 3 + 1 for n, s in enumerate(sources)}, sizes.total()
    )
    usage = {
        row.doc_id: row for row in queries.source_mixing(spark, medium_data).collect()
    }
    sampled = Counter()
    for doc_id, source, text in rows:
        row = usage.pop(doc_id)
        assert row[1:4] == (
            len(split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled[source] += row.taken
    assert not usage and all(
        abs(sampled[source] - targets[source]) <= 0.5 for source in sizes
    )


@pytest.mark.parametrize(
    ("total_words", "band_sources"), [(None, 100), (10**6, 100), (None, 1)]
)
def test_shards_sample_words_evenly_to_meet_source_targets(
    shuffling_spark, total_words, band_sources
):
    options = {"total_words": total_words, "band_sources": band_sources}
    docs, mixture = run_mix_sources(shuffling_spark, EDGE_CASE_ROWS, **options)
    sizes = compute_source_sizes(EDGE_CASE_ROWS)
    targets = expected_targets(sizes, WEIGHTS, total_words or sizes.total())
    assert targets["tiny"] == 3 * sizes["tiny"]
    assert_rows(mixture.sources, [(s, sizes[s], float(targets[s])) for s in sizes])

    pieces = mixture.texts(docs).collect()
    assert_rows(mixture.pieces(), [piece[:-1] for piece in pieces])
    word_counts = Counter()
    blocks = defaultdict(list)
    sampled = Counter()
    for piece in pieces:
        words = range(piece.first_word, piece.first_word + piece.length)
        assert split_words(piece.text) == [f"{piece.doc_id}.{n}" for n in words]
        word_counts.update(split_words(piece.text))
        blocks[piece.shard, piece.position] += range(
            piece.offset, piece.offset + piece.length
        )
        sampled[piece.doc_id] += piece.length
    for source in sizes:
        words = Counter(
            w
            for _, doc_source, text in EDGE_CASE_ROWS
            if doc_source == source
            for w in split_words(text)
        )
        repeats = [word_counts[word] / copies for word, copies in words.items()] or [0]
        assert max(repeats) <= min(3, min(repeats) + 1)
        assert abs(sum(word_counts[word] for word in words) - targets[source]) <= 0.5
    assert all(
        sorted(offsets) == list(range(len(offsets))) and len(offsets) <= 5
        for offsets in blocks.values()
    )
    blocks_per_shard = Counter(shard for shard, _ in blocks)
    assert len(blocks_per_shard) > 256 and set(blocks_per_shard.values()) <= {3, 4}

    usage = mixture.usage().collect()
    assert Counter(row.doc_id for row in usage) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert (
        sum((Counter({row.doc_id: row.taken}) for row in usage), Counter()) == sampled
    )


def test_mixture_depends_on_seed_but_not_row_order(spark, shuffling_spark):
    baseline = run_mix_sources(spark, EDGE_CASE_ROWS)[1].pieces().collect()
    assert_rows(
        run_mix_sources(shuffling_spark, EDGE_CASE_ROWS[::-1])[1].pieces(), baseline
    )
    for seed in (1, -(2**40)):
        assert set(
            run_mix_sources(spark, EDGE_CASE_ROWS, seed=seed)[1].pieces().collect()
        ) != set(baseline)


def test_shards_stay_balanced_with_many_source_bands(spark):
    source_expr = "string(if(id % 3 = 0, 0, id)) AS source"
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", source_expr, "repeat('w ', id % 9 + 1) AS text"
    )
    weights = docs.selectExpr("source", "int(source) % 3 + 1 AS weight")
    mixture = mix_sources(
        docs, weights, block_words=4, shard_blocks=25, band_sources=200
    )
    shards = mixture.draws.groupBy("shard").agg(F.collect_list("position")).collect()
    assert len(shards) > 256 and sorted(shard for shard, _ in shards) == list(
        range(len(shards))
    )
    assert all(
        sorted(positions) in (list(range(24)), list(range(25)))
        for _, positions in shards
    )
    assert (
        mixture.draws.groupBy("block_start", "epoch")
        .count()
        .where("count > 1")
        .isEmpty()
    )
    words_per_source = mixture.pieces().groupBy("source").sum("length")
    assert_rows(
        words_per_source, mixture.sources.selectExpr("source", "bigint(rint(target))")
    )


def test_banding_preserves_multivariate_hypergeometric_shard_counts():
    counts = np.array([40, 10, 25, 5, 20])
    quotas = np.zeros(5, QUOTA_DTYPE)
    quotas["start"], quotas["count"] = range(5), counts
    bands = np.split(quotas, [2, 4])
    totals = np.array([band_quotas["count"].sum() for band_quotas in bands])
    samples = np.zeros((2000, 5))
    for seed, sample in enumerate(samples):
        for band, band_quotas in enumerate(bands):
            first_node = next(
                SplittingTree(100, 4, seed).descendants(
                    Node(0, 4, band, totals, band_quotas), 2
                )
            )
            sample[first_node.quotas["start"]] = first_node.quotas["count"] * (
                first_node.low == 0
            )
    probs = counts / 100
    covariance = 25 * 75 / 99 * (np.diag(probs) - np.outer(probs, probs))
    assert (samples.sum(1) == 25).all() and samples.mean(0) == pytest.approx(
        25 * probs, abs=0.15
    )
    assert np.cov(samples.T) == pytest.approx(covariance, abs=0.35)


def test_shards_are_written_sorted_by_position_and_offset(spark, tmp_path):
    docs, mixture = run_mix_sources(spark, EDGE_CASE_ROWS, total_words=100)
    mixture.write_shards(docs, f"{tmp_path}/mix")
    shards = [
        pq.ParquetFile(file).read() for file in tmp_path.glob("mix/shard=*/*.parquet")
    ]
    assert sum(sum(shard["length"].to_pylist()) for shard in shards) == 100
    sort_keys = [("position", "ascending"), ("offset", "ascending")]
    assert all(shard == shard.sort_by(sort_keys) for shard in shards)


def test_empty_table_returns_empty_mixture(spark):
    docs, mixture = run_mix_sources(spark, [])
    assert mixture.usage().collect() == mixture.texts(docs).collect() == []


def test_sampled_counts_have_hypergeometric_mean_and_variance():
    counts = np.array([50, 0, 30, 15, 5])
    rng = np.random.RandomState(0)
    samples = np.array(
        [sample_hypergeometric_counts(counts, 40, rng) for _ in range(4000)]
    )
    assert (samples.sum(1) == 40).all() and (samples <= counts).all()
    assert samples.mean(0) == pytest.approx(0.4 * counts, rel=0.03)
    assert samples.var(0) == pytest.approx(
        40 * counts / 100 * (1 - counts / 100) * 60 / 99, rel=0.1
    )
    assert sample_hypergeometric_counts(counts * 10**9, 10**10, rng).sum() == 10**10


@pytest.mark.parametrize("count", [1, 2, 3, 4, 16, 17, 1000])
def test_blocks_are_permuted(count):
    indices = np.arange(count)
    perm_a, perm_b = (
        permute_indices(indices, np.full(count, count), np.full(count, key))
        for key in (1, -2)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(indices)
    assert count < 16 or list(perm_a) != list(perm_b)


def test_start_offsets_for_group_spanning_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(900).selectExpr("id", "if(id < 700, NULL, 'b') AS source")
    expected = [
        (n, 2 * n, *((0, 1400) if n < 700 else (1400, 400))) for n in range(900)
    ]
    assert_rows(
        with_start_offsets(df, ["id"], "2", group="source").drop("source"), expected
    )
