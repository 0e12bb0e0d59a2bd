from __future__ import annotations

import random
from hashlib import sha256

import pytest

from clerkwork.llm import queries
from clerkwork.llm.substring_dedup import ShardingConfig, remove_repeated_spans
from clerkwork.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import make_df, prose, with_conflicting_columns, split_words
from tests.support import assert_rows, read_table_rows


def brute_force(rows, ngram_size=13):
    seen = set()
    for doc_id, text in sorted(rows):
        words = split_words(text)
        ngrams = [
            tuple(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)
        ]
        removed = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(ngram_size)
        }
        seen.update(ngrams)
        cleaned_text = " ".join(
            word for n, word in enumerate(words) if n not in removed
        )
        yield doc_id, len(words), len(removed), cleaned_text


def test_matching_statistics_match_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        *passages, text = (
            "".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(5)
        )
        automaton = SuffixAutomaton()
        cutoff = rng.randrange(5)
        for passage_id, passage in enumerate(passages):
            automaton.add(passage, passage_id)
        earlier_text = "|".join(passages[:cutoff])
        expected = [
            max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
            for end in range(1, len(text) + 1)
        ]
        assert automaton.matching_statistics(text, cutoff) == expected


def test_query_matches_brute_force(spark, medium_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_data, "documents")
    ]
    expected = [
        (*row[:3], sha256(row[3].encode()).hexdigest()) for row in brute_force(rows)
    ]
    assert_rows(queries.substring_dedup(spark, medium_data), expected)


@pytest.mark.parametrize("max_broadcast_words", [0, 15_000, 10**6])
def test_shared_seeds_skewed_shards_and_long_texts(
    shuffling_spark, max_broadcast_words
):
    texts = [prose(n, n, vocabulary=2) for n in range(120)]
    texts += [
        f"{prose(n % 40, 3)} {prose(0, 40)} {prose(n % 70, 3)}" for n in range(100)
    ]
    texts += [prose(1, 40_000), prose(1, 35_000), "w " * 3000, "w " * 20]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    sharding = ShardingConfig(500, max_broadcast_words, words_per_task=2000)
    cleaned = remove_repeated_spans(
        make_df(shuffling_spark, rows), sharding=sharding
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.strip()) for row in cleaned
    ]
    assert_rows(actual, brute_force(rows))


def test_edge_case_rows(spark):
    rows = [
        *[(1, "a b c a b c", "a b c a b c", 6, 0)] * 2,
        (1, "x a b c", "x a b c", 4, 0),
        *[(2, " é\na\tb  c\nA b c\n", " é\nA b c\n", 7, 3)] * 2,
        (3, "b c A", "", 3, 3),
        (4, "a b", "a b", 2, 0),
        (None, "a b c", "a b c", 3, 0),
        (5, None, None, 0, 0),
        (6, "", "", 0, 0),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [row[:2] for row in rows]), "spans", "n_words"
    )
    cleaned = remove_repeated_spans(docs, min_words=3)
    assert_rows(cleaned, [(row[0], row[2], "spans", *row[3:]) for row in rows])


def test_empty_table(spark):
    assert remove_repeated_spans(make_df(spark, [])).collect() == []
