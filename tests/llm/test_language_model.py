from __future__ import annotations

from collections import Counter
from dataclasses import replace
from math import isfinite, log10
from zlib import crc32

import numpy as np
import pytest

from clerkwork.llm import queries
from clerkwork.llm.gru import END, GruNetwork
from clerkwork.llm.language_model import score_documents, train_language_model
from tests.llm.support import (
    make_df,
    lower,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_table_rows


@pytest.fixture
def network():
    initial_network = GruNetwork.initial(np.arange(12.0, 0, -1), hidden=3)
    return replace(
        initial_network,
        parameters=np.random.default_rng(0).normal(
            size=len(initial_network.parameters)
        ),
    )


def unigram_scores(train_texts, texts):
    def tokenize(text):
        return [*split_words(lower(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in map(tokenize, texts):
        score = sum(log10((counts[token] + 0.5) / total) for token in tokens)
        yield len(tokens), sum(token in counts for token in tokens), pytest.approx(
            score, rel=1e-10
        )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    window = rng.integers(12, size=(7, 4))
    state = rng.normal(size=(4, 3))
    window[3, 1] = END
    gradient = np.zeros_like(network.parameters)
    network.run(window, state, gradient)

    def loss(delta):
        return (
            -replace(network, parameters=network.parameters + delta)
            .run(window, state)[0]
            .sum()
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_next_token_probabilities_sum_to_one(network):
    log_probs, _ = network.run(np.array([[5] * 12, range(12)]), np.ones((12, 3)))
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_batched_windowed_likelihoods_match_single_pass(network):
    rng = np.random.default_rng(2)
    sizes = [0, 5000, 3, *range(0, 900, 40)]
    sequences = [np.append(rng.integers(1, 12, size), END) for size in sizes]
    expected = [
        network.run(np.append(END, seq)[:, None], np.zeros((1, 3)))[0].sum()
        for seq in sequences
    ]
    lengths = np.array([len(seq) for seq in sequences])
    assert network.log_likelihoods(np.concatenate(sequences), lengths) == pytest.approx(
        expected
    )


def test_likelihood_matches_reference_gru_equations(network):
    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    inputs, recurrent, weights, bias = network._parts(network.parameters)
    tokens, state, probability = [3, 11, 11, 1, 7, END], np.zeros(3), 1.0
    for previous, token in zip([END, *tokens], tokens):
        update, reset = (
            sigmoid(inputs[gate, previous] + state @ recurrent[gate]) for gate in (0, 1)
        )
        candidate = np.tanh(inputs[2, previous] + reset * (state @ recurrent[2]))
        state = update * state + (1 - update) * candidate
        token_scores, class_scores = np.split(np.exp(weights @ state + bias), [12])
        class_id = network.class_bounds.searchsorted(token, "right") - 1
        in_class_prob = (
            token_scores[token]
            / token_scores[slice(*network.class_bounds[class_id : class_id + 2])].sum()
        )
        probability *= class_scores[class_id] / class_scores.sum() * in_class_prob
    (actual,) = network.log_likelihoods(np.array(tokens), np.array([len(tokens)]))
    assert actual == pytest.approx(np.log(probability))


def test_weights_are_independent_of_partitioning(spark):
    docs = make_df(spark, [(n, prose(n, 30, 50)) for n in range(200)])
    partitioned_dfs = (docs.coalesce(1), docs.repartition(32))
    single_partition, multi_partition = (
        train_language_model(df, shard_tokens=2000).network for df in partitioned_dfs
    )
    assert np.allclose(
        single_partition.parameters, multi_partition.parameters, atol=1e-5
    )


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, medium_data
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_data, "documents")
    }
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if crc32(str(doc_id).encode()) % 5 != 1
    }
    rows = queries.language_model_scores(spark, medium_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    expected = unigram_scores(train_texts.values(), [texts[row.doc_id] for row in rows])
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == list(
        expected
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    held_out = [row for row in rows if row.doc_id not in train_texts]
    gain = sum(row.score - row.base_score for row in held_out) / sum(
        r.n_tokens for r in held_out
    )
    assert gain > 0.15


def test_learns_word_order_and_scores_edge_case_rows(shuffling_spark):
    train_texts = ["one two three four five six"] * 300
    train_texts += [*(prose(n, 5, 50) for n in range(200)), None]
    docs = with_conflicting_columns(
        make_df(shuffling_spark, enumerate(train_texts)), "word", "n"
    )
    model = train_language_model(docs, head_words=8)
    texts = [train_texts[0], "six five four three two one", None, "", "É w7 unseen"]
    texts.append(prose(0, 30_000, 60))
    rows = [(None, texts[0]), *enumerate(texts), (5, texts[5])]
    docs = with_conflicting_columns(make_df(shuffling_spark, rows), "row", "score")
    scored = score_documents(docs, model).orderBy("doc_id").collect()
    expected = unigram_scores(train_texts, [text for _, text in rows])
    assert [(row.n_tokens, row.n_known, row.base_score) for row in scored] == list(
        expected
    )
    assert all(isfinite(row.score) and row.score < 0 for row in scored)
    assert scored[0].score == pytest.approx(scored[1].score, abs=1e-4)
    assert scored[1].score > scored[2].score + 3


def test_empty_tables(spark):
    model = train_language_model(make_df(spark, []))
    assert score_documents(make_df(spark, []), model).collect() == []
    (row,) = score_documents(make_df(spark, [(1, "a b")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and row.score < 0
