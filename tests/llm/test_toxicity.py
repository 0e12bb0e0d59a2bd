"""Tests for toxicity scoring. All abusive texts in this module are synthetic."""

from __future__ import annotations

from fnmatch import fnmatchcase
from itertools import product
from random import Random

import pytest

from clerkwork.llm import queries
from clerkwork.llm.batches import CHUNK_BYTES
from clerkwork.llm.lexicon import Lexicon, LexiconMatcher, fold
from clerkwork.llm.toxicity import learn_lexicon, score_toxicity
from tests.llm.support import make_df, prose, with_conflicting_columns
from tests.support import assert_rows, read_table_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You 1D10T, you L0$ER! c1own", ["idiot*", "loser*", "clown"]),
        ("mоrοns ｓｃｕｍ stu\u200bpid", ["moron*", "scum*", "stupid"]),
        ("kill,\n yourself", ["kill yourself"]),
        ("ki1l yourself, go to he1l", ["kill yourself", "go to hell"]),
        ("an oxymoron, a dumbbell and two trash cans", []),
        ("trash trash can trash", ["trash", "trash"]),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_exceptions(text, terms):
    assert LexiconMatcher(Lexicon()).terms(fold(text.encode())) == terms


def test_scores_match_brute_force(spark):
    def matches_at(words: list[str], start: int, term: str) -> bool:
        return fnmatchcase(" ".join(words[start : start + len(term.split())]), term)

    lexicon, rng, expected = Lexicon(), Random(0), []
    terms = [*lexicon.weights, *lexicon.exceptions, *["to", "can", "knee"] * 9]
    phrases = [term.replace("*", suffix) for term in terms for suffix in ("", "s")]
    for doc_id in range(200):
        words = " ".join(rng.choices(phrases, k=doc_id % 20)).split()
        positions = range(len(words))
        exempt_positions = {
            start + offset
            for start, phrase in product(positions, lexicon.exceptions)
            for offset in range(len(phrase.split()) * matches_at(words, start, phrase))
        }
        total_weight = sum(
            max(
                weight * matches_at(words, start, term)
                for term, weight in lexicon.weights.items()
            )
            for start in set(positions) - exempt_positions
        )
        score = total_weight and total_weight / (
            total_weight + 0.15 * len(words) ** 0.5
        )
        expected.append((doc_id, " ".join(words), score))
    scored = (
        score_toxicity(make_df(spark, [row[:2] for row in expected]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx([row[2] for row in expected])


def test_learns_term_from_very_long_words(spark):
    rows = [
        (n, prose(n, 40) + f" grumb{'x' * 50}" * 2 * (n % 5 == 0)) for n in range(100)
    ]
    labels = make_df(spark, [(n, int(n % 5 == 0)) for n in range(100)], LABEL_SCHEMA)
    assert f"grumb{'x' * 50}" in learn_lexicon(make_df(spark, rows), labels).weights


def test_held_out_f1_score_exceeds_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = queries.toxicity(spark, data_dir).where("held_out").collect()
    pairs = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert 2 * true_pos / (2 * true_pos + false_neg + false_pos) > 0.95


def test_learned_stem_generalizes_to_unseen_words(spark):
    rows = [
        (n, prose(n, 40) + f" grumb{n}a grumb{n}e" * (n % 5 == 0)) for n in range(100)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (777, 1),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, (2, None), (None, "x")]), "toxic"
    )
    lexicon = learn_lexicon(
        docs, make_df(spark, labels, LABEL_SCHEMA), max_fit_documents=60
    )
    unseen_docs = make_df(
        spark, [(1, f"{prose(1, 40)} Grumbos grumbig"), (2, prose(500, 40))]
    )
    assert_rows(
        score_toxicity(unseen_docs, lexicon).select("doc_id", "toxic"),
        [(1, True), (2, False)],
    )


def test_edge_case_rows(spark):
    lexicon = Lexicon({"idiot": 1.0}, threshold=0.5)
    expected = [
        *[(1, "you are an idiot", 0.5, True)] * 2,
        (None, "word " * 39_999 + "idiot", 1 / 101, False),
        (2, None, 0.0, False),
        (3, "", 0.0, False),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [row[:2] for row in expected]), "Score", "terms"
    )
    assert_rows(
        score_toxicity(docs, lexicon),
        [(*row[:2], "terms", *row[2:]) for row in expected],
    )


def test_scores_stay_aligned_with_rows_when_batch_is_chunked(spark):
    filler = "x" * (CHUNK_BYTES // 3)
    docs = make_df(
        spark, [(n, filler + " idiot" * (n % 3 == 0)) for n in range(10)]
    ).coalesce(1)
    predictions = score_toxicity(docs).select("doc_id", "toxic")
    assert_rows(predictions, [(n, n % 3 == 0) for n in range(10)])


def test_empty_tables(spark):
    docs = make_df(spark, [])
    labels = make_df(spark, [(1, 0), (2, 1)], LABEL_SCHEMA)
    assert (
        learn_lexicon(docs, labels.limit(0)) == learn_lexicon(docs, labels) == Lexicon()
    )
    assert score_toxicity(docs).collect() == []
    assert LexiconMatcher(Lexicon({}, ())).terms(" idiot ") == []
