"""Toxicity scoring with a weighted lexicon, and lexicon fitting on labelled documents.

Scoring is a single pass with no shuffle. Fitting counts words and word prefixes across all labelled
documents, so the lexicon also covers the languages and slang of the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import replace
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clerkwork.llm.batches import (
    Batches,
    as_bytes,
    batches_to_rows,
    chunk_by_text_bytes,
)
from clerkwork.llm.frames import broadcast_if_fits, preserve_extra_columns, map_rows
from clerkwork.llm.lexicon import Lexicon, LexiconMatcher, fold, word_count
from clerkwork.operators.scratch import materialize, materialize_with_count

MAX_FIT_DOCUMENTS = 20_000
STEM_LENGTHS = range(3, 10)
# Minimum toxic-to-clean frequency ratio and G-test statistic for a candidate term.
MIN_RATE_RATIO = 4
MIN_SIGNIFICANCE = 20
# Term selection models the odds of toxicity as PRIOR_ODDS + (weight / weight needed) ** STEEPNESS.
# A term is selected if one of CANDIDATE_WEIGHTS raises the log-likelihood by at least MIN_GAIN.
PRIOR_ODDS = 0.02
STEEPNESS = 4
CANDIDATE_WEIGHTS = (0.25, 0.35, 0.5, 0.7, 1.0)
MIN_GAIN = 6
LENGTH_EXPONENTS = (0.5, 0.75, 0.25, 1.0)


@preserve_extra_columns("text")
def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add a ``score`` column from 0 to 1 and a ``toxic`` flag for scores of 0.5 or more.

    The score depends only on the text, which is never truncated. Matching is robust to case,
    homoglyphs, leetspeak digits and invisible characters. When several terms start at the same
    word, only one with the highest weight counts. Null or empty text scores 0.
    Duplicate rows and extra columns are preserved, and empty input yields empty output.
    """

    @F.arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for chunk in chunk_by_text_bytes(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            normalized = map(fold, as_bytes(chunk["text"]))
            scores = [
                lexicon.score(matcher.terms(text), word_count(text))
                for text in normalized
            ]
            yield pa.array(scores, pa.float64())

    return docs.withColumn("score", score_udf("text")).withColumn(
        "toxic", F.col("score") >= 0.5
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    *,
    max_fit_documents: int = MAX_FIT_DOCUMENTS,
) -> Lexicon:
    """Fit terms, weights and a threshold to ``labels`` (doc_id, toxic), starting from ``base``.

    Candidate terms are counted across all labelled documents. Term selection, weights and the
    threshold are fitted on at most ``max_fit_documents``, sampled by a hash of the ID.

    Null IDs and labels are ignored, and an ID with conflicting labels counts as toxic. Returns
    ``base`` unchanged unless both classes are present.
    """
    doc_labels, label_count = materialize_with_count(
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    if doc_labels.select("toxic").distinct().count() < 2:
        return base
    texts = docs.select("doc_id", "text")
    labelled_df = texts.join(broadcast_if_fits(doc_labels), "doc_id")
    is_sampled = F.xxhash64("doc_id") % ceil(label_count / max_fit_documents) == 0
    candidates = dict.fromkeys(
        _find_candidate_terms(labelled_df.withColumn("drawn", is_sampled)), 1.0
    )
    sampled_df = labelled_df.where(is_sampled)
    sample = _collect_term_matches(
        sampled_df, replace(base, weights=candidates | base.weights), max_fit_documents
    )
    weights = _greedy_add_terms(_reestimate_weights(base.weights, sample), sample, base)
    return _calibrate_lexicon(replace(base, weights=weights), sample)


def _find_candidate_terms(labelled_df: DataFrame) -> list[str]:
    """Return the words and stems that are significantly associated with toxic documents.

    A term must also occur in a sampled (``drawn``) toxic document. No other term could improve the
    fit, so the sample bounds how many are collected to the driver.
    """

    def count_words(batches: Batches) -> Batches:
        for chunk in chunk_by_text_bytes(batches):
            doc_freqs = defaultdict(Counter)
            labels = batches_to_rows([chunk.select(["toxic", "drawn"])])
            for text, (is_toxic, is_sampled) in zip(as_bytes(chunk["text"]), labels):
                doc_freqs[is_toxic, is_toxic and is_sampled].update(
                    set(fold(text).split())
                )
            for (is_toxic, is_usable), counter in doc_freqs.items():
                counts = np.fromiter(counter.values(), np.int64)
                words = pa.array(list(counter), pa.string())
                columns = [
                    words,
                    counts * is_toxic,
                    counts * (not is_toxic),
                    np.full(len(words), is_usable),
                ]
                yield pa.record_batch(columns, ["word", "toxic", "clean", "usable"])

    class_sums = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    any_usable = F.bool_or("usable").alias("usable")
    schema = "word string, toxic long, clean long, usable boolean"
    word_stats = materialize(
        labelled_df.mapInArrow(count_words, schema)
        .groupBy("word")
        .agg(*class_sums, any_usable)
    )
    total_toxic, total_clean = word_stats.agg(*class_sums).first()
    if not (total_toxic and total_clean):
        return []

    def deviance(col_name: str, class_total: int) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * (
            class_total / (total_toxic + total_clean)
        )
        return F.zeroifnull(2 * F.col(col_name) * F.log(F.col(col_name) / expected))

    stems = [
        F.when(
            F.length("word") >= length,
            F.concat(F.left("word", F.lit(length)), F.lit("*")),
        )
        for length in STEM_LENGTHS
    ]
    terms = (
        word_stats.withColumn("term", F.explode(F.array("word", *stems)))
        .where("term IS NOT NULL")
        .groupBy("term")
        .agg(*class_sums, any_usable)
        .where("usable")
        .where(
            F.col("toxic") / total_toxic
            >= MIN_RATE_RATIO * (F.col("clean") + 0.5) / total_clean
        )
        .withColumn(
            "significance",
            deviance("toxic", total_toxic) + deviance("clean", total_clean),
        )
        .where(F.col("significance") >= MIN_SIGNIFICANCE)
    )
    return sorted(row.term for row in terms.collect())


def _collect_term_matches(
    labelled_df: DataFrame, lexicon: Lexicon, limit: int
) -> list[Row]:
    """Collect each document's label, word count and the terms matching at each word position."""

    def match_terms(batches: Batches) -> Iterator[tuple]:
        matcher = LexiconMatcher(lexicon)
        for chunk in chunk_by_text_bytes(batches):
            keys = zip(chunk["lot"].to_pylist(), chunk["toxic"].to_pylist())
            for key, text in zip(keys, map(fold, as_bytes(chunk["text"]))):
                terms_by_start = defaultdict(list)
                for start, term, _ in matcher.matches(text):
                    terms_by_start[start].append(term)
                yield *key, word_count(text), list(
                    Counter(map(tuple, terms_by_start.values())).items()
                )

    schema = "lot long, toxic boolean, words long, hits array<struct<terms array<string>, n long>>"
    matches_df = map_rows(
        labelled_df.withColumn("lot", F.xxhash64("doc_id", "text")), match_terms, schema
    )
    return materialize(matches_df).orderBy("lot").take(limit)


def _greedy_add_terms(
    initial_weights: dict[str, float], sample: list[Row], base: Lexicon
) -> dict[str, float]:
    """Greedily add terms, giving each the candidate weight that maximizes the label likelihood."""
    hits = [
        (doc_idx, n, terms)
        for doc_idx, row in enumerate(sample)
        for terms, n in row.hits
    ]
    hit_docs, hit_counts = (
        np.array([hit[k] for hit in hits], np.int64) for k in (0, 1)
    )
    hit_weights = np.array(
        [max(initial_weights.get(term, 0.0) for term in terms) for *_, terms in hits]
    )
    hits_by_term = defaultdict(list)
    for hit_idx, (*_, terms) in enumerate(hits):
        for term in terms:
            hits_by_term[term].append(hit_idx)
    is_toxic = np.array([row.toxic for row in sample])
    doc_thresholds = np.array([base.weight_needed(row.words) for row in sample])
    doc_weights = np.bincount(hit_docs, hit_counts * hit_weights, len(sample))

    def log_likelihood(doc_indices: np.ndarray, delta: np.ndarray | int) -> float:
        odds = (
            PRIOR_ODDS
            + ((doc_weights[doc_indices] + delta) / doc_thresholds[doc_indices])
            ** STEEPNESS
        )
        return np.log(np.where(is_toxic[doc_indices], odds, 1) / (1 + odds)).sum()

    def evaluate_term(term: str) -> tuple[float, int, str, float]:
        """Return a heap entry ordered by highest likelihood gain, then by longest term."""
        term_hits = hits_by_term[term]
        doc_indices, inverse = np.unique(hit_docs[term_hits], return_inverse=True)
        deltas = (
            hit_counts[term_hits] * np.maximum(weight - hit_weights[term_hits], 0)
            for weight in CANDIDATE_WEIGHTS
        )
        log_likelihoods = [
            log_likelihood(doc_indices, np.bincount(inverse, delta)) for delta in deltas
        ]
        gain = max(log_likelihoods) - log_likelihood(doc_indices, 0)
        return -gain, -len(term), term, CANDIDATE_WEIGHTS[np.argmax(log_likelihoods)]

    heap = sorted(map(evaluate_term, hits_by_term.keys() - initial_weights.keys()))
    weights = dict(initial_weights)
    while heap and -heap[0][0] >= MIN_GAIN:
        cached = heappop(heap)
        if (current := evaluate_term(cached[2]))[0] > cached[0]:
            heappush(heap, current)
            continue
        _, _, term, weight = current
        weights[term] = weight
        hit_weights[hits_by_term[term]] = np.maximum(
            hit_weights[hits_by_term[term]], weight
        )
        doc_weights = np.bincount(hit_docs, hit_counts * hit_weights, len(sample))
    return weights


def _reestimate_weights(
    priors: Mapping[str, float], sample: list[Row]
) -> dict[str, float]:
    """Return each term's toxic document rate, smoothed towards its prior with two pseudo-counts."""
    doc_freqs = {True: Counter(), False: Counter()}
    for row in sample:
        doc_freqs[row.toxic].update({term for terms, _ in row.hits for term in terms})
    return {
        term: (doc_freqs[True][term] + 2 * prior)
        / (doc_freqs[True][term] + doc_freqs[False][term] + 2)
        for term, prior in priors.items()
    }


def _calibrate_lexicon(lexicon: Lexicon, sample: list[Row]) -> Lexicon:
    """Choose the length exponent and threshold that minimize classification errors."""

    def total_weight(row: Row) -> float:
        return sum(
            n * max(lexicon.weights.get(term, 0) for term in terms)
            for terms, n in row.hits
        )

    matched = [
        (total_weight(row), row.words, row.toxic) for row in sample if total_weight(row)
    ]
    if not matched:
        return lexicon
    weights, word_counts, is_toxic = map(np.array, zip(*matched))
    candidates = []
    for exponent in LENGTH_EXPONENTS:
        densities, inverse = np.unique(
            weights / word_counts**exponent, return_inverse=True
        )
        errors = np.append(
            0, np.cumsum(np.bincount(inverse, np.where(is_toxic, 1, -1)))
        )
        bin_edges = np.concatenate([densities[:1] / 2, densities, densities[-1:] * 2])
        best_idx = errors.argmin()
        candidates.append(
            (
                errors[best_idx],
                float(np.sqrt(bin_edges[best_idx] * bin_edges[best_idx + 1])),
                exponent,
            )
        )
    _, threshold, exponent = min(candidates, key=lambda candidate: candidate[0])
    return replace(lexicon, threshold=threshold, length_power=exponent)
