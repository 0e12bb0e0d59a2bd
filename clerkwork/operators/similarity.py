"""Exact Jaccard set similarity self-join using prefix filtering.

Tokens are sorted by ascending frequency. Two similar sets differ in only a few tokens, so their
first shared token lies within a short prefix of both (Bayardo et al., "Scaling Up All Pairs
Similarity Search", 2007). Each set is assigned to one bucket per prefix token.

With a small vocabulary, these buckets grow with the data. The same argument applies to each
subsequent shared token, so a hot bucket is repeatedly split by the next token until its members
have few candidates. Buckets that remain hot consist of near-duplicates and are distributed
across tasks. No step introduces false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.joins import broadcast_if_small, lookup_join, many_to_many_join
from clerkwork.operators.rows import with_columns_once, union_all
from clerkwork.operators.scratch import materialize, materialize_with_count

HOT_BUCKET_SIZE = 256
MAX_BUCKET_TOKENS = 5

_ENTRY_COLUMNS = ["set_id", "size", "bits", "skipped"]


def set_similarity_join(
    sets_df: DataFrame, threshold: float, hot_bucket_size: int = HOT_BUCKET_SIZE
) -> DataFrame:
    """Return one (left_id, right_id, similarity) row per pair at or above the threshold.

    ``sets_df`` must have a unique ``set_id``, a non-empty array of distinct ``tokens``, and a
    blocking key ``block``. Sets in different blocks are never paired.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    sorted_sets_df = materialize(_sort_tokens_by_frequency(sets_df))
    pairs_df = _generate_candidate_pairs(
        sorted_sets_df, min_similarity, hot_bucket_size
    )
    for side in ("left", "right"):
        tokens_df = sorted_sets_df.selectExpr(
            f"set_id AS {side}_id", f"tokens AS {side}_tokens"
        )
        pairs_df = pairs_df.join(tokens_df, f"{side}_id")
    pairs_df = with_columns_once(
        pairs_df, shared=F.size(F.array_intersect("left_tokens", "right_tokens"))
    )
    union_size = F.size("left_tokens") + F.size("right_tokens") - F.col("shared")
    return pairs_df.where(
        F.col("shared") >= _ceil_fraction(union_size, min_similarity)
    ).select("left_id", "right_id", (F.col("shared") / union_size).alias("similarity"))


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction``, rounded up."""
    return F.ceil(count.cast("long") * fraction.numerator / fraction.denominator).cast(
        "int"
    )


def _sort_tokens_by_frequency(sets_df: DataFrame) -> DataFrame:
    """Encode each set's tokens as sorted integers whose high bits hold the frequency class."""
    tokens_df = sets_df.select("set_id", "block", F.explode("tokens").alias("token"))
    code_sql = (
        "shiftleft(bigint(2 * log2(count)), 56) + monotonically_increasing_id() AS code"
    )
    codes_df = materialize(
        tokens_df.groupBy("block", "token")
        .count()
        .selectExpr("block", "token", code_sql)
    )
    encoded_df = lookup_join(
        tokens_df, codes_df, ["block", "token"], spread_by=["set_id"]
    )
    return encoded_df.groupBy("set_id").agg(
        F.sort_array(F.collect_list("code")).alias("tokens"),
        F.count("*").cast("int").alias("size"),
        # The Hamming distance between two bitmaps is a lower bound on the number of differing tokens.
        F.expr("bit_xor(shiftleft(1L, hash(code) & 63))").alias("bits"),
    )


def _generate_candidate_pairs(
    sorted_sets_df: DataFrame, min_similarity: Fraction, hot_bucket_size: int
) -> DataFrame:
    """Return distinct candidate id pairs, a superset of the similar pairs."""
    entries_df = sorted_sets_df.withColumns({"bucket": F.lit(0), "skipped": F.lit(0)})
    finalized_dfs = []
    for depth in range(1, MAX_BUCKET_TOKENS + 1):
        entries_df = _split_by_next_token(entries_df, depth, min_similarity)
        if depth > 1:
            entries_df = materialize(entries_df)
        bucket_sizes_df = (
            _filter_smaller_side(entries_df, min_similarity).groupBy("bucket").count()
        )
        hot_buckets_df, hot_count = materialize_with_count(
            bucket_sizes_df.where(F.col("count") > hot_bucket_size).select("bucket")
        )
        if not hot_count or depth == MAX_BUCKET_TOKENS:
            break
        hot_buckets_df = broadcast_if_small(hot_buckets_df, hot_count)
        # A set this small can match without another shared token, so also keep it in its current bucket.
        has_min_overlap = _ceil_fraction(F.col("size"), min_similarity) <= depth
        flagged_df = entries_df.join(
            hot_buckets_df.withColumn("crowded", F.lit(True)), "bucket", "left"
        )
        finalized_dfs.append(
            flagged_df.where(F.col("crowded").isNull() | has_min_overlap).drop(
                "crowded"
            )
        )
        entries_df = entries_df.join(hot_buckets_df, "bucket", "semi")
        entries_df = entries_df.join(
            sorted_sets_df.select("set_id", "tokens"), "set_id"
        )

    entries_df = union_all([*finalized_dfs, entries_df])
    smaller_df = _filter_smaller_side(entries_df, min_similarity).select(
        "bucket", F.struct(*_ENTRY_COLUMNS).alias("a")
    )
    larger_df = entries_df.select("bucket", F.struct(*_ENTRY_COLUMNS).alias("b"))
    if hot_count:
        joined_df = many_to_many_join(
            larger_df, smaller_df, ["bucket"], hot_bucket_size
        )
    else:
        joined_df = larger_df.join(smaller_df, "bucket")
    pairs_df = joined_df.where(
        _passes_similarity_bounds(F.col("a"), F.col("b"), min_similarity)
    )
    return pairs_df.selectExpr("a.set_id AS left_id", "b.set_id AS right_id").distinct()


def _split_by_next_token(
    entries_df: DataFrame, depth: int, min_similarity: Fraction
) -> DataFrame:
    """Emit one entry per token that could be the ``depth``-th token shared with a similar set."""
    size, skipped = F.col("size"), F.col("skipped")
    remaining_skips = size - _ceil_fraction(size, min_similarity) - skipped
    candidate_tokens = F.slice("tokens", skipped + depth, remaining_skips + 1)
    return (
        entries_df.select(
            "bucket",
            *_ENTRY_COLUMNS,
            F.posexplode(candidate_tokens).alias("offset", "token"),
        )
        .withColumn("bucket", F.xxhash64("bucket", "token"))
        .withColumn("skipped", skipped + F.col("offset"))
        .select("bucket", *_ENTRY_COLUMNS)
    )


def _filter_smaller_side(entries_df: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Keep entries eligible to be the smaller set of a pair, which has a tighter prefix bound."""
    min_overlap = _ceil_fraction(
        F.col("size"), 2 * min_similarity / (1 + min_similarity)
    )
    return entries_df.where(F.col("size") - F.col("skipped") >= min_overlap)


def _passes_similarity_bounds(a: Column, b: Column, min_similarity: Fraction) -> Column:
    total_size = a["size"] + b["size"]
    min_overlap = _ceil_fraction(total_size, min_similarity / (1 + min_similarity))
    return (
        (F.bit_count(a["bits"].bitwiseXOR(b["bits"])) <= total_size - 2 * min_overlap)
        & (F.least(a["size"] - a["skipped"], b["size"] - b["skipped"]) >= min_overlap)
        & (
            (a["size"] < b["size"])
            | ((a["size"] == b["size"]) & (a["set_id"] < b["set_id"]))
        )
    )
