"""Blocked Bloom filters stored as tables, so no task or broadcast has to hold an entire filter.

Each value sets all its bits in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007), so building is an aggregation by word and probing is a join on the word.
The parameters below give a false positive rate of about 0.6%. The group column should have low
cardinality (e.g. days), because the per-group filter sizes are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_VALUE = 14
NUM_HASH_BITS = 6
WORDS_PER_PAGE = 4096


def compute_filter_sizes(values: DataFrame, group_col: str) -> DataFrame:
    """Return each group's entry count and filter size in words and bytes, given distinct values."""
    return (
        values.groupBy(group_col)
        .agg(F.count("*").alias("entries"))
        .withColumn("word_count", F.ceil(F.col("entries") * BITS_PER_VALUE / 64))
        .withColumn("size_bytes", F.col("word_count") * 8)
    )


def build_filters(
    values: DataFrame, sizes: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Build one Bloom filter per group, stored as (group, page, words) rows."""
    sizes = sizes.select(group_col, "word_count")
    values_with_size = values.join(F.broadcast(sizes), group_col)
    set_bits = values_with_size.select(
        group_col, _word_index(value_col), _bit_mask(value_col).alias("word")
    )
    last_word_idx = F.col("word_count") - 1
    page_starts = F.explode(F.sequence(F.lit(0), last_word_idx, F.lit(WORDS_PER_PAGE)))
    page_end = F.least(F.col("start") + (WORDS_PER_PAGE - 1), last_word_idx)
    empty_words = (
        sizes.withColumn("start", page_starts)
        .repartition(group_col, "start")
        .select(
            group_col, F.explode(F.sequence("start", page_end)), F.lit(0).cast("long")
        )
    )
    return (
        set_bits.union(empty_words)
        .groupBy(group_col, "word_no")
        .agg(F.bit_or("word").alias("word"))
        .groupBy(group_col, F.expr(f"word_no div {WORDS_PER_PAGE} AS page"))
        .agg(
            F.sort_array(F.collect_list(F.struct("word_no", "word")))["word"].alias(
                "words"
            )
        )
    )


def probe_filters(
    probes: DataFrame,
    pages: DataFrame,
    sizes: DataFrame,
    group_col: str,
    value_col: str,
    result_col: str,
) -> DataFrame:
    """Test each probe against its group's filter, dropping probes whose group has no filter.

    ``result_col`` is false if the value is definitely absent.
    """
    words = pages.select(
        group_col, "page", F.posexplode("words").alias("offset", "word")
    ).selectExpr(group_col, f"page * {WORDS_PER_PAGE} + offset AS word_no", "word")
    mask = _bit_mask(value_col)
    return (
        probes.join(F.broadcast(sizes.select(group_col, "word_count")), group_col)
        .select("*", _word_index(value_col))
        .join(words, [group_col, "word_no"])
        .select(
            *probes.columns, (F.col("word").bitwiseAND(mask) == mask).alias(result_col)
        )
    )


def _word_index(value_col: str) -> Column:
    return F.pmod(F.xxhash64(value_col), F.col("word_count")).alias("word_no")


def _bit_mask(value_col: str) -> Column:
    # A shift uses only the low six bits of its distance, so one hash supplies all bit positions.
    shifts = (
        f"shiftright(xxhash64({value_col}, 1), {6 * n}) & 63"
        for n in range(NUM_HASH_BITS)
    )
    return F.expr(" | ".join(f"shiftleft(1L, int({shift}))" for shift in shifts))
