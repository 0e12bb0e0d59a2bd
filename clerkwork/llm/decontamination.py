"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Each window is fingerprinted by its word k-gram with the smallest hash. Identical windows have
identical fingerprints, so joining on the fingerprint finds every shared window while using fewer
than a third of the k-grams. Each hit is then expanded to the windows that contain it and verified
by comparing their words.

Only built-in Spark functions are used. If the benchmark is small enough to broadcast, only the
hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.frames import (
    ascii_lower,
    join_to_documents,
    materialize_for_join,
    preserve_extra_columns,
    with_text_hash,
)
from clerkwork.operators.rows import with_columns_once
from clerkwork.operators.scratch import materialize

MAX_WINDOW = 256
WINDOWS_PER_BLOCK = 256

_MAX_BLOCK_WORDS = MAX_WINDOW + WINDOWS_PER_BLOCK
# All non-alphanumeric ASCII. Java regexes match a list of characters much faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)


@preserve_extra_columns("doc_id", "text")
def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 5
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` to each document.

    ``benchmark`` has the columns item_id and text. An item's windows are its sequences of
    ``window`` consecutive words; a shorter item is a single window. A word is a run of ASCII
    letters, digits and non-ASCII characters, with A-Z lower-cased. ``hit_words`` holds the sorted,
    zero-based positions of the words in any matching window, and ``item_ids`` the sorted ids of
    the matching items. ``gram`` is the k-gram size and only affects performance.

    Null and empty texts have no words in either input. Duplicate item ids are listed once, and an
    item with a null id can match but is not listed. Each row of ``docs`` is evaluated on its own
    text, regardless of its id or length. Other columns pass through; either input may be empty.
    """
    if not (gram >= 1 and 1 <= window <= MAX_WINDOW):
        raise ValueError(f"gram must be positive and window from 1 to {MAX_WINDOW}")
    items = materialize(
        _split_words(benchmark.select("item_id", "text"))
        .withColumn("own_length", F.least(F.size("words"), F.lit(window)))
        .where("own_length > 0")
    )
    lengths = sorted(
        {window, *(row[0] for row in items.select("own_length").distinct().collect())}
    )
    item_fingerprints = _fingerprint_windows(items, lengths, gram).where(
        "length = own_length"
    )
    item_starts = F.sequence(F.lit(0), F.size("words") - F.col("own_length"))
    item_windows = items.select(
        "item_id", _extract_phrases(item_starts, "own_length")
    ).drop("start")

    texts = with_text_hash(docs)
    hits = (
        _fingerprint_windows(_split_words(texts), lengths, gram)
        .join(
            materialize_for_join(item_fingerprints.select("fingerprint").distinct()),
            "fingerprint",
            "semi",
        )
        .groupBy("doc_id", "text_hash", "length")
        .agg(F.collect_set("position").alias("positions"))
    )
    candidates = _split_words(join_to_documents(texts, hits, "inner")).select(
        "doc_id",
        "text_hash",
        "length",
        _extract_phrases(_candidate_window_starts(gram), "length"),
    )
    last_word = F.col("start") + F.col("length") - 1
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    confirmed = (
        candidates.join(
            materialize_for_join(item_windows.groupBy("phrase").agg(item_ids)), "phrase"
        )
        .groupBy("doc_id", "text_hash")
        .agg(
            F.collect_set(F.sequence("start", last_word)).alias("hit_words"),
            F.collect_set("item_ids").alias("item_ids"),
        )
        .withColumn("hit_words", F.sort_array(F.array_distinct(F.flatten("hit_words"))))
        .withColumn("item_ids", F.sort_array(F.array_distinct(F.flatten("item_ids"))))
    )
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(f"[^{_SEPARATORS}]+"))).cast(
        "long"
    )
    return join_to_documents(
        docs.withColumn("n_words", word_count), confirmed
    ).withColumns(
        {
            "hit_words": F.coalesce("hit_words", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": F.isnotnull("hit_words"),
        }
    )


def _split_words(texts: DataFrame) -> DataFrame:
    parts = F.split(ascii_lower(F.nvl("text", F.lit(""))), f"[{_SEPARATORS}]+")
    return with_columns_once(texts, words=F.array_remove(parts, "")).drop("text")


def _fingerprint_windows(texts: DataFrame, lengths: list[int], gram: int) -> DataFrame:
    """Explode ``words`` into (length, position, fingerprint) rows for each window length.

    Spark interprets higher-order array functions but generates code for row expressions, so each
    window becomes a row. The low bits of a k-gram's hash encode its index in the block, so the
    minimum hash also gives its position.
    """
    start = F.col("start")
    steps = range(-1, lengths[-1])
    word_cols = {step: f"word_{step + 1}" for step in steps}
    gram_cols = {
        step: f"gram_{step + 1}" for step in steps if step + gram <= lengths[-1]
    }

    def hash_gram(step: int, size: int) -> Column:
        gram_hash = F.col(word_cols[step])
        for next_step in range(step + 1, step + size):
            gram_hash = F.shiftleft(gram_hash, 1).bitwiseXOR(
                F.col(word_cols[next_step])
            )
        return gram_hash.bitwiseAND(-_MAX_BLOCK_WORDS).bitwiseOR(start + step)

    def min_hash_if_changed(length: int) -> Column:
        """Emit the minimum only when the previous one left the window or a smaller hash entered."""
        if length <= gram:
            return F.array(hash_gram(0, length))
        outgoing, *retained, incoming = (
            F.col(gram_cols[step]) for step in range(-1, length - gram + 1)
        )
        min_changed = (start == 0) | (F.least(outgoing, incoming) < _least(retained))
        return F.when(min_changed, F.array(F.least(*retained, incoming)))

    min_hash = min_hash_if_changed(lengths[-1])
    for length in lengths[:-1]:
        min_hash = F.when(
            F.col("length") == length, min_hash_if_changed(length)
        ).otherwise(min_hash)
    index_in_block = F.col("chosen").bitwiseAND(_MAX_BLOCK_WORDS - 1)
    return (
        _hash_blocks(texts, overlap=lengths[-1] - 1)
        .withColumn("length", F.explode(F.lit(lengths)))
        .where("size(block) >= length")
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("block") - F.col("length")))
        )
        .withColumns(
            {
                word_cols[step]: F.zeroifnull(F.get("block", start + step))
                for step in steps
            }
        )
        .withColumns({name: hash_gram(step, gram) for step, name in gram_cols.items()})
        # Use explode rather than a filter, which would be pushed down and recompute these columns.
        .withColumn("chosen", F.explode(min_hash))
        .select(
            *texts.drop("words").columns,
            "length",
            (F.col("offset") + index_in_block.cast("int")).alias("position"),
            (F.col("chosen") - index_in_block + F.col("length")).alias("fingerprint"),
        )
    )


def _hash_blocks(texts: DataFrame, overlap: int) -> DataFrame:
    """Explode ``words`` into one row per ``block`` of word hashes, with its start ``offset``."""

    def slice_block(offset: Column) -> Column:
        hashes = F.slice("hashes", offset + 1, WINDOWS_PER_BLOCK + overlap)
        return F.struct(offset.alias("offset"), hashes.alias("block"))

    hashed = with_columns_once(
        texts, hashes=F.transform("words", lambda word: F.xxhash64(word))
    )
    offsets = F.sequence(F.lit(0), F.size("hashes"), F.lit(WINDOWS_PER_BLOCK))
    return hashed.select(
        *texts.drop("words").columns, F.inline(F.transform(offsets, slice_block))
    )


def _least(values: list[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _candidate_window_starts(gram: int) -> Column:
    """Return the start of every window that contains a k-gram at one of the ``positions``."""
    max_lookback = F.greatest(F.col("length") - gram, F.lit(0))
    last_start = F.size("words") - F.col("length")

    def starts_covering(position: Column) -> Column:
        return F.sequence(
            F.greatest(position - max_lookback, F.lit(0)), F.least(position, last_start)
        )

    return F.array_distinct(F.flatten(F.transform("positions", starts_covering)))


def _extract_phrases(starts: Column, length_col: str) -> Column:
    """Generate one (start, phrase) row for each window that begins at one of ``starts``."""

    def build_phrase_struct(start: Column) -> Column:
        phrase = F.array_join(F.slice("words", start + 1, length_col), " ")
        return F.struct(start.alias("start"), phrase.alias("phrase"))

    return F.inline(F.transform(starts, build_phrase_struct))
