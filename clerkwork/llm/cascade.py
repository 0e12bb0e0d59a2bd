"""Exact set membership as a column expression, using a Bloom filter cascade.

Level 0 holds the member keys. Level 1 holds the false positives of level 0, level 2 the member
keys that are false positives of level 1, and so on until a level has no false positives (Larisch
et al., "CRLite", 2017). The first level that rejects a key determines the result. Lookups are
exact only for keys in the universe the cascade was built over.

The cascade's size is linear in the number of members and logarithmic in the size of the universe.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.scratch import materialize_with_count

MAX_CASCADE_BYTES = 64 << 20
WORDS_PER_PAGE = 4096


@dataclass(frozen=True)
class _BloomLevel:
    depth: int
    probes: int
    bits: bytes

    @classmethod
    def of(
        cls, keys: DataFrame, depth: int, probes: int, num_words: int
    ) -> _BloomLevel:
        bit_indices = F.transform(
            _probe_indices(probes),
            lambda n: _place(F.col("key"), depth, n, 64 * num_words),
        )
        # Words are serialized big-endian, so XOR with 56 reverses the byte order within a word.
        set_bits = keys.select(F.explode(bit_indices).alias("place")).selectExpr(
            "place div 64 AS number", "shiftleft(1L, int(place % 64) ^ 56) AS word"
        )
        pages = (
            set_bits.union(
                keys.sparkSession.range(num_words).withColumn("word", F.lit(0))
            )
            .groupBy("number")
            .agg(F.lpad(F.hex(F.bit_or("word")), 16, "0").alias("digits"))
            .groupBy(F.expr(f"number div {WORDS_PER_PAGE} AS page"))
            .agg(
                F.sort_array(F.collect_list(F.struct("number", "digits"))).alias(
                    "words"
                )
            )
            .select("page", F.unhex(F.array_join("words.digits", "")))
        )
        return cls(depth, probes, b"".join(bits for _, bits in sorted(pages.collect())))

    def passes(self, key: Column) -> Column:
        def is_set(probe: Column) -> Column:
            bit_index = _place(key, self.depth, probe, 8 * len(self.bits)).cast("int")
            byte = F.substring(F.lit(self.bits), F.shiftright(bit_index, 3) + 1, 1)
            return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit_index % 8) == 1

        return F.forall(_probe_indices(self.probes), is_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[_BloomLevel, ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        universe_size: int,
        max_bytes: int = MAX_CASCADE_BYTES,
    ) -> BloomCascade:
        """Build a cascade that tests whether a key of ``universe`` is in ``members``.

        Both DataFrames need a ``key`` column and may contain duplicates. The universe is scanned
        once. ``universe_size`` may be an estimate; it only affects the cascade's size. Raises
        ``ValueError`` if the cascade would exceed ``max_bytes``; the default fits about 20 million
        member keys.
        """
        members, count = materialize_with_count(members.select("key").distinct())
        included = members
        excluded = universe.select("key")
        levels: list[_BloomLevel] = []
        # Level 0 yields about one false positive per member; later levels have a rate of 1/4.
        probes = max(2, ceil(log2(1 + universe_size / max(1, count))))
        while count:
            num_words = ceil(count * probes / log(2) / 64)
            if (max_bytes := max_bytes - 8 * num_words) < 0:
                raise ValueError(
                    "the list is too long for one cascade; apply it in parts"
                )
            levels.append(_BloomLevel.of(included, len(levels), probes, num_words))
            false_positives = excluded.where(levels[-1].passes(F.col("key")))
            if len(levels) == 1:
                false_positives = _distinct_keys_except(false_positives, members)
            excluded = included
            included, count = materialize_with_count(false_positives)
            probes = 2
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        level_results = (
            F.when(~level.passes(key), level.depth % 2 == 1) for level in self.levels
        )
        return F.coalesce(*level_results, F.lit(len(self.levels) % 2 == 1))


def _distinct_keys_except(keys: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct keys not in ``members``, deduplicating map-side before the shuffle."""
    flagged = keys.withColumn("listed", F.lit(False)).union(
        members.withColumn("listed", F.lit(True))
    )
    return (
        flagged.groupBy("key")
        .agg(F.bool_or("listed").alias("is"))
        .where("NOT `is`")
        .select("key")
    )


def _probe_indices(probes: int) -> Column:
    return F.lit(list(range(probes)))


def _place(key: Column, depth: int, probe: Column, num_bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(depth), probe, key), F.lit(num_bits))
