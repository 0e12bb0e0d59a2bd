"""Data skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A key is hot if its row count exceeds the average rows per core, clamped to these limits.
MIN_HOT_ROWS_SETTING = "spark.clerkwork.minHotRows"
MAX_KEY_ROWS_SETTING = "spark.clerkwork.maxKeyRows"
MIN_HOT_ROWS = 50_000
MAX_KEY_ROWS = 10_000_000

SPLITS_PER_SHARE = 8
SAMPLES_PER_SPLIT = 16
# Beyond this count, splits grow in size rather than number, which bounds the split metadata tables.
MAX_SPLITS = 200_000


def get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))


@dataclass(frozen=True)
class SkewEstimate:
    piece_rows: int
    """Target number of rows per split of a hot key."""
    _estimates: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> SkewEstimate | None:
        """Estimate row counts per key from a sample. Return None if no key is hot."""
        spark = df.sparkSession
        min_hot_rows = get_min_hot_rows(spark)
        max_key_rows = int(spark.conf.get(MAX_KEY_ROWS_SETTING, str(MAX_KEY_ROWS)))
        fraction = min(1.0, 4 * SPLITS_PER_SHARE * SAMPLES_PER_SPLIT / min_hot_rows)
        sample_df = df.select(*keys).sample(fraction, seed=0)
        estimates_df = sample_df.groupBy(*keys).agg(
            (F.count("*") / fraction).alias("_rows")
        )
        (stats,) = estimates_df.agg(F.sum("_rows"), F.max("_rows")).collect()
        total_rows, largest_key_rows = (int(value or 0) for value in stats)
        rows_per_core = min(
            total_rows // spark.sparkContext.defaultParallelism, max_key_rows
        )
        hot_threshold = max(
            min_hot_rows, rows_per_core, total_rows * SPLITS_PER_SHARE // MAX_SPLITS
        )
        return (
            cls(max(2, hot_threshold // SPLITS_PER_SHARE), estimates_df)
            if largest_key_rows > hot_threshold
            else None
        )

    def pieces(self, output_col: str) -> DataFrame:
        """Return the keys that need splitting, with their split count in ``output_col``."""
        large_keys_df = self._estimates.where(F.col("_rows") > 2 * self.piece_rows)
        return large_keys_df.withColumn(
            output_col, F.ceil(F.col("_rows") / self.piece_rows)
        ).drop("_rows")
