"""Normal value ranges and outlier detection for sensors.

Quantiles are approximated from bounded-size sketches that each task builds and Spark merges, so
a device's values never have to be collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.plans.sensors import readings

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
MIN_READINGS = 50
MAX_NORMAL_DEVIATIONS = 5.0
# Standard deviations from the median to the 10th or 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816


def _compute_quantiles(values: DataFrame, **probabilities: float) -> DataFrame:
    estimates = F.percentile_approx(
        "reading_value", list(probabilities.values()), QUANTILE_ACCURACY
    )
    summary = values.groupBy("device").agg(
        F.count("*").alias("readings"), estimates.alias("q")
    )
    quantile_exprs = (
        f"q[{index}] AS {name}" for index, name in enumerate(probabilities)
    )
    return summary.selectExpr("device", "readings", *quantile_exprs)


def compute_value_quantiles(values: DataFrame) -> DataFrame:
    return _compute_quantiles(values, p01=0.01, p50=0.5, p99=0.99)


def learn_ranges(values: DataFrame) -> DataFrame:
    """Estimate a normal range around the median for each device with enough readings.

    The history includes faults, but they skew a sensor's values in only one direction. The
    standard deviation is therefore estimated from the narrower, unaffected side of the median.
    """
    stddev = F.expr("least(median - low, high - median)") / _P90_Z_SCORE
    half_width = F.nanvl(MAX_NORMAL_DEVIATIONS * stddev, F.lit(0.0))
    return (
        _compute_quantiles(values, low=0.1, median=0.5, high=0.9)
        .where(F.col("readings") >= MIN_READINGS)
        .select(
            "device",
            (F.col("median") - half_width).alias("usual_low"),
            (F.col("median") + half_width).alias("usual_high"),
        )
    )


def flag_outliers(polls: DataFrame, ranges: DataFrame) -> DataFrame:
    """Inner-join reading values to their device's range and flag outliers as ``unusual``."""
    outlier_expr = "reading_value NOT BETWEEN usual_low AND usual_high AS unusual"
    keyed_polls = readings.with_device_key(polls)
    values_with_ranges = readings.join_devices(
        readings.values(polls), ranges, outline=keyed_polls
    )
    return values_with_ranges.selectExpr("*", outlier_expr)


def agreement(flagged: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the outlier rate for readings the rules classify as normal and as abnormal."""
    flagged_with_rules = readings.join_devices(
        flagged.withColumnRenamed("reading_value", "number"), rules
    )
    return (
        readings.with_judgement(flagged_with_rules)
        .where("abnormal IS NOT NULL")
        .groupBy("abnormal")
        .agg(
            F.count("*").alias("readings"), F.expr("avg(int(unusual)) AS unusual_share")
        )
    )
