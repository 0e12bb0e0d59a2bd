"""Predict an imminent sustained fault while a threshold sensor still reads normal."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from clerkwork.operators.sequences import running_count, running_sum
from clerkwork.plans.sensors.devices import BINARY, UP
from clerkwork.plans.sensors.readings import build_usable_sequences

# A sustained fault is FAULT_LENGTH consecutive abnormal readings. It is imminent if it starts
# within HORIZON readings.
FAULT_LENGTH = 5
HORIZON = 5
# Window sizes, in readings, for the rolling means of the distance to the limit.
WINDOW_SIZES = (1, 2, 4, 8, 16)
FEATURES = (*(f"headroom_{size}" for size in WINDOW_SIZES), "squeeze", "recovering")

_LOOK_AHEAD = HORIZON + FAULT_LENGTH - 1
_MAX_HEADROOM = 1.5
_RISK_BINS = 10_000


def build_training_examples(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return normal readings with lookback features and the lookahead label ``fault_ahead``.

    Headroom is the distance to the limit normalized by the device's running mean distance, so one
    model works for sensors with any unit. ``settled_at`` is the timestamp of the last reading the
    label depends on, or null if too few readings follow.
    """
    distance = f"if(alert_type = '{UP}', 1, -1) * (limit_value - reading_value)"
    headroom = "try_divide(margin * normal_count, margin_sum)"
    rules = rules.where(F.col("alert_type") != BINARY)
    rule_columns = ["device_key", "alert_type", "limit_value"]
    sequences = (
        build_usable_sequences(readings, rules, *rule_columns, all_normal=True)
        .with_columns(margin=F.expr(f"greatest({distance}, 0)"))
        .scan(
            number=running_count(),
            normal_count=running_count(~F.col("abnormal")),
            margin_sum=running_sum(F.col("margin")),
        )
        .with_columns(
            headroom=F.expr(f"if(abnormal, NULL, least({headroom}, {_MAX_HEADROOM}))")
        )
    )
    features_df = sequences.with_neighbours(
        "number", max(*WINDOW_SIZES, _LOOK_AHEAD), _window_features
    )
    return features_df.where("NOT abnormal").select(
        "reading_id", "device_key", "polled_at", "settled_at", "fault_ahead", *FEATURES
    )


def _window_features(window: WindowSpec) -> dict[str, Column]:
    def trailing_window(size: int) -> WindowSpec:
        return window.rowsBetween(1 - size, 0)

    lead_flags = (
        F.lead("abnormal", offset).over(window) for offset in range(1, _LOOK_AHEAD + 1)
    )
    lookahead_pattern = F.concat(
        *(F.when(abnormal, "x").otherwise(".") for abnormal in lead_flags)
    )
    return {
        **{
            f"headroom_{size}": F.avg("headroom").over(trailing_window(size))
            for size in WINDOW_SIZES
        },
        "squeeze": F.expr("pow(greatest(1 - headroom, 0), 2)"),
        "recovering": F.max("abnormal")
        .over(trailing_window(FAULT_LENGTH))
        .cast("double"),
        "fault_ahead": lookahead_pattern.contains("x" * FAULT_LENGTH),
        "settled_at": F.lead("polled_at", _LOOK_AHEAD).over(window),
    }


def fit(examples: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit a logistic regression on labels known before the cutoff and return one row of weights."""
    train_df = examples.where(F.col("settled_at") < cutoff)
    total, positives = train_df.agg(F.count("*"), F.count_if("fault_ahead")).first()
    if 0 < positives < total:
        vectors = train_df.select(
            F.col("fault_ahead").cast("double").alias("label"),
            array_to_vector(F.array(*FEATURES)).alias("features"),
        )
        model = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4).fit(vectors)
        weights = {
            "intercept": model.intercept,
            **dict(zip(FEATURES, model.coefficients)),
        }
    else:
        odds = (positives + 1) / (total - positives + 1)
        weights = {"intercept": math.log(odds), **dict.fromkeys(FEATURES, 0.0)}
    # Round away floating-point noise from the nondeterministic summation order across tasks.
    weight_cols = (
        F.lit(round(float(weight), 6)).alias(name) for name, weight in weights.items()
    )
    return train_df.sparkSession.range(1, numPartitions=1).select(*weight_cols)


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    weights = model.first()
    log_odds = sum(
        (weights[name] * F.col(name) for name in FEATURES), F.lit(weights["intercept"])
    )
    risk = 1 / (1 + F.exp(-log_odds))
    return examples.select(
        "reading_id", "device_key", "fault_ahead", risk.alias("risk")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute the class counts and the area under the ROC curve from a histogram of risk scores."""
    histogram = predictions.groupBy(
        F.round(F.col("risk") * _RISK_BINS).alias("step")
    ).agg(
        F.count_if("fault_ahead").alias("faults"),
        F.count_if(~F.col("fault_ahead")).alias("calm"),
    )

    def accumulate_bin(acc: Column, risk_bin: Column) -> Column:
        concordant_pairs = acc.ordered_pairs + risk_bin.faults * (
            acc.calm + risk_bin.calm / 2
        )
        return F.struct(
            (acc.calm + risk_bin.calm).alias("calm"),
            concordant_pairs.alias("ordered_pairs"),
        )

    # The number of bins is bounded, so the histogram can safely be aggregated as a single array.
    bins = F.sort_array(F.collect_list(F.struct("step", "faults", "calm")))
    totals = F.aggregate(
        bins, F.expr("struct(0D AS calm, 0D AS ordered_pairs)"), accumulate_bin
    )
    total_pairs = F.sum("faults").cast("double") * F.sum("calm")
    return histogram.agg(
        F.sum("faults").alias("faults_ahead"),
        F.sum("calm").alias("calm_readings"),
        F.try_divide(totals.ordered_pairs, total_pairs).alias("area_under_roc"),
    )
