"""Statistics and predictions for the delay between an approval request and its acceptance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.times import SECONDS_PER_HOUR
from clerkwork.operators.joins import lookup_join

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Shrinkage strength: a recipient's effect gets a weight of 0.5 at this many training invoices.
PRIOR_INVOICES = 1.0
MAX_PREDICTION_HOURS = 24 * 365


def with_delays(invoices: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return requested invoices with ``delay_seconds``, null unless accepted after the request."""
    elapsed_seconds = F.unix_seconds("accepted_at") - F.unix_seconds("created_at")
    delay = F.when(
        (F.col("status") == "accepted") & (elapsed_seconds >= 0), elapsed_seconds
    )
    requested = statuses.where("created_at IS NOT NULL")
    return invoices.join(
        requested.select(
            "objid", "created_at", "accepted_at", delay.alias("delay_seconds")
        ),
        "objid",
    )


def compute_delay_quantiles(delays: DataFrame) -> DataFrame:
    """Approximate each company's median and 90th percentile delay using mergeable sketches."""
    quantiles = F.percentile_approx("delay_seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        delays.where("delay_seconds IS NOT NULL")
        .groupBy("company")
        .agg(F.count("*").alias("invoices"), quantiles.alias("q"))
        .selectExpr("company", "invoices", "q[0] AS p50_seconds", "q[1] AS p90_seconds")
    )


def select_model_features(delays: DataFrame) -> DataFrame:
    """Select the feature and label columns used for training and prediction."""
    return delays.select(
        "objid",
        "created_at",
        "accepted_at",
        (F.col("delay_seconds") / SECONDS_PER_HOUR).alias("actual_hours"),
        F.coalesce("invoice_recipient", F.lit("")).alias("recipient"),
        F.log1p(F.abs("gross_dom_amount")).alias("log_amount"),
    )


@dataclass(frozen=True)
class DelayModel:
    """Linear model of ln(1 + hours): a per-recipient effect plus a shared slope on log amount.

    There is one parameter per recipient, so the model is stored as two tables and scored by a join.
    """

    overall: DataFrame
    """One row of global parameters: ``level``, ``slope``, ``usual_amount`` and the training
    ``median_hours``."""
    paces: DataFrame
    """(recipient, pace): each recipient's offset from ``level``, shrunk for small samples."""

    @classmethod
    def fit(cls, examples: DataFrame) -> DelayModel:
        """Fit within-recipient least squares in closed form from grouped moments."""
        examples = examples.withColumn("log_hours", F.log1p("actual_hours"))
        moments = examples.groupBy("recipient").agg(
            F.count("*").alias("invoices"),
            F.avg("log_hours").alias("mean_hours"),
            F.avg("log_amount").alias("log_amount"),
            F.regr_sxx("log_hours", "log_amount").alias("sxx"),
            F.regr_sxy("log_hours", "log_amount").alias("sxy"),
        )
        slope = moments.selectExpr("try_divide(sum(sxy), sum(sxx) + 1) AS slope")
        global_stats = examples.selectExpr(
            "avg(log_hours) AS level",
            "avg(log_amount) AS usual_amount",
            "percentile_approx(actual_hours, 0.5) AS median_hours",
        )
        estimates = global_stats.first().asDict() | slope.first().asDict()
        params = {name: round(value or 0.0, 9) for name, value in estimates.items()}

        weight = F.col("invoices") / (F.col("invoices") + PRIOR_INVOICES)
        recipient_effect = F.round(
            weight * (F.col("mean_hours") - _predict_from_amount(params)), 9
        )
        return cls(
            examples.sparkSession.range(1).select(
                *(F.lit(v).alias(n) for n, v in params.items())
            ),
            moments.select("recipient", recipient_effect.alias("pace")),
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_hours``, and ``median_hours`` as a baseline for comparison."""
        params = self.overall.first().asDict()
        hours = F.expm1(_predict_from_amount(params) + F.coalesce("pace", F.lit(0.0)))
        clamped_hours = F.least(
            F.greatest(hours, F.lit(0.0)), F.lit(MAX_PREDICTION_HOURS)
        )
        return lookup_join(
            examples, self.paces, ["recipient"], "left", spread_by=["objid"]
        ).select(
            *examples.columns,
            clamped_hours.alias("predicted_hours"),
            F.lit(params["median_hours"]).alias("median_hours"),
        )


def _predict_from_amount(params: dict[str, float]) -> Column:
    centered_log_amount = F.coalesce(
        F.col("log_amount") - params["usual_amount"], F.lit(0.0)
    )
    return params["level"] + params["slope"] * centered_log_amount


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of ln(1 + hours) for the model and the median baseline."""
    return predictions.selectExpr(
        "count(actual_hours) AS accepted_invoices",
        "avg(abs(log1p(actual_hours) - log1p(predicted_hours))) AS model_error",
        "avg(abs(log1p(actual_hours) - log1p(median_hours))) AS median_error",
    )
