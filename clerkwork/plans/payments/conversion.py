"""Convert payments at the exchange rate effective on the payment date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clerkwork.operators.joins import lookup_join
from clerkwork.operators.rows import union_all

HOME_CURRENCY = "PLN"
# Mid-rate tables; the later entry takes precedence if both quote a currency on the same date.
MID_RATE_TABLES = ["B", "A"]

_DAY_KEY = ["currency", "check_date"]


def convert_to_home_currency(
    items: DataFrame, history: DataFrame, outline: DataFrame | None = None
) -> DataFrame:
    """Add ``rate_date`` and ``amount_pln``; both are null for a foreign currency with no quote.

    ``outline`` is a cheaper-to-compute DataFrame covering all currency/date pairs in ``items``.
    """
    quotes = _join_quotes_as_of(
        (items if outline is None else outline).select(*_DAY_KEY), history
    )
    # Narrow the type so the division keeps enough scale and the result is rounded only once.
    product = (F.col("amount") * F.col("quote.currency_rate")).cast("decimal(36,10)")
    converted = F.round(product / F.col("quote.conv_factor"), 2)
    amount = F.when(F.col("currency") == HOME_CURRENCY, F.col("amount")).otherwise(
        converted
    )
    with_quotes = lookup_join(
        items, quotes, _DAY_KEY, "left", spread_by=["objid"], outline=outline
    )
    return with_quotes.select(
        *items.columns,
        F.col("quote.valid_from").alias("rate_date"),
        amount.cast("decimal(28,2)").alias("amount_pln"),
    )


def _join_quotes_as_of(currency_dates: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join quotes to distinct currency/date pairs, bounding partition size by date count."""
    lookup_keys = currency_dates.where(F.col("currency") != HOME_CURRENCY).distinct()
    mid_rates = history.where(F.col("table_id").isin(MID_RATE_TABLES)).select(
        F.col("currency_code").alias("currency"),
        F.col("valid_from").alias("check_date"),
        F.array_position(F.lit(MID_RATE_TABLES), F.col("table_id")).alias("rank"),
        F.struct("valid_from", "currency_rate", "conv_factor").alias("quote"),
    )
    window = Window.partitionBy("currency").orderBy(
        "check_date", F.asc_nulls_last("rank")
    )
    return (
        union_all([mid_rates, lookup_keys])
        .withColumn("quote", F.last("quote", ignorenulls=True).over(window))
        .where("rank IS NULL AND quote IS NOT NULL")
        .drop("rank")
    )
