"""Parse downloaded rate tables into quotes and aggregate them into a rate history."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.documents import parse_json_strict, is_http_success
from clerkwork.functions.text import parse_decimal, full_match_or_null
from clerkwork.functions.times import parse_date
from clerkwork.operators.rows import with_columns_once, last_per_key, union_all

# Currencies quoted per 100 units.
DEFAULT_FACTORS = {"JPY": 100, "HUF": 100, "ISK": 100}

HISTORY_KEY = ["table_id", "currency_code", "valid_from"]

# The widest decimal type in which bid and ask can be averaged without precision loss.
_QUOTE_TYPE = "decimal(35,24)"
_QUOTE_FIELDS = ("mid", "bid", "ask")


def parse_currency_codes(text: str) -> set[str]:
    """Parse a comma-separated list such as 'EUR, usd' into uppercase currency codes."""
    return {code.strip().upper() for code in text.split(",")} - {""}


def parse_unit_factors(text: str) -> dict[str, int]:
    """Return the default unit factors merged with overrides such as 'JPY:1, IDR:10000'.

    Entries that are not a three-character code and a positive integer are ignored.
    """
    entries = (entry.partition(":") for entry in text.split(","))
    pairs = (
        (code.strip().upper(), value.strip().removeprefix("+"))
        for code, _, value in entries
    )
    return DEFAULT_FACTORS | {
        code: int(value)
        for code, value in pairs
        if len(code) == 3 and value.isdecimal() and 0 < int(value) < 2**31
    }


def _get_variant_field(
    variant: Column | str, name: str, data_type: str = "string"
) -> Column:
    return F.try_variant_get(variant, f"$.{name}", data_type)


def _parse_rate_entry(raw_entry: Column) -> Column:
    """Parse a ``rates`` element of any type. Quotes that are not plain numbers become null."""
    quotes = {
        name: parse_decimal(_get_variant_field(raw_entry, name), _QUOTE_TYPE)
        for name in _QUOTE_FIELDS
    }
    malformed_flags = (
        _get_variant_field(raw_entry, name).isNotNull() & quote.isNull()
        for name, quote in quotes.items()
    )
    return F.struct(
        _get_variant_field(raw_entry, "code").alias("code"),
        *(quote.alias(name) for name, quote in quotes.items()),
        F.greatest(*malformed_flags).alias("malformed"),
    )


def parse_fetches(rate_tables: DataFrame) -> DataFrame:
    """Deduplicate and parse downloads, adding ``valid_from``, ``rates`` and a failure ``reason``.

    Entries are left as variants because an export only needs to parse those of a few downloads.
    """
    first_table = F.get("tables", 0)
    reason = (
        F.when(~is_http_success(F.col("http_status")), "FAILED_DOWNLOAD")
        .when(F.isnull("tables"), "UNREADABLE")
        .when(F.expr("coalesce(array_size(rates), 0) = 0"), "NO_RATES")
    )
    downloads = with_columns_once(
        with_columns_once(
            rate_tables.distinct(), tables=parse_json_strict("body", "array<variant>")
        ),
        valid_from=parse_date(_get_variant_field(first_table, "effectiveDate")),
        rates=_get_variant_field(first_table, "rates", "array<variant>"),
    )
    return downloads.withColumn("reason", reason).drop("tables")


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest valid download of each rate table."""
    valid_fetches = fetches.where("reason IS NULL").drop("body")
    return last_per_key(valid_fetches, ["table_id"], ["fetched_at", "fetch_id"])


def _explode_rate_entries(fetches: DataFrame) -> DataFrame:
    """Explode ``rates`` and parse each entry separately, so a malformed one affects no others."""
    valid_fetches = fetches.where("reason IS NULL")
    exploded = valid_fetches.select(
        "*", F.posexplode("rates").alias("position", "raw")
    ).drop("rates")
    return with_columns_once(
        exploded, entry=_parse_rate_entry(F.col("raw"))
    ).withColumns(
        {
            "entry_no": F.col("position") + 1,
            "currency_code": full_match_or_null("entry.code", "[A-Z]{3}"),
        }
    )


def _unit_factor(factors: Mapping[str, int]) -> Column:
    factor_map = F.map_from_arrays(F.lit(list(factors)), F.lit(list(factors.values())))
    return F.coalesce(
        factor_map.cast("map<string,int>")[F.col("currency_code")], F.lit(1)
    )


def extract_quotes(
    fetches: DataFrame, factors: Mapping[str, int] = DEFAULT_FACTORS
) -> DataFrame:
    """Return one row per entry with a valid currency code.

    If there is no mid rate, fall back to the average of bid and ask. A missing bid or ask then
    counts as 0, matching the ERP import's legacy behavior, and ``complete`` is false.
    """
    rate_expr = (
        "coalesce(entry.mid, (coalesce(entry.bid, 0) + coalesce(entry.ask, 0)) * 0.5)"
    )
    return (
        _explode_rate_entries(fetches)
        .where("currency_code IS NOT NULL")
        .withColumn("conv_factor", _unit_factor(factors))
        .selectExpr(
            "fetch_id",
            "fetched_at",
            "entry_no",
            *HISTORY_KEY,
            f"try_cast(round({rate_expr}, 8) AS decimal(18,8)) AS currency_rate",
            "conv_factor",
            "coalesce(entry.mid, entry.bid + entry.ask) IS NOT NULL AS complete",
        )
    )


def quarantined(fetches: DataFrame) -> DataFrame:
    """Return invalid downloads and entries with a malformed code or quote, with the reason."""
    invalid_fetches = fetches.where("reason IS NOT NULL").select(
        "fetch_id", "table_id", "reason", "http_status", "body"
    )
    reason_expr = (
        "if(currency_code IS NULL, 'MALFORMED_CODE', 'MALFORMED_QUOTE') AS reason"
    )
    invalid_entries = _explode_rate_entries(fetches).where(
        "currency_code IS NULL OR entry.malformed"
    )
    invalid_entries = invalid_entries.selectExpr(
        "fetch_id", "table_id", reason_expr, "entry_no", "entry.code"
    )
    return union_all([invalid_fetches, invalid_entries])


def filter_selected_currencies(
    quotes: DataFrame, selections: Mapping[str, Collection[str]]
) -> DataFrame:
    """Filter quotes to each table's selected currencies; tables with no selection keep all."""
    for table_id, codes in selections.items():
        if codes:
            is_selected = F.col("currency_code").isin(*sorted(codes))
            quotes = quotes.where((F.col("table_id") != table_id) | is_selected)
    return quotes


def to_history_rows(quotes: DataFrame) -> DataFrame:
    """Convert complete, dated quotes to the input and output schema of ``fold_history``."""
    return quotes.where("complete AND valid_from IS NOT NULL").select(
        *HISTORY_KEY,
        F.struct("fetched_at", "fetch_id", "entry_no", "currency_rate").alias("latest"),
        F.array("currency_rate").alias("rates_seen"),
    )


def fold_history(rows: DataFrame) -> DataFrame:
    """Merge rows by ``HISTORY_KEY``. Idempotent and order-independent, so loads can be rerun."""
    rates = rows.select(*HISTORY_KEY, "latest", F.explode("rates_seen").alias("rate"))
    return rates.groupBy(*HISTORY_KEY).agg(
        F.max("latest").alias("latest"),
        F.sort_array(F.collect_set("rate")).alias("rates_seen"),
    )


def get_current_rates(history: DataFrame) -> DataFrame:
    """Return the latest rate and the distinct rate count for each key of the merged history."""
    return history.select(
        *HISTORY_KEY,
        "latest.currency_rate",
        _unit_factor(DEFAULT_FACTORS).alias("conv_factor"),
        "latest.fetch_id",
        F.size("rates_seen").alias("versions"),
    )


def build_rate_history(rate_tables: DataFrame) -> DataFrame:
    """Build the rate history from all downloads, keeping the latest rate for each key."""
    return get_current_rates(
        fold_history(to_history_rows(extract_quotes(parse_fetches(rate_tables))))
    )
