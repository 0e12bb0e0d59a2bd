"""Jobs that export, flatten and incrementally load exchange rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clerkwork.functions.text import fill_template, null_to_empty
from clerkwork.operators.scratch import materialize
from clerkwork.plans.rates import quotes
from clerkwork.sinks.exports import replacing, write_text_files
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables

# Header row of the ERP import file.
CSV_COLUMNS = ("currency_code", "valid_from", "currency_rate", "conv_factor")


def export_rates(
    tables: Tables,
    store: Store,
    selections: Mapping[str, str] | None = None,
    factors: str = "",
    to: str | None = None,
    file_name: str = "rates_{table}.csv",
) -> None:
    """Write the latest version of each rate table as a CSV file for the ERP.

    ``selections`` filters currencies per table, e.g. {'A': 'EUR, USD'}; ``factors`` overrides unit
    factors, e.g. 'IDR:10000'. Overwrites the directory ``to`` (default: ``csv`` under the store
    root) and the tables ``rates``, ``written`` (record counts) and ``failed_downloads``. A rate
    table with no matching currencies produces a header-only file.
    """
    if "{table}" not in file_name:
        raise ValueError("the file name must hold {table}")
    fetches = materialize(quotes.parse_fetches(tables["rate_tables"]))
    codes_by_table = {
        table_id: quotes.parse_currency_codes(text)
        for table_id, text in (selections or {}).items()
    }
    latest_fetches = quotes.get_latest_fetches(fetches)
    selected_quotes = quotes.filter_selected_currencies(
        quotes.extract_quotes(latest_fetches, quotes.parse_unit_factors(factors)),
        codes_by_table,
    )
    # Each file contains the entries of a single download, in their published order.
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("entry_no", _format_csv_line()))
    )["line"]
    lines_by_table = selected_quotes.groupBy("table_id").agg(
        sorted_lines.alias("lines")
    )
    files = latest_fetches.select("table_id").join(lines_by_table, "table_id", "left")
    content = F.concat_ws("\n", F.lit(",".join(CSV_COLUMNS)), "lines", F.lit(""))
    record_count = F.zeroifnull(F.array_size("lines")).cast("long").alias("records")
    failed_fetches = fetches.where("reason IS NOT NULL").drop("valid_from", "rates")
    export = replacing(tables.spark, to or f"{store.root}/csv")
    with export as output_dir, store.transaction() as transaction:
        transaction.replace("rates", selected_quotes.select("table_id", *CSV_COLUMNS))
        transaction.replace("written", files.select("table_id", record_count))
        transaction.replace("failed_downloads", failed_fetches)
        output_name = fill_template(F.lit(file_name), table=F.url_encode("table_id"))
        write_text_files(files.select(output_name, content), output_dir)


def _format_csv_line() -> Column:
    valid_from = null_to_empty(F.col("valid_from").cast("string"))
    # Casting to string could render a small rate in scientific notation.
    rate = F.expr("nvl(format_number(currency_rate, '0.00000000'), '')")
    return F.concat_ws(",", "currency_code", valid_from, rate, "conv_factor").alias(
        "line"
    )


def flatten_rates(tables: Tables, store: Store) -> None:
    """Flatten every download into quotes. Overwrites ``quotes`` and ``quarantine``."""
    fetches = quotes.parse_fetches(tables["rate_tables"])
    store.publish(
        quotes=quotes.extract_quotes(fetches), quarantine=quotes.quarantined(fetches)
    )


def load_rate_history(tables: Tables, store: Store) -> None:
    """Merge downloads into ``history``. Tolerates out-of-order and duplicate downloads."""
    fetches = quotes.parse_fetches(tables["rate_tables"])
    updates = quotes.to_history_rows(quotes.extract_quotes(fetches))
    with store.transaction() as transaction:
        transaction.merge("history", updates, quotes.HISTORY_KEY, quotes.fold_history)
