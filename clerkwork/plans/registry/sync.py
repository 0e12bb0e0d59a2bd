"""Find missing registry numbers and resolve them from the cache or from registry lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.attributes import encode_attributes
from clerkwork.functions.tax_numbers import is_polish_tax_id, to_registry_tax_id
from clerkwork.functions.text import blank_to_null, trim_whitespace
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.rows import with_columns_once
from clerkwork.plans.registry.replies import RESULT_COLUMNS

_PARTY_KEY = ["party_type", "party_id"]
IDENTITY = ["company", *_PARTY_KEY]
PROPERTY_KEY = [*IDENTITY, "prop_code"]

# Maps each property code to its pivoted column name.
REGISTRY_NUMBER_COLUMNS = {"REGON": "regon", "KRS": "krs"}
# The ERP expects the party type's label rather than its code.
PARTY_LABELS = {"CUSTOMER": "Customer", "SUPPLIER": "Supplier"}
# Maps the ERP fields used to create a property to their source columns.
_PROPERTY_FIELDS = {
    "COMPANY": "company",
    "IDENTITY": "party_id",
    "PARTY_TYPE": "party_label",
    "CODE": "prop_code",
    "VALUE": "prop_value",
}
_ORIGIN_EXPR = "nvl2(answer, if(route = 'CACHED', 'CACHE', 'LOOKUP'), NULL) AS origin"


def identities(parties: DataFrame, properties: DataFrame) -> DataFrame:
    """Return one row per party and company, with ``regon``, ``krs`` and ``has_gap``."""
    pivot_exprs = (
        f"max(if(prop_code = '{c}', prop_value, NULL)) AS {n}"
        for c, n in REGISTRY_NUMBER_COLUMNS.items()
    )
    registry_numbers = (
        properties.where(F.col("prop_code").isin(*REGISTRY_NUMBER_COLUMNS))
        .groupBy(*IDENTITY)
        .agg(*map(F.expr, pivot_exprs))
    )
    return (
        parties.withColumn("company", F.explode(F.array_distinct("companies")))
        .where("company IS NOT NULL")
        .join(registry_numbers, IDENTITY, "left")
        .withColumn("has_gap", F.expr("regon IS NULL OR krs IS NULL"))
    )


def gaps(parties: DataFrame, properties: DataFrame) -> DataFrame:
    """Return identities that lack a registry number and have a valid Polish tax ID (``nip``).

    ``stored_regon`` and ``stored_krs`` hold the existing values.
    ``wants_regon`` and ``wants_krs`` flag the values that can be filled in (null or blank).
    """
    parties_with_nip = with_columns_once(
        parties, nip=to_registry_tax_id("association_no")
    )
    missing_flags = (
        F.isnull(blank_to_null(name)).alias(f"wants_{name}")
        for name in REGISTRY_NUMBER_COLUMNS.values()
    )
    gaps_df = identities(
        parties_with_nip.where(is_polish_tax_id("nip")), properties
    ).where("has_gap")
    stored_cols = (
        F.col(name).alias(f"stored_{name}") for name in REGISTRY_NUMBER_COLUMNS.values()
    )
    return gaps_df.select(*IDENTITY, "nip", *stored_cols, *missing_flags)


def get_lookup_candidates(gaps_df: DataFrame) -> DataFrame:
    """Return one row per tax ID to look up, with counts of the identities missing each number."""
    missing_counts = (
        F.count_if(f"wants_{name}").alias(f"wanted_{name}")
        for name in REGISTRY_NUMBER_COLUMNS.values()
    )
    return gaps_df.groupBy("nip").agg(
        F.count("*").alias("gap_identities"), *missing_counts
    )


def resolve_candidates(routed_df: DataFrame, results: DataFrame) -> DataFrame:
    """Set each candidate's ``answer`` to its unexpired cache entry, or else its lookup result."""
    lookups = results.select("nip", F.struct(*RESULT_COLUMNS).alias("lookup"))
    cached_result = F.when(F.col("route") == "CACHED", F.struct(*RESULT_COLUMNS))
    return routed_df.join(lookups, "nip", "left").select(
        "nip",
        "route",
        "wanted_regon",
        "wanted_krs",
        cached_result.otherwise(F.col("lookup")).alias("answer"),
    )


def _with_found_numbers(resolved_df: DataFrame) -> DataFrame:
    """Add ``regon`` and ``krs`` from ``answer`` if its status is FOUND and they are not blank."""
    answer = F.col("answer")
    is_found = F.upper(answer["status"]) == "FOUND"
    return resolved_df.withColumns(
        {
            n: F.when(is_found & (trim_whitespace(answer[n]) != ""), answer[n])
            for n in REGISTRY_NUMBER_COLUMNS.values()
        }
    )


def cache_effect() -> Column:
    """Return whether caching the result adds or replaces an entry, for tax IDs routed to lookup."""
    return F.expr("if(route = 'NEW', 'ADDED', 'REPLACED') AS effect")


def build_cache_updates(resolved_df: DataFrame) -> DataFrame:
    """Return the new results to cache, including NOT_FOUND and ERROR, with their ``effect``."""
    new_results = resolved_df.where("route <> 'CACHED' AND answer IS NOT NULL")
    return new_results.select("answer.*", cache_effect())


def build_property_changes(
    gaps_df: DataFrame, resolved_df: DataFrame, labels: Mapping[str, str] = PARTY_LABELS
) -> DataFrame:
    """Build the properties to write by joining each result to all identities with its tax ID."""
    found_numbers = _with_found_numbers(resolved_df).selectExpr(
        "nip", *REGISTRY_NUMBER_COLUMNS.values(), _ORIGIN_EXPR
    )
    found_numbers = found_numbers.where("coalesce(regon, krs) IS NOT NULL")
    stack_args = ", ".join(
        f"'{code}', if(wants_{n}, {n}, NULL)"
        for code, n in REGISTRY_NUMBER_COLUMNS.items()
    )
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    label = label_map[F.col("party_type")]
    return (
        lookup_join(gaps_df, found_numbers, ["nip"], spread_by=IDENTITY)
        .selectExpr(
            *IDENTITY,
            f"stack(2, {stack_args}) AS (prop_code, prop_value)",
            "nip",
            "origin",
        )
        .where("prop_value IS NOT NULL")
        .withColumn("party_label", F.coalesce(label, "party_type"))
        .withColumn("attr", encode_attributes(_PROPERTY_FIELDS))
        .drop("party_label")
    )


def determine_gap_outcomes(gaps_df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Return each incomplete identity's new numbers and an ``outcome`` explaining any missing."""
    results = _with_found_numbers(resolved_df).selectExpr(
        "nip",
        *REGISTRY_NUMBER_COLUMNS.values(),
        _ORIGIN_EXPR,
        "upper(answer.status) AS status",
    )
    still_missing = " OR ".join(
        f"wants_{name} AND {name} IS NULL" for name in REGISTRY_NUMBER_COLUMNS.values()
    )
    return lookup_join(gaps_df, results, ["nip"], spread_by=IDENTITY).selectExpr(
        *IDENTITY,
        "nip",
        *(f"stored_{name}" for name in REGISTRY_NUMBER_COLUMNS.values()),
        "origin",
        *(
            f"if(wants_{name}, {name}, NULL) AS new_{name}"
            for name in REGISTRY_NUMBER_COLUMNS.values()
        ),
        f"""CASE WHEN origin IS NULL THEN 'UNANSWERED'
                 WHEN status = 'NOT_FOUND' THEN 'NOT_FOUND'
                 WHEN NOT status <=> 'FOUND' THEN 'ERROR'
                 WHEN {still_missing} THEN 'INCOMPLETE'
                 ELSE 'COMPLETE' END AS outcome""",
    )


def fill_properties(properties: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the changes into the properties without overwriting non-blank values."""
    updates = changes.select(*PROPERTY_KEY, F.col("prop_value").alias("offered"))
    fill_value = F.when(F.isnull(blank_to_null("prop_value")), F.col("offered"))
    merged = properties.join(updates, PROPERTY_KEY, "full")
    merged = merged.withColumn("prop_value", F.coalesce(fill_value, "prop_value"))
    return merged.select(*properties.columns)


def counters(resolved_df: DataFrame) -> DataFrame:
    """Return the run's summary counts as a single row."""
    needs_lookup = "route <> 'CACHED'"
    return _with_found_numbers(resolved_df).selectExpr(
        "count(*) AS candidates",
        f"count_if(NOT {needs_lookup}) AS from_cache",
        f"count_if({needs_lookup}) AS to_query",
        f"count_if({needs_lookup} AND answer.status = 'FOUND') AS found",
        f"count_if({needs_lookup} AND answer.status = 'NOT_FOUND') AS not_found",
        f"count_if({needs_lookup} AND answer.status = 'ERROR') AS errors",
        "count_if(answer IS NULL) AS unanswered",
        *(
            f"coalesce(sum(wanted_{name}) FILTER (WHERE {name} IS NOT NULL), 0) AS written_{name}"
            for name in REGISTRY_NUMBER_COLUMNS.values()
        ),
    )


def find_property_conflicts(
    parties: DataFrame, properties: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the stored numbers that differ from the latest registry result."""
    stored_numbers = properties.where(F.col("prop_code").isin(*REGISTRY_NUMBER_COLUMNS))
    stored_numbers = stored_numbers.select(
        *PROPERTY_KEY, trim_whitespace("prop_value").alias("stored_value")
    )
    party_tax_ids = parties.select(
        *_PARTY_KEY, to_registry_tax_id("association_no").alias("nip")
    )
    party_results = lookup_join(
        party_tax_ids, results.where("status = 'FOUND'"), ["nip"], spread_by=_PARTY_KEY
    )
    return (
        stored_numbers.join(party_results, _PARTY_KEY)
        .withColumn("registry_value", F.expr("if(prop_code = 'REGON', regon, krs)"))
        .where("stored_value <> '' AND stored_value <> registry_value")
        .select(*PROPERTY_KEY, "nip", "stored_value", "registry_value")
    )
