"""Suggest corrections for mistyped Polish tax numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions import checksums
from clerkwork.functions.tax_numbers import select_rules
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.rows import with_columns_once
from clerkwork.operators.scratch import materialize
from clerkwork.plans.tax.validation import assess_tax_numbers

# With the check digit weighted -1, the weighted sum of a valid number is a multiple of 11.
_CHECKSUM_WEIGHTS = (*checksums.POLISH_WEIGHTS, -1)


def suggest_repairs(parties: DataFrame) -> DataFrame:
    """For each invalid Polish tax number, find existing valid numbers that differ by one typo.

    A typo is a single-digit substitution or a transposition of adjacent digits. To avoid pairwise
    comparison, each distinct invalid number is expanded into at most 19 candidates that pass the
    checksum, which are then joined to the existing valid numbers.
    """
    assessed = assess_tax_numbers(parties, select_rules("PL")).where("core IS NOT NULL")
    core_numbers = materialize(
        assessed.select("party_type", "party_id", "core", "core_number", "passes")
    )
    invalid_numbers = core_numbers.where("NOT passes")
    valid_by_number = core_numbers.where("passes").groupBy(
        F.col("core_number").alias("candidate")
    )
    suggestions = (
        _generate_typo_candidates(invalid_numbers.select("core_number").distinct())
        .where(checksums.polish("candidate"))
        .join(valid_by_number.agg(F.count("*").alias("holders")), "candidate")
    )
    return lookup_join(
        invalid_numbers, suggestions, ["core_number"], spread_by=["party_id"]
    ).select(
        "party_type",
        "party_id",
        "core",
        F.lpad(F.col("candidate").cast("string"), len(_CHECKSUM_WEIGHTS), "0").alias(
            "suggestion"
        ),
        "slip",
        "holders",
    )


def _generate_typo_candidates(core_numbers: DataFrame) -> DataFrame:
    """Generate a substitution and a left-adjacent transposition candidate per digit position.

    The weights are invertible modulo 11, so at most one digit per position passes the checksum.
    """
    position_structs = ", ".join(
        f"struct({10**position}L AS unit, {pow(weight, -1, 11)} AS inverse)"
        for position, weight in enumerate(reversed(_CHECKSUM_WEIGHTS))
    )
    remainder = F.expr(checksums.weighted_sum_sql("core_number", _CHECKSUM_WEIGHTS))
    digits = (
        with_columns_once(core_numbers, remainder=remainder)
        .selectExpr("*", f"inline(array({position_structs}))")
        .selectExpr(
            "*",
            "core_number div unit % 10 AS digit",
            "core_number div (10 * unit) % 10 AS neighbour",
            "pmod(digit - remainder * inverse, 11) AS mended",
        )
    )
    substitution_expr = "if(mended < 10, core_number + unit * (mended - digit), NULL)"
    has_neighbour = f"unit < {10 ** (len(_CHECKSUM_WEIGHTS) - 1)}"
    transposition_expr = (
        f"if({has_neighbour}, core_number + 9 * unit * (digit - neighbour), NULL)"
    )
    candidates_expr = f"stack(2, 'DIGIT', {substitution_expr}, 'SWAP', {transposition_expr}) AS (slip, candidate)"
    return digits.selectExpr("core_number", candidates_expr)
