"""Suggested fixes for payments whose account is not on the whitelist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.text import digits, empty_to_null
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.rows import union_all
from clerkwork.operators.scratch import materialize, materialize_all
from clerkwork.plans.whitelist import checks
from clerkwork.plans.whitelist.checks import ACCOUNT_KEY, LISTED, UNLISTED
from clerkwork.plans.whitelist.lists import Index
from clerkwork.sources.tables import select_suppliers

_PAYEE_KEY = ["check_date", "nip"]


def suggest_remedies(items: DataFrame, index: Index, parties: DataFrame) -> DataFrame:
    """Return each unlisted item from ``with_readiness`` with the first applicable ``remedy``.

    - TAX_ID: the account is listed under the tax id in the supplier's master record.
    - ACCOUNT: other accounts ever paid under the same tax id (``alternatives``) are listed on the
      check date. The most frequently used one is suggested; ties go to the lowest account number.
    - NONE: neither applies.

    Alternatives are checked once per date and tax id rather than per item, and accounts that
    already have a verdict from the main check are not hashed again.
    """
    checkable_items = checks.filter_checkable_items(items)
    verdicts = materialize(
        checks.compute_account_verdicts(checkable_items, index).select(
            *ACCOUNT_KEY, "verdict"
        )
    )
    unlisted_accounts = verdicts.where(F.col("verdict") == UNLISTED)

    master_nips = select_suppliers(parties).select(
        "supplier_id", digits("association_no").alias("master_nip")
    )
    unlisted_items = lookup_join(
        checkable_items, unlisted_accounts, ACCOUNT_KEY, "semi", spread_by=["objid"]
    )
    unlisted_items = lookup_join(
        unlisted_items,
        master_nips,
        ["supplier_id"],
        spread_by=["objid"],
        outline=checkable_items,
    )
    account_usage = (
        items.dropna(subset=["nip", "account"]).groupBy("nip", "account").count()
    )
    unlisted_items, account_candidates = materialize_all(
        unlisted_items.select(
            "objid",
            *_PAYEE_KEY,
            empty_to_null("account").alias("account"),
            "master_nip",
        ),
        lookup_join(
            account_usage,
            unlisted_accounts.select(*_PAYEE_KEY).distinct(),
            ["nip"],
            spread_by=["account"],
        ),
    )

    nip_candidates = unlisted_items.selectExpr(
        "check_date", "master_nip AS nip", "account"
    ).dropna()
    candidates = union_all(
        [account_candidates.drop("count"), nip_candidates]
    ).distinct()
    new_verdicts = checks.compute_account_verdicts(
        materialize(candidates.join(verdicts, ACCOUNT_KEY, "anti")), index
    )
    listed_accounts = union_all([verdicts, new_verdicts]).where(
        F.col("verdict") == LISTED
    )
    listed_accounts = materialize(listed_accounts.select(*ACCOUNT_KEY))

    sort_key = F.struct(-F.col("count"), "account")
    alternatives = (
        account_candidates.join(listed_accounts, ACCOUNT_KEY)
        .groupBy(*_PAYEE_KEY)
        .agg(
            F.count("*").alias("alternatives"),
            F.min_by("account", sort_key).alias("best"),
        )
    )
    master_key = ["check_date", "master_nip", "account"]
    master_lookup = listed_accounts.toDF(*master_key).withColumn(
        "master_passes", F.lit(True)
    )
    joined = lookup_join(
        unlisted_items, alternatives, _PAYEE_KEY, "left", spread_by=["objid"]
    )
    joined = lookup_join(
        joined,
        master_lookup,
        master_key,
        "left",
        spread_by=["objid"],
        outline=unlisted_items,
    )
    return joined.selectExpr(
        "objid",
        "nip",
        "account",
        "nvl(alternatives, 0) AS alternatives",
        "CASE WHEN master_passes THEN 'TAX_ID' ELSE nvl2(best, 'ACCOUNT', 'NONE') END AS remedy",
        "if(master_passes, master_nip, nvl2(best, nip, NULL)) AS new_nip",
        "if(master_passes, account, best) AS new_account",
    )
