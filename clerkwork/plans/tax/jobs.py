"""Jobs that publish the tax number reports."""

from __future__ import annotations

from clerkwork.functions.tax_numbers import RULE_SETS
from clerkwork.plans.tax import validation
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables


def report_tax_numbers(tables: Tables, store: Store, rule_set: str = "report") -> None:
    """Report tax numbers that fail format or checksum validation in twelve countries.

    Overwrites ``report`` and ``rejects``. The latter holds the numbers that are empty after
    cleaning or have another country's prefix.
    """
    parties = tables["party_info"]
    rules = RULE_SETS[rule_set]
    rejects = validation.unchecked(parties).where(
        "reason IN ('NOTHING_LEFT', 'PREFIX_MISMATCH')"
    )
    store.publish(rejects=rejects, report=validation.report(parties, rules))


def report_national_tax_numbers(tables: Tables, store: Store, country: str) -> None:
    """Report invalid tax numbers for Poland (PL) or the United Kingdom (GB).

    Overwrites ``report``.
    """
    scope = validation.NATIONAL_REPORTS[country]
    store.publish(report=validation.build_national_report(tables["party_info"], scope))
