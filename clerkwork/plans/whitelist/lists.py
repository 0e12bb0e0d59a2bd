"""Parse the daily whitelist JSON documents into tables of hashes, masks and days."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.accounts import parse_account_mask
from clerkwork.functions.documents import parse_json_strict
from clerkwork.functions.text import blank_to_null, integer, trim_whitespace
from clerkwork.operators.rows import with_columns_once, union_all
from clerkwork.operators.scratch import materialize
from clerkwork.operators.sequences import OrderedGroups, running_count
from clerkwork.sources.schemas import (
    ACTIVE_HASHES,
    EXEMPT_HASHES,
    HASH_ROUNDS,
    HEADER,
    LIST_DOCUMENT,
    MASK_ARRAYS,
    STATED_DATE,
)

HASH_KEY = ("entry_hash", "list_date")


@dataclass(frozen=True)
class Index:
    hashes: DataFrame
    """(list_date, entry_hash, active, exempt), one row per day and hash."""
    masks: DataFrame
    """(list_date, mask, mask_ord), where ``mask_ord`` sorts in the published order."""
    documents: DataFrame
    """Document metadata, as returned by ``extract_document_metadata``."""

    @property
    def days(self) -> DataFrame:
        """(list_date, rounds), one row per day that has hashes."""
        rounds = F.greatest(F.max("rounds"), F.lit(1)).alias("rounds")
        days = self.documents.groupBy("list_date").agg(
            rounds, F.bool_or("has_hashes").alias("any")
        )
        return days.where("any").drop("any")

    @property
    def quarantine(self) -> DataFrame:
        return self.documents.where("NOT readable").select(
            "file_id", "list_date", "body"
        )

    @property
    def misdated(self) -> DataFrame:
        """Documents whose stated date differs from ``list_date``. No payment can match them."""
        return self.documents.where(misdated()).select(
            "file_id", "list_date", "stated_date"
        )


def misdated() -> Column:
    return blank_to_null("stated_date") != F.date_format("list_date", "yyyyMMdd")


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse each document's header fields and arrays, keeping ``body`` only if parsing fails."""
    document = F.col("document")
    active = document[ACTIVE_HASHES]
    exempt = document[EXEMPT_HASHES]
    masks = F.array(*(document[name] for name in MASK_ARRAYS))
    return with_columns_once(
        files, document=parse_json_strict("body", LIST_DOCUMENT)
    ).select(
        "file_id",
        "list_date",
        document.isNotNull().alias("readable"),
        F.when(document.isNull(), F.col("body")).alias("body"),
        integer(trim_whitespace(document[HEADER][HASH_ROUNDS])).alias("rounds"),
        document[HEADER][STATED_DATE].alias("stated_date"),
        active.alias("active"),
        exempt.alias("exempt"),
        F.flatten(F.array_compact(masks)).alias("masks"),
        (_has_nonblank_entry(active) | _has_nonblank_entry(exempt)).alias("has_hashes"),
    )


def _has_nonblank_entry(array_col: Column) -> Column:
    return F.exists(array_col, lambda entry: trim_whitespace(entry) != "").eqNullSafe(
        True
    )


def extract_document_metadata(documents: DataFrame) -> DataFrame:
    """Drop the array columns from parsed documents and deduplicate the rows."""
    return documents.drop("active", "exempt", "masks").distinct()


def extract_listed_hashes(documents: DataFrame) -> DataFrame:
    return (
        documents.selectExpr(
            "*", "stack(2, true, active, false, exempt) AS (is_active, all)"
        )
        .select("list_date", "is_active", F.explode("all").alias("entry"))
        .withColumn("entry_hash", trim_whitespace("entry"))
        .where("entry_hash <> ''")
        .groupBy(*HASH_KEY)
        .agg(
            F.expr("bool_or(is_active) AS active"),
            F.expr("bool_or(NOT is_active) AS exempt"),
        )
    )


def extract_distinct_masks(documents: DataFrame) -> DataFrame:
    """Return each day's distinct valid masks, with their first position as ``mask_ord``."""
    return (
        documents.select(
            "list_date", "file_id", F.posexplode("masks").alias("position", "entry")
        )
        .withColumn("mask", parse_account_mask("entry"))
        .where("mask IS NOT NULL")
        .groupBy("list_date", "mask")
        .agg(F.min(F.struct("file_id", "position")).alias("mask_ord"))
    )


def numbered_masks(documents: DataFrame) -> DataFrame:
    """Return each day's distinct valid masks, numbered from 1 in order of first occurrence."""
    masks = OrderedGroups.of(
        materialize(extract_distinct_masks(documents)), ["list_date"], ["mask_ord"]
    )
    numbered = masks.scan(number=running_count()).rows
    return numbered.selectExpr("list_date", "mask", "int(number) AS mask_ord")


def entries(index: Index) -> DataFrame:
    """Return all hashes and masks with their entry kind and the day's round count and stated date."""
    kinds = F.array_compact(
        F.expr("array(if(active, 'ACTIVE', NULL), if(exempt, 'EXEMPT', NULL))")
    )
    hashes = index.hashes.select(
        "list_date",
        F.explode(kinds).alias("entry_kind"),
        F.col("entry_hash").alias("entry_text"),
    )
    masks = index.masks.selectExpr(
        "*", "'MASK' AS entry_kind", "mask AS entry_text"
    ).drop("mask")
    daily_metadata = index.documents.groupBy("list_date").agg(
        F.greatest(F.max("rounds"), F.lit(1)).alias("rounds"),
        F.min("stated_date").alias("stated_date"),
    )
    return union_all([hashes, masks]).join(F.broadcast(daily_metadata), "list_date")


def day_audit(index: Index, items: DataFrame) -> DataFrame:
    """Return counts and the most severe ``finding`` for each day with a whitelist or payments."""
    count_dfs = [
        index.documents.groupBy("list_date").agg(
            F.count("*").alias("documents"),
            F.count_if(~F.col("readable")).alias("unreadable"),
            F.count_if(F.col("readable") & blank_to_null("stated_date").isNull()).alias(
                "undated"
            ),
            F.count_if(misdated()).alias("misdated"),
            F.count_distinct(F.when(F.col("rounds") > 0, F.col("rounds"))).alias(
                "round_values"
            ),
        )
    ]
    payments = items.selectExpr("check_date AS list_date")
    for name, df in {
        "hashes": index.hashes,
        "masks": index.masks,
        "payments": payments,
    }.items():
        count_dfs.append(df.groupBy("list_date").agg(F.count("*").alias(name)))
    all_counts = union_all(count_dfs).fillna(0)
    finding = """CASE WHEN documents = 0 THEN 'MISSING'
                      WHEN hashes = 0 THEN 'EMPTY'
                      WHEN misdated > 0 THEN 'WRONG_DATE'
                      WHEN round_values > 1 THEN 'MIXED_ROUNDS'
                      WHEN unreadable > 0 THEN 'DAMAGED'
                      ELSE 'OK' END"""
    sums = (F.sum(name).alias(name) for name in all_counts.columns[1:])
    return (
        all_counts.groupBy("list_date")
        .agg(*sums)
        .withColumn("finding", F.expr(finding))
    )
