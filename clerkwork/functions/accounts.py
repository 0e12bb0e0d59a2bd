"""Column expressions for Polish bank account numbers, account masks and tax whitelist hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clerkwork.functions.text import (
    ColumnOrName,
    digits,
    trim_whitespace,
    full_match_or_null,
)

ACCOUNT_LENGTH = 26
_BANK_START, _BANK_LENGTH = 3, 8


def parse_account_number(col: ColumnOrName) -> Column:
    """Extract the digits of a raw account number, or return null unless there are exactly 26."""
    return full_match_or_null(digits(col), f"[0-9]{{{ACCOUNT_LENGTH}}}")


def parse_account_mask(col: ColumnOrName) -> Column:
    """Return the trimmed mask, or null if invalid. Y keeps the account's digit and X hides it."""
    return full_match_or_null(trim_whitespace(col), f"[0-9XY]{{{ACCOUNT_LENGTH}}}")


def masked_account(account: ColumnOrName, mask: ColumnOrName) -> Column:
    characters = F.zip_with(
        F.split(mask, ""),
        F.split(account, ""),
        lambda mask_char, digit: F.when(mask_char == "Y", digit).otherwise(mask_char),
    )
    return F.array_join(characters, "")


def _pack_bank_digits(col: ColumnOrName, characters: str, hex_digits: str) -> Column:
    bank_digits = F.substring(col, _BANK_START, _BANK_LENGTH)
    return F.conv(F.translate(bank_digits, characters, hex_digits), 16, 10).cast("long")


def bank_code(account_or_mask: ColumnOrName) -> Column:
    """Pack the bank digits into a long, four bits per digit, treating a mask's X and Y as zero."""
    return _pack_bank_digits(account_or_mask, "XY", "00")


def bank_bitmask(mask: ColumnOrName) -> Column:
    """Return a bitmask selecting the bank digits that the account mask fixes.

    An account's bank matches when ``bank_code(account) & bank_bitmask(mask) == bank_code(mask)``.
    """
    return _pack_bank_digits(mask, "0123456789XY", "FFFFFFFFFF00")


def whitelist_hash(
    day: Column, tax_id: Column, account: Column, rounds: Column
) -> Column:
    """Hash yyyyMMdd + tax ID + account with ``rounds`` iterations of SHA-512, chaining hex digests."""
    payload = F.concat(F.date_format(day, "yyyyMMdd"), tax_id, account)
    return F.aggregate(
        F.sequence(F.lit(1), rounds), payload, lambda digest, _: F.sha2(digest, 512)
    )
