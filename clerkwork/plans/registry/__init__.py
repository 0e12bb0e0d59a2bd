"""Backfill missing REGON and KRS numbers from the company registry."""
