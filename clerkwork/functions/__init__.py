"""Reusable column expressions for the row-level logic in ``clerkwork.plans``."""
