"""Spark back-office jobs for a group of companies that use an ERP system."""

from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables

__all__ = ["Store", "Tables"]
