"""Duplicate detection and customs numbers for customers and suppliers."""
