"""Validation of customer and supplier tax numbers."""
