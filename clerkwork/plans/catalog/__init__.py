"""Detect and clean invisible characters in sales catalog descriptions."""
