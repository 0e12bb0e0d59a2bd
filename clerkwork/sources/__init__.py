"""Readers for the input tables and files, all with explicit schemas."""
