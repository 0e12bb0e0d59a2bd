"""Transformation of a raw ERP extract into the input tables for downstream jobs."""
