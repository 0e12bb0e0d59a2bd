"""Connectors for external systems: sensors, the company registry and the ERP API.

Requests run on the executors. Each job takes its transport as an argument and persists the
responses before any downstream step reads them, so recomputation never repeats a request.
"""
