"""Generic distributed operators with no ERP-specific logic."""
