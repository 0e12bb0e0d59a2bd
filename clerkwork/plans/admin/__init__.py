"""Administration of ERP installations: artifacts, roles, enumerations and tax configuration."""
