"""Processing of the central bank's exchange rate tables."""
