"""Payment item normalization, supplier checks and conversion to the home currency."""
