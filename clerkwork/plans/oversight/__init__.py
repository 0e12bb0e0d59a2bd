"""Cross-domain reports and nightly orchestration of the daily jobs."""
