"""Data quality checks, schema enforcement and source freshness."""
