"""Analyses of the delay fact table beyond the hourly summaries."""
