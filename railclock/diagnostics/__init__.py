"""Diagnostic reports for missing, duplicate or stale rows."""
