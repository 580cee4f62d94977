"""Batch jobs that load, build and publish warehouse tables."""
