"""Compose operators into named models."""
