"""Tests for the railclock package."""
