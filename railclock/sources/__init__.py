"""Readers for the raw tables, delivered timetable files and captured feed snapshots."""
