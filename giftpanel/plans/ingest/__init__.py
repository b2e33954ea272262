"""Ingest downloads and CSV extracts into raw tables and track rejected data."""
