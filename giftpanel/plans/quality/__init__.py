"""Detect data quality issues and measure their impact."""
