"""Rebuild, validate and publish the two curated tables."""
