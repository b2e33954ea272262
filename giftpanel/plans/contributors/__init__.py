"""Contributor analytics: top contributors, giving patterns, record linkage and recipient overlap."""
