"""Analyst reports on contributions by party, district, province and time period."""
