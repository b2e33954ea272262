"""Maintain and validate the province and town population series."""
