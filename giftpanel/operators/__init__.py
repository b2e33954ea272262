"""Reusable DataFrame operators. All are independent of the contributions data model and tolerate key skew."""
