"""Spark jobs that turn a register of political contributions into validated tables and reports.

``giftpanel.jobs`` lists all runnable jobs; the README explains how the packages fit together.
"""
