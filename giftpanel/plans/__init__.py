"""Batch jobs, grouped by subject area.

Each module exposes its logic as DataFrame transformations, and each job as a function of
``(spark, data_dir)`` that reads the inputs and applies those transformations. Jobs that write also take a
``project_dir`` for their output tables.
"""
