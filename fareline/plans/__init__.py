"""Logical plans of the warehouse, reports, checks and models.

Functions here take and return DataFrames; the jobs in ``fareline.jobs``
bind them to a source folder.
"""
