"""Batch jobs that compose operators and write the resulting tables, files and models.

Every job can be rerun after a failure without losing or duplicating rows.
"""
