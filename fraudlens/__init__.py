"""Fraud analytics for payments made from vehicles, built on Spark DataFrames."""

__version__ = "0.1.0"
