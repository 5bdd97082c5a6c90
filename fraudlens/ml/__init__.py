"""Data splitting, preprocessing, training, scoring and evaluation for fraud models.

Rows stay on the executors. Only statistics, category levels and gradients are collected.
"""
