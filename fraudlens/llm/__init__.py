"""Operators that prepare text corpora, conversations and embeddings for training language models.

Nothing else in the library imports this package. Its operators take and return DataFrames. Unless
documented otherwise, they pass extra columns through and overwrite any named like an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
