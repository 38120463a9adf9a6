"""Operators that turn a table of documents into training data for language models.

Each module contains one operator, which takes and returns DataFrames, and the query that applies it to a study's
``documents`` table. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task functions by value so this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
