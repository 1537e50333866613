"""Operators that prepare a text corpus for language model training.

They take DataFrames with an integer `doc_id` and a string `text`. Operators that add columns
overwrite any with the same name and preserve the rest; other operators read only the columns they
specify.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
