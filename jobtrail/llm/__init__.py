"""Operators that prepare a text corpus for training a language model.

Each module implements one operator as a DataFrame transformation, and ``jobs`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
