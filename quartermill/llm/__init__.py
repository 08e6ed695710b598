"""Operators that prepare a text corpus for training a language model.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
ignores all other columns, regardless of their names. Invalid UTF-8 bytes are decoded as U+FFFD.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
