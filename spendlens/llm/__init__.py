"""Operators that turn a corpus of raw documents into training data for language models.

Each operator takes a DataFrame with a bigint ``doc_id`` and a string ``text``. Operators that
return a report ignore all other columns, and those that return documents pass them through,
regardless of name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
