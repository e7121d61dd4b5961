"""Operators that turn a corpus of documents into training data for a language model.

Each operator takes a DataFrame and returns its rows with result columns added. Input columns pass
through unchanged, unless a result column with the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
