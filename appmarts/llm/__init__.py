"""Operators that prepare a text corpus for training language models.

Each module defines one operator as a DataFrame transformation, followed by a job that applies it to
a directory of tables. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
