"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, an operator
returns one row per input row, with its output columns added. Output columns overwrite input
columns of the same name; all other input columns are preserved, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
