"""Operators that prepare a text corpus for training a language model.

A documents table has `doc_id` and `text` columns. Operators read only the columns they name, so
extra columns have no effect. Operators that annotate each row take `keep`, the input columns to
pass through; a result column replaces a passthrough column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
