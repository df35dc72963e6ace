"""Operators that prepare text corpora for language-model training, and their ready queries."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
