"""Prepare text corpora for language model training.

Operators take DataFrames with at least ``doc_id`` and ``text``. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
