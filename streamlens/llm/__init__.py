"""Operators for preparing text corpora: near-copy joins, sharding, tokenizing, mixing, filtering, search.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to a
folder of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers by value, so that jobs run where the
# package isn't installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
