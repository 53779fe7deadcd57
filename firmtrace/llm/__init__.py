"""Operators that prepare text corpora for training language models.

Each module holds one operator over Spark DataFrames; ``jobs`` applies them to
a folder of tables.  Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them: executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
