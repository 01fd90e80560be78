"""Text preparation for language model training: cleaning, deduplication, mixing, search and encoding.

Operators that annotate a DataFrame preserve all input rows and columns; an output column
overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
