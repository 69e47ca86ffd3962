"""Prepare text for training language models: score, filter, deduplicate, format, archive and pack it.

Each operator takes DataFrames with the columns listed in its docstring, and :mod:`.queries` binds the operators to a
directory of tables. Spark handles partitioning and shuffling; NumPy and Arrow process one bounded batch at a time.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
