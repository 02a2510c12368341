"""Column expressions and NumPy routines that process one tile of data within a task."""

import sys

from pyspark import cloudpickle

# Pickle these functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
