"""NumPy kernels that process one tile of bounded size. Spark partitions and shuffles tiles and merges the results."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so they ship with each task and executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
