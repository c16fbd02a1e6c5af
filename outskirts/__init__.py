"""Distance-based outliers, k-center clustering and frequent items on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value so that executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
