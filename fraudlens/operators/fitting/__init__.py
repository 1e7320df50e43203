"""Iterative training algorithms that make many passes over the full dataset.

Spark partitions the rows and caches them as NumPy blocks. Each pass is one job, in which every task returns
fixed-size partial sums. The results are standard MLlib models, which can be saved and scored without Python.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
