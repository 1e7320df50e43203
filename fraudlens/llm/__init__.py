"""Corpus preparation for language model training: cleaning, deduplication, mixing and encoding.

Each module provides one DataFrame transformation; ``queries`` runs them on a data directory.
Other columns are passed through, and an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
