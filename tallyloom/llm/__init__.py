"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Its task code is pickled by value, so executors
need NumPy, PyArrow and, for packing, ``tokenizers``, but don't need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
