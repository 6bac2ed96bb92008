"""The few numeric routines that run inside tasks, each on one bounded batch of rows.

They travel with the functions that call them, so executors need NumPy and PyArrow but no copy
of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
