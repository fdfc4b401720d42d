"""NumPy and Arrow kernels that run on bounded-size batches inside Spark tasks.

Kernels are pickled by value with the task, so they may import other kernels but no other modules
from this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
