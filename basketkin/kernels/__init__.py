"""NumPy kernels that run on bounded batches inside Spark tasks.

Kernels are pickled by value, so executors need NumPy and PyArrow but not this package.
Modules in this subpackage must therefore not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
