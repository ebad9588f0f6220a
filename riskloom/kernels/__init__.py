"""NumPy kernels that run inside Spark tasks, each on a bounded chunk of a table.

They are pickled by value and shipped to the executors with the task, so the package only needs to be
installed where the job is submitted.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
