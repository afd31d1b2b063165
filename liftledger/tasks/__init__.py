"""Small Python helpers that run inside Spark tasks, on inputs that Spark has bounded in size.

They are pickled by value with the task, so executors do not need this library installed. For that
reason they must not import from the rest of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
