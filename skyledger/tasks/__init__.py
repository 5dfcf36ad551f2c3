"""The few Python functions that run inside Spark tasks, all of which perform I/O.

They are pickled by value and import nothing from this package, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
