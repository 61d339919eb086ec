"""Sales reports, profit models and customer segments from retail order lines, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run inside tasks by value, so this package does not have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
