"""Chart tracking and rank regression on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so executors need only
# PySpark's own dependencies and not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
