"""A PySpark data lake of market quotes, with bronze, silver and gold layers and analytics."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their tasks.
# Executors need numpy, pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
