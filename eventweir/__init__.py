"""Load JSON event messages into typed tables with schema evolution, using Spark.

``plans.ingestion`` defines a load, ``streaming.ingestion`` runs one per micro-batch, and ``queries`` provides
built-in jobs and reports. Run ``python -m eventweir --help`` for command-line usage.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
