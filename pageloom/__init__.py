"""Turn web pages into structured, enriched and governed tables on Apache Spark.

``functions`` builds expressions, ``operators`` transforms DataFrames, ``sources`` handles I/O and
external services, ``streaming`` updates tables incrementally, and ``plans`` composes them into jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
