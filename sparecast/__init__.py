"""Spare-parts demand planning on Apache Spark.

Segments each dealer's parts, turns orders into demand series, selects and backtests forecasting
models and reports their accuracy, for every dealer of a network in one distributed job.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers used in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
