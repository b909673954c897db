"""Keyed logs, change streams and tables on Spark: enrichment, joins, windows and panes."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize the few helpers that run in Python workers with their tasks, so the package does not
# have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
