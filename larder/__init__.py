"""Demand forecasts and dish recommendations for a food-ordering platform, as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with each task and executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
