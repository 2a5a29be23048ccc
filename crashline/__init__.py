"""Ingest, clean, publish and analyse traffic crash records with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle Python worker helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
