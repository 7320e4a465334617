"""vectorframe: vector feature preparation, clustering and classification on Spark.

The library is a set of plain functions from DataFrames to DataFrames (the
``operators`` package), column expressions (``functions``), readers and
writers (``sources``), whole jobs over named tables (``plans``) and their
continuous variants (``streaming``).  The caller owns the SparkSession.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (Arrow batch kernels)
# are shipped by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
