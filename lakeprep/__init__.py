"""Delivered delimited text to analysis-ready lake tables, on Spark.

Functions that run inside Python workers (pandas UDFs, grouped and
partition-wise pandas functions) are shipped with each job, so executors
need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
