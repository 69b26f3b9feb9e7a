"""Spark jobs for large collections of resting-state brain-imaging time series.

Grouped pandas functions of this package run in Python workers on the executors. The package is
registered with Spark's pickler by value, so those functions travel with each task and executors
need no installed copy of it.
"""

from pyspark import cloudpickle

import boldframe as _package

cloudpickle.register_pickle_by_value(_package)
