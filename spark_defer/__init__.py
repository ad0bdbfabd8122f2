"""spark_defer: scheduled re-emission of keyed JSON records on Apache Spark.

Every valid record is emitted twice: once on arrival, marked, under its own
key; and once more under a content fingerprint when it is a configured delay
old, measured from its own timestamp. Overdue records are released straight
away, never dropped. The same operators run on batch DataFrames (history,
backfills, reports) and on Structured Streaming (replayed or live).
"""

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions and stateful processors to Python workers by
# value, so executors need not have the package installed.
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = []
