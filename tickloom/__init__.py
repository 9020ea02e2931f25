"""Market-data analytics on Spark: ticks, candles, price patterns, signals, orders and ledgers."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
