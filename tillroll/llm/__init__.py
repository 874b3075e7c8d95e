"""Preparing text and web pages as training data: cleaning, deduplicating, encoding, sharding."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
