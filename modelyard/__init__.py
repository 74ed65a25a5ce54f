"""Catalogue business intelligence models on Spark, then design and load a data warehouse from them."""

import sys

from pyspark import cloudpickle

from modelyard.rules import Rules
from modelyard.run import Run

# Pickle the few helpers that run in Python workers by value, so this package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Rules", "Run"]
