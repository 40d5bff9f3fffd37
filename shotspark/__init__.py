"""Basketball shot and player analytics as Spark jobs.

``functions`` contains column expressions, ``operators`` schema-agnostic DataFrame operators, and
``sources`` readers and writers. ``plans`` and ``streaming`` compose them into batch and
streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run in Python workers are serialized with their
# tasks and the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
