"""Compare language models on intent classification with Spark.

``operators`` contains the DataFrame transformations, ``sources`` the readers and writers, ``plans``
the batch jobs, and ``streaming`` their streaming equivalents. ``analysis`` and ``learning`` analyze
stored results, and ``queries`` runs any of them on a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

from intentscope.config import Experiment, ModelList, Route, Taxonomy

__all__ = ["Experiment", "ModelList", "Route", "Taxonomy"]

# Pickle the few functions that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
