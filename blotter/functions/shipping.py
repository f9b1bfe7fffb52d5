"""Serialisation helpers for shipping task code to executors."""

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose class is defined in a module registered for pickling by value.

    A plain Spark broadcast would pickle the class by reference.
    """
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
