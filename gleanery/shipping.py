"""Serialization helpers for shipping Python code to executors that do not have this package installed."""

import pickle
import sys
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's or package's functions and classes by value, so they ship with the tasks that use them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size with its class definitions, which Spark otherwise pickles by reference."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
