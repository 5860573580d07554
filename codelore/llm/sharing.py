"""Broadcast this library's objects to executors that do not have it installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that unpickles as its value. A plain broadcast pickles classes only by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value and its class via cloudpickle, as Spark ships closures."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
