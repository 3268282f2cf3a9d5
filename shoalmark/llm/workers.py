"""Broadcast objects that are sent to each Python worker once and cached there."""

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class CachedBroadcast(Generic[Value]):
    """A broadcast of an object from this package, which executors can deserialise without the package installed.

    The object must be bounded in size. Each worker reuses it across tasks, along with any state it has cached.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        """The process-local copy of the object, deserialised on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]
