"""Helpers for Python code that runs inside Spark tasks."""

import pickle
from collections.abc import Iterable, Iterator, Sized

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even where its class cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def batch_by_length[T: Sized](
    items: Iterable[T], target_length: int
) -> Iterator[list[T]]:
    """Batch consecutive items, ending each batch once its total length reaches ``target_length``."""
    batch, batch_length = [], 0
    for item in items:
        batch.append(item)
        batch_length += len(item)
        if batch_length >= target_length:
            yield batch
            batch, batch_length = [], 0
    if batch:
        yield batch
