"""Reuse expensive objects, such as tokenizers and their caches, across the tasks of a Python worker."""

from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Helper = TypeVar("Helper")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Helper]
) -> Callable[[], Helper]:
    """Return a getter for use in tasks that calls ``factory`` once per worker and caches the result.

    ``factory`` is broadcast along with everything it references, so its closure must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Helper:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


class BoundedCache(dict):
    """Memoizes a function, skipping keys longer than ``longest_key``.

    When full, evicts the newer half of its entries, since keys first seen later tend to be rarer.
    """

    def __init__(
        self, compute: Callable, capacity: int = 2**20, longest_key: int | None = 48
    ) -> None:
        super().__init__()
        self.compute = compute
        self.capacity = capacity
        self.longest_key = longest_key

    def __missing__(self, key: Hashable) -> object:
        value = self.compute(key)
        if len(self) >= self.capacity:
            while len(self) > self.capacity // 2:
                self.popitem()
        if self.longest_key is None or len(key) <= self.longest_key:
            self[key] = value
        return value
