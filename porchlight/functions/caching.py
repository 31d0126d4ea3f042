"""Caching of column expressions per SparkContext."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder by its arguments. Columns are bound to one JVM, so a new context rebuilds them."""

    @lru_cache(typed=True)
    def build_for_context(
        _context: SparkContext, *args: object, **kwargs: object
    ) -> Column:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: object, **kwargs: object) -> Column:
        return build_for_context(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
