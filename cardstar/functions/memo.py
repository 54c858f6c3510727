"""Reuse of column expressions within a Spark application.

Building a column expression costs one round trip to the JVM per function call, and
the operators here build the same expressions (parsing, change tests, window
orderings) for every query. Unresolved expressions do not depend on the frame they
are used on, so a builder whose arguments are plain names can be built once per
application and reused.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark import SparkContext


def per_application(builder: Callable) -> Callable:
    """Memoise ``builder`` by its (hashable) arguments within the running application."""
    cache: dict = {}

    @wraps(builder)
    def wrapper(*args):
        key = (SparkContext.getOrCreate().applicationId, args)
        if key not in cache:
            cache[key] = builder(*args)
        return cache[key]

    return wrapper
