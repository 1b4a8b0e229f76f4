"""Predefined jobs over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that write topics or tables use a scratch directory under ``spark.checkpoint.dir`` and return the written
data. To customize destinations or parameters, call the underlying operator or streaming job directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapewise.queries import (
    alerts,
    audits,
    feed_streams,
    market,
    messages,
    prices,
    topics,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (
            topics,
            feed_streams,
            messages,
            trends,
            alerts,
            prices,
            market,
            audits,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
