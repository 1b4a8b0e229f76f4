"""General helpers for building expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, greatest, isnull, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body references it repeatedly.

    Spark's common subexpression elimination does not apply inside conditional branches.
    """
    return transform(array(value), lambda x: body(x))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct column from named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def any_null(cols: Iterable[Column | str]) -> Column:
    """Return whether any of the columns is null. Requires at least two columns."""
    return greatest(*map(isnull, cols))
