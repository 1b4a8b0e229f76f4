"""Number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, regexp_replace, when

from tapewise.functions.prices import is_finite

# Within this magnitude range, every JVM casts a double to its shortest string. Outside it, Java 17 may add digits.
_SHORTEST_CAST_RANGE = (1e-3, 1e15)
_MAX_FRACTION_DIGITS = 16


def format_shortest_double(value: Column) -> Column:
    """Format a double as the shortest string that round-trips, such as ``42.0``, ``1.5E7``, ``2.0E-4`` or ``NaN``."""
    cast_text = value.cast("string")
    candidates = (
        format_string(f"%.{digits}E", value)
        for digits in range(1, _MAX_FRACTION_DIGITS + 1)
    )
    shortest_exact = coalesce(
        *(when(text.cast("double") == value, text) for text in candidates), cast_text
    )
    can_use_cast = (
        F.abs(value).between(*_SHORTEST_CAST_RANGE) | (value == 0) | ~is_finite(value)
    )
    return when(can_use_cast, cast_text).otherwise(
        regexp_replace(shortest_exact, r"E\+?(-?)0?", "E$1")
    )
