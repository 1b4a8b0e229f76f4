"""Price validation, volatility and anomaly detection expressions."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, nanvl, when

# A window is anomalous when its price range exceeds this fraction of its lowest price.
ANOMALY_THRESHOLD = 0.02

_LARGEST_DOUBLE = sys.float_info.max
_SMALLEST_POSITIVE_DOUBLE = math.ulp(0.0)


def is_finite(value: Column) -> Column:
    """False for NaN, which Spark sorts above infinity, and for both infinities; null for null."""
    return (value > -math.inf) & (value < math.inf)


def is_valid_price(price: Column) -> Column:
    """Return whether the price is finite and positive."""
    return (price > 0) & (price < math.inf)


def volatility(low: Column, high: Column) -> Column:
    """Compute the relative price range ``(high - low) / low``, defined for any low and high.

    Returns infinity if the low is zero or all prices are infinite. Returns -1 if both inputs are null, as in a
    window of NaN prices. Do not rearrange the formula: floating-point rounding determines the outcome for
    borderline windows such as 1.00 to 1.02.
    """
    low = least(low, lit(_LARGEST_DOUBLE))
    high = greatest(high, lit(_SMALLEST_POSITIVE_DOUBLE))
    return when(low == 0, math.inf).otherwise((high - low) / low)


def is_anomalous(
    low: Column, high: Column, threshold: float = ANOMALY_THRESHOLD
) -> Column:
    """Return whether the volatility between ``low`` and ``high`` is strictly above the threshold. Never null."""
    return nanvl(volatility(low, high), lit(-math.inf)) > threshold
