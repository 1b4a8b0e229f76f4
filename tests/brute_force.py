"""Pure Python reference implementations shared by several tests."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from statistics import fmean

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def window_end(timestamp, minutes=1):
    return ((timestamp - _EPOCH) // timedelta(minutes=minutes) + 1) * minutes * 60_000


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def tradable_windows(ticks, minutes=1):
    """Group tradable ticks by (symbol, window end), with windows and ticks in event-time order."""
    tradable_ticks = (
        row
        for row in ticks
        if None not in (row["symbol"], row["tick_time"])
        and 0 < (row["price"] or 0) < math.inf
    )
    sorted_ticks = sorted(
        tradable_ticks, key=lambda row: (row["tick_time"], row["tick_id"])
    )
    return group_by(
        sorted_ticks, lambda row: (row["symbol"], window_end(row["tick_time"], minutes))
    )


def prices(ticks):
    return [row["price"] for row in ticks]


def relative_price_range(ticks):
    return (max(prices(ticks)) - min(prices(ticks))) / min(prices(ticks))


def trends_by_receipt(ticks):
    """Compute trend rows per symbol and arrival-time window. Expects ticks with finite prices."""
    return [
        (
            *key,
            fmean(prices(rows)),
            min(prices(rows)) == 0 or relative_price_range(rows) > 0.02,
        )
        for key, rows in group_by(
            ticks, lambda row: (row["symbol"], window_end(row["received_at"]))
        ).items()
    ]
