"""A small, fully synthetic market dataset with many edge cases.

Timestamps fall on a ten-second grid with microsecond jitter, so ticks tie and hit window, session gap and allowed
delay boundaries. The data is skewed: one symbol has a third of all rows, and one tick is duplicated hundreds of
times. Many payloads are deliberately corrupted.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

from tests.helpers import at, end_ms, write_tables

BATCH_BYTES = 60_000

_SPAN_SECONDS = 3 * 3600
_PEERS = ["P0", "P1", "P2", "P3", "P4", "FLAT"]
_EDGE_CASE_SYMBOLS = [
    "",
    " HOT",
    "hot",
    "null",
    "a,b",
    'q"\\',
    "two\nlines%0A\r",
    "', averagePrice=1",
    "Ａ",
    "\U0001f4c8",
]
_EDGE_CASE_PRICES = [
    None,
    0.0,
    -3.0,
    math.nan,
    math.inf,
    -math.inf,
    1.0,
    1.02,
    50.0,
    51.0,
    2e-4,
    1.5e7,
]
_LAGS = [0] * 12 + [1, 10, 30, 60, -60, 61, 120, 600, -600, 610, 3600, 86_400, -86_400]
_EDGE_CASE_TOKENS = [
    "null",
    "true",
    "false",
    '"true"',
    '" 12.5 "',
    '"NaN"',
    '"Infinity"',
    '"1d"',
    "[1]",
    '{"a":1,"a":2}',
    "12",
]
_EDGE_CASE_TIMESTAMPS = [
    "2025-02-30T00:00:00Z",
    "2025-02-12T05:45+05:45",
    "2025-02-12T00:00:00",
    "2025-02-12T01:00:00+01:00[A/B]",
]


def write(data_dir):
    rng = random.Random(7)
    ticks = _generate_ticks(rng)
    return write_tables(
        data_dir,
        files=6,
        feed_ticks=ticks,
        tick_messages=list(_generate_tick_messages(rng, ticks)),
        trend_messages=list(_generate_trend_messages(rng)),
        tick_returns=_generate_returns(rng),
        instruments=[
            ("HOT", 100.0, None),
            *((symbol, 100.0, 1) for symbol in _PEERS),
            ("IDLE", 5.0, 1),
            ("", 0.0, 2),
            ("hot", math.nan, 2),
            ("a,b", -4.0, 2),
        ],
    )


def _generate_ticks(rng):
    market_drift = [0.0]
    for _ in range(_SPAN_SECONDS // 60):
        market_drift.append(market_drift[-1] + rng.gauss(0, 0.006))
    ticks = []
    for tick_id in rng.sample(range(-(2**61), 2**61), 3600):
        symbol = rng.choice(
            rng.choices([["HOT"], _PEERS, [*_EDGE_CASE_SYMBOLS, None]], [4, 6, 2])[0]
        )
        second = rng.randrange(0, _SPAN_SECONDS, 10)
        received_at = at(second) + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        tick_time = received_at - timedelta(
            seconds=rng.choice(_LAGS), microseconds=rng.choice([0, 0, 0, 1])
        )
        drift = (
            -market_drift[second // 60]
            if symbol == "P4"
            else market_drift[second // 60]
        )
        price = (
            100.0
            if symbol == "FLAT"
            else round(100 * math.exp(drift + rng.gauss(0, 0.004)), 1)
        )
        if symbol not in _PEERS and rng.random() < 0.15:
            price = rng.choice(_EDGE_CASE_PRICES)
        if rng.random() < 0.02:
            tick_time = rng.choice(
                [None, datetime(1970, 1, 1, tzinfo=timezone.utc), at(-2e9)]
            )
        volume = rng.choice([100, 200, 300] * 8 + [None, 0, -5, 2**31 - 1])
        ticks.append((tick_id, symbol, price, volume, tick_time, received_at))
        if rng.random() < 0.05:
            ticks.append(
                (
                    tick_id + 1,
                    *ticks[-1][1:5],
                    received_at + timedelta(seconds=rng.choice([0, 40, 590])),
                )
            )
    ticks += rng.sample(ticks, 100) + [(1, "HOT", 90.0, 7, at(4000), at(4001))] * 400
    rng.shuffle(ticks)
    return ticks


def _generate_tick_messages(rng, ticks):
    offset = 2**33
    for _, symbol, price, volume, tick_time, received_at in ticks:
        tokens = {
            "symbol": json.dumps(symbol, ensure_ascii=rng.random() < 0.5),
            "price": json.dumps(
                price if price is None or math.isfinite(price) else json.dumps(price)
            ),
            "volume": json.dumps(volume),
            "timestamp": json.dumps(tick_time and tick_time.isoformat()),
        }
        if rng.random() < 0.05:
            tokens["timestamp"] = json.dumps(rng.choice(_EDGE_CASE_TIMESTAMPS))
        offset += rng.choice([1] * 20 + [2, 1000])
        key = (
            symbol
            if rng.random() < 0.9
            else rng.choice([None, "", f"RARE{rng.randrange(50)}"])
        )
        yield rng.choice([0] * 8 + [1, 7]), offset, key, _corrupt_payload(
            rng, tokens
        ), received_at


def _generate_trend_messages(rng):
    for offset in range(6000):
        tokens = {
            "symbol": json.dumps(rng.choice(["HOT", *_PEERS, *_EDGE_CASE_SYMBOLS[:3]])),
            "averagePrice": rng.choice(
                [repr(rng.gauss(100, 0.2)), repr(rng.gauss(100, 5)), "100", '"NaN"']
            ),
            "isVolatilityAnomaly": rng.choice(["true", "false", "false"]),
            "windowEndTimestamp": str(end_ms(rng.randrange(-90, 90)))
            + rng.choice([""] * 30 + [".0", "0" * 9]),
        }
        yield offset % 2, offset // 2 + offset // 500, _corrupt_payload(
            rng, tokens
        ), at(rng.randrange(5))


def _corrupt_payload(rng, tokens):
    if rng.random() < 0.1:
        tokens[rng.choice(list(tokens))] = rng.choice(_EDGE_CASE_TOKENS)
    payload = (
        "{" + ",".join(f'"{name}":{token}' for name, token in tokens.items()) + "}"
    ).encode()
    if rng.random() < 0.85:
        return payload
    return rng.choice(
        [
            None,
            b"",
            payload[: rng.randrange(len(payload))],
            b"[" + payload + b"]",
            b" \n" + payload + b" tail",
            payload[:-1] + b",}",
            payload[:-1] + b',"symbol":"LAST","extra":[{"price":1}]}',
            payload.replace(b'"symbol"', b'"Symbol"'),
            payload.replace(b'"symbol":"', b'"symbol":"\xff\xe2\x82'),
        ]
    )


def _generate_returns(rng):
    edge_case_returns = [None, math.nan, math.inf, 0.0, -1.25]
    returns = [
        (
            symbol,
            seq,
            (
                rng.choice(edge_case_returns)
                if rng.random() < 0.02
                else rng.gauss(0, 0.01)
            ),
        )
        for symbol, num_steps in [
            ("HOT", 600),
            ("P0", 200),
            ("P1", 200),
            ("", 20),
            ("hot", 20),
            ("a,b", 20),
            ("NONE", 50),
        ]
        for seq in rng.sample(range(-1000, 1000, 2), num_steps)
    ]
    return [*returns, *rng.sample(returns, 50), ("P1", 1, -1.0)]
