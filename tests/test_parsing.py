"""Tests for raw payload parsing. All payloads are synthetic, and many are deliberately corrupted."""

import json
import math
import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

from tapewise.operators.audits import detect_schema_drift
from tapewise.operators.parsing import (
    parse_tick_messages,
    parse_trend_messages,
    payload_times,
)
from tests.helpers import assert_rows, make_dataframe, make_message

TICK_FIELDS = {
    "symbol": '"AAPL"',
    "price": "150.25",
    "volume": "100",
    "timestamp": '"2024-01-01T00:00:05Z"',
}
TREND_FIELDS = {
    "symbol": '"AAPL"',
    "averagePrice": "1.5",
    "isVolatilityAnomaly": "false",
    "windowEndTimestamp": "60000",
}
TICK_TIMESTAMP = datetime(2024, 1, 1, 0, 0, 5, tzinfo=timezone.utc)


def build_json_payload(fields, **overrides):
    return (
        "{"
        + ",".join(
            f'"{name}":{token}'
            for name, token in (fields | overrides).items()
            if token is not None
        )
        + "}"
    )


def assert_cases(spark, parser, columns, cases):
    """Check (payload, *expected) cases. String payloads are repeated with a leading space to bypass the fast path."""
    cases = [
        *cases,
        *(
            (f" {payload}", *expected)
            for payload, *expected in cases
            if isinstance(payload, str)
        ),
    ]
    messages = [make_message(payload) for payload, *_ in cases]
    parsed_df = parser(make_dataframe(spark, "tick_messages", messages)).select(
        "msg_offset", *columns
    )
    assert_rows(
        parsed_df,
        [(row[1], *case[1:]) for row, case in zip(messages, cases)],
        tolerance=0,
    )


def as_ticks(messages):
    return parse_tick_messages(messages, "msg_offset")


def test_prices_are_coerced(spark):
    parsable_prices = {
        "150.25": 150.25,
        '"150.25"': 150.25,
        '" 1.5\\t"': 1.5,
        "5.6741E+02": 567.41,
        '"+.5"': 0.5,
        "-2": -2.0,
        "1e999": math.inf,
        '"NaN"': math.nan,
        '"-Infinity"': -math.inf,
    }
    coerced_to_zero = [
        "null",
        "false",
        '"true"',
        '"abc"',
        '""',
        '"inf"',
        '"1d"',
        '"0x10"',
        '"12,50"',
        "[1]",
        '{"a":1,"a":2}',
    ]
    cases = [(token, price, False) for token, price in parsable_prices.items()]
    cases += [("true", 1.0, True), *((token, 0.0, True) for token in coerced_to_zero)]
    cases = [
        (build_json_payload(TICK_FIELDS, price=token), *expected)
        for token, *expected in cases
    ]
    assert_cases(spark, as_ticks, ["price", "is_price_coerced"], cases)


def test_volumes_are_truncated_to_32_bits(spark):
    volumes = {
        "12.9": 12,
        '"12.9"': 12,
        "-12.9": -12,
        "1e3": 1000,
        "true": 1,
        "2147483647.9": 2**31 - 1,
    }
    volumes |= {"-2147483648": -(2**31)} | dict.fromkeys(
        ["2147483648", "null", '"NaN"', '"Infinity"', "[100]"], 0
    )
    assert_cases(
        spark,
        as_ticks,
        ["volume"],
        [
            (build_json_payload(TICK_FIELDS, volume=token), value)
            for token, value in volumes.items()
        ],
    )


def test_symbols_of_any_type_are_coerced_to_strings(spark):
    symbols = {
        "null": "null",
        "123": "123",
        "9" * 45: "9" * 45,
        "false": "false",
        '{"a":1}': "",
        '["A"]': "",
    }
    symbols |= {
        json.dumps(text): text
        for text in ["", " a ", "{", "[1]", "'", 'A"B\\', "A,B", "é\U0001f4c8", "\n"]
    }
    cases = [
        (build_json_payload(TICK_FIELDS, symbol=token), symbol)
        for token, symbol in symbols.items()
    ]
    cases.append(
        (
            build_json_payload(TICK_FIELDS)
            .encode()
            .replace(b"AAPL", b"A\xff\xe2\x82B"),
            "A\ufffd\ufffdB",
        )
    )
    assert_cases(spark, as_ticks, ["symbol"], cases)


def test_rejection_reason_is_first_failed_validation(spark):
    valid_payload = build_json_payload(TICK_FIELDS)
    payloads_by_reason = {
        None: [
            valid_payload,
            valid_payload + " ack",
            valid_payload + "}",
            valid_payload + valid_payload,
            build_json_payload(TICK_FIELDS, venue='{"price":[]}'),
        ],
        "malformed_json": [
            *(
                None,
                "",
                "null",
                "12",
                '"{}"',
                "\ufeff" + valid_payload,
                valid_payload[:-1],
                f"[{valid_payload}]",
                valid_payload.replace('"', "'"),
            ),
            *(
                valid_payload[:-1] + ",}",
                build_json_payload(TICK_FIELDS, venue="[1,]"),
                build_json_payload(TICK_FIELDS, symbol='"a\tb"'),
                build_json_payload(TICK_FIELDS, symbol='"\\x"'),
            ),
            *(
                build_json_payload(TICK_FIELDS, price=token)
                for token in ["NaN", "01", "1.", ".5", "+1", "1d"]
            ),
        ],
        "missing_field": [
            *(
                "{}",
                f'{{"tick":{valid_payload}}}',
                valid_payload.replace("price", "Price"),
                build_json_payload(TICK_FIELDS, volume=None, timestamp="1"),
            ),
            *(build_json_payload(TICK_FIELDS, **{name: None}) for name in TICK_FIELDS),
        ],
        "bad_timestamp": [
            build_json_payload(TICK_FIELDS, timestamp="null"),
            build_json_payload(TICK_FIELDS, timestamp="1"),
            valid_payload[:-1] + ',"timestamp":""}',
        ],
    }
    cases = [
        (payload, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    assert_cases(spark, as_ticks, ["reason"], cases)


def test_extra_fields_have_no_size_limit_but_must_be_valid_json(spark):
    long_name = "n" * 50_001
    valid_fields = [
        {"x": "[" * 20_000 + "]" * 20_000},
        {"x": '{"a":' * 1001 + "null" + "}" * 1001},
        {"x": "9" * 1001},
    ]
    valid_fields += [
        {long_name: "1"},
        {"x": f'{{"{long_name}\\n" :null}}'},
        {"x": f'"{long_name}"'},
        {"volume": "0." + "1" * 1001},
    ]
    malformed_fields = [
        {"x": "[" * 1002 + "]" * 1001},
        {"x": "0" + "9" * 1001},
        {f"{long_name}\\x": "1"},
        {"x": "{null:1}"},
    ]
    cases = [
        (build_json_payload(TICK_FIELDS, **extra), 150.25, None)
        for extra in valid_fields
    ]
    cases += [
        (build_json_payload(TICK_FIELDS, **extra), None, "malformed_json")
        for extra in malformed_fields
    ]
    assert_cases(spark, as_ticks, ["price", "reason"], cases)


def test_timestamps_require_valid_datetime_and_utc_offset(spark):
    valid_cases = [
        ("2024-01-01T00:00:05Z", TICK_TIMESTAMP, 0),
        (
            "2024-01-01T00:00:05.123456999Z",
            TICK_TIMESTAMP.replace(microsecond=123456),
            0,
        ),
        ("2024-01-01T05:30:05+05:30", TICK_TIMESTAMP, 330),
        ("2023-12-31T23:30:05-00:30", TICK_TIMESTAMP, -30),
        ("2024-01-01T18:00:05+18:00", TICK_TIMESTAMP, 1080),
        ("2024-01-01T01:00+01:00", TICK_TIMESTAMP.replace(second=0), 60),
        ("2024-01-01T01:00:05+01:00[Asia/Tokyo]", TICK_TIMESTAMP, 60),
        ("2024-01-01T00:00:05Z[UTC]", TICK_TIMESTAMP, 0),
    ]
    invalid_timestamps = [
        "",
        "2024-01-01",
        "2024-01-01 00:00:05Z",
        " 2024-01-01T00:00:05Z",
        "2024-1-01T00:00:05Z",
    ]
    invalid_timestamps += [
        f"{day}T00:00:00Z"
        for day in [
            "2024-02-30",
            "2023-02-29",
            "2024-13-01",
            "2024-00-10",
            "2024-01-00",
        ]
    ]
    invalid_timestamps += [
        f"2024-01-01T{time}Z"
        for time in [
            "24:00:00",
            "23:60:00",
            "23:59:60",
            "00:00:05.",
            "00:00:05.1234567890",
        ]
    ]
    invalid_timestamps += [
        f"2024-01-01T00:00:05{zone}"
        for zone in ["", "z", "+0530", "+05", "+18:01", "+05:60", "Z\n", "Z[]"]
    ]
    cases = [*valid_cases, *((text, None, None) for text in invalid_timestamps)]
    cases = [
        (build_json_payload(TICK_FIELDS, timestamp=json.dumps(case[0])), *case)
        for case in cases
    ]
    assert_cases(
        spark, payload_times, ["timestamp_text", "tick_time", "offset_minutes"], cases
    )


def test_trends_are_never_coerced(spark):
    wrong_type_tokens = {
        "symbol": ["1", "null", "1e999"],
        "averagePrice": ['"1.5"', '" NaN"', "null", "true"],
        "isVolatilityAnomaly": ['"true"', "1"],
        "windowEndTimestamp": ['"60000"', "60000.0", "6e4", str(2**63)],
    }
    cases = [
        (build_json_payload(TREND_FIELDS, **{name: token}), None, None, "wrong_type")
        for name in wrong_type_tokens
        for token in wrong_type_tokens[name]
    ]
    cases += [
        (build_json_payload(TREND_FIELDS), 1.5, 60000, None),
        (
            build_json_payload(
                TREND_FIELDS, averagePrice='"NaN"', windowEndTimestamp=str(2**63 - 1)
            ),
            math.nan,
            2**63 - 1,
            None,
        ),
        (
            build_json_payload(TREND_FIELDS, averagePrice="null")[:-1]
            + ',"averagePrice":2} tail',
            2.0,
            60000,
            None,
        ),
        (build_json_payload(TREND_FIELDS, symbol=None), None, None, "missing_field"),
        ("ping", None, None, "malformed_json"),
    ]
    columns = ["average_price", "window_end_ms", "reason"]
    assert_cases(
        spark,
        lambda messages: parse_trend_messages(messages, "msg_offset"),
        columns,
        cases,
    )


def generate_mutated_payloads(count):
    rng = random.Random(3)
    seed_payloads = [
        build_json_payload(TICK_FIELDS),
        build_json_payload(
            TICK_FIELDS,
            price='" 7.5"',
            timestamp='"2024-02-29T23:59:59.5-03:30[A/B]"',
            x='[{"y":"\\""}]',
        ),
    ]
    fragments = [bytes([byte]) for byte in b"{}[]\",:\\ \n0159.-+eEZT'\xff\xc3"] + [
        b"null",
        b"true",
        b',"price":3',
        b"",
    ]
    for _ in range(count):
        payload = rng.choice(seed_payloads).encode()
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(payload) + 1)
            payload = (
                payload[:position]
                + rng.choice(fragments)
                + payload[position + rng.choice([0, 1, 1, 2]) :]
            )
        yield payload


def parse_leading_json_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed, _ = json.JSONDecoder(parse_constant=reject_constant).raw_decode(
            payload.decode(errors="replace").lstrip(" \t\r\n")
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def reference_parse_timestamp(text):
    pattern = r"(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?(?:Z|[+-]\d\d:[0-5]\d))(?:\[[^\]]+\])?"
    try:
        timestamp = datetime.fromisoformat(re.fullmatch(pattern, text)[1])
    except (TypeError, ValueError):
        return None
    return timestamp if abs(timestamp.utcoffset()) <= timedelta(hours=18) else None


def reference_parse_number(value):
    try:
        return float(value)
    except (TypeError, ValueError):
        return 0.0


def reference_rejection_reason(fields):
    if fields is None:
        return "malformed_json"
    if TICK_FIELDS.keys() - fields.keys():
        return "missing_field"
    return None if reference_parse_timestamp(fields["timestamp"]) else "bad_timestamp"


def reference_parse_tick(payload):
    fields = parse_leading_json_object(payload)
    if reason := reference_rejection_reason(fields):
        return None, None, None, None, payload.decode(errors="replace"), reason
    symbol = fields["symbol"]
    volume = reference_parse_number(fields["volume"])
    return (
        (
            symbol
            if isinstance(symbol, str)
            else "" if isinstance(symbol, (list, dict)) else json.dumps(symbol)
        ),
        reference_parse_number(fields["price"]),
        int(volume) if -(2**31) - 1 < volume < 2**31 else 0,
        reference_parse_timestamp(fields["timestamp"]),
        None,
        None,
    )


def test_mutated_payloads_match_reference_parser(spark):
    cases = [
        (payload, *reference_parse_tick(payload))
        for payload in generate_mutated_payloads(30_000)
    ]
    assert min(Counter(case[-1] for case in cases).values()) > 1000
    assert_cases(
        spark,
        as_ticks,
        ["symbol", "price", "volume", "tick_time", "payload", "reason"],
        cases,
    )


def test_schema_drift_counts_last_value_of_duplicate_fields(spark):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    payloads = [
        *generate_mutated_payloads(5000),
        b'{"a":1,"a":null,"\\u0061":[],"":1e999}',
    ]
    expected = Counter(
        (name, json_types.get(type(value), "null"))
        for payload in payloads
        for name, value in (parse_leading_json_object(payload) or {}).items()
    )
    drift_df = detect_schema_drift(
        make_dataframe(
            spark, "tick_messages", [make_message(payload) for payload in payloads]
        )
    )
    assert_rows(
        drift_df.select("field_name", "json_type", "message_count"),
        [(*key, n) for key, n in expected.items()],
    )


def test_schema_drift_detects_fields_of_any_size(spark):
    nested_array = "[" * 1001 + '":]"' + "]" * 1001
    long_name = "n" * 50_001
    payloads = [
        f' {{"a":{nested_array},"b":null,"c":":"}} {{"d":1}}',
        f'{{"{long_name}":{{"a":1}},"b":{"9" * 1001}}}',
    ]
    payloads.append(f'{{"e":{nested_array},}}')
    drift_df = detect_schema_drift(
        make_dataframe(
            spark, "tick_messages", [make_message(payload) for payload in payloads]
        )
    )
    expected = [
        ("a", "array"),
        ("b", "null"),
        ("c", "string"),
        (long_name, "object"),
        ("b", "number"),
    ]
    assert_rows(drift_df.select("field_name", "json_type"), expected)
