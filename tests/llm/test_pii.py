"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import size

from tapewise.llm import queries
from tapewise.llm.pii.examples import generate_synthetic_examples
from tapewise.llm.pii.model import fit_span_model
from tapewise.llm.pii.redaction import redact_personal_data
from tests.helpers import read_table, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sorted_records,
    make_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

REDACTION_CASES = {
    "😀 é ann.lee+x@mail.example.com.": "😀 é [EMAIL].",
    "from 192.0.2.17, or 2001:db8::7f3a!": "from [IP], or [IP]!",
    "pay 4111 1111 1111 1111 now": "pay [CARD] now",
    "Amex 378282246310005": "Amex [CARD]",
    "mistyped 4111111111111112 here": "mistyped [CARD] here",
    "two 4111111111111111 5500005555555559": "two [CARD] [CARD]",
    "+44 20 7946 0958 and (415) 555-0134": "[PHONE] and [PHONE]",
    "ring +1 (826) 555-0181 198.51.100.204 soon": "ring [PHONE] [IP] soon",
    "please call 555-0134.": "please call [PHONE].",
    "joe [at] mail [dot] example, josé@correo.example": "[EMAIL], [EMAIL]",
    "root@192.0.2.1 twice": "[EMAIL] twice",
}
NON_PII_TEXTS = [
    "Order 4111111111111112 has shipped",
    "on 2024-03-15 at 12:30:45, from 1990-2005",
    "pi is 3.141592653589793 and version 1.2.30000.4",
    "ISBN 9780306406157, total 12345678",
    "commit ab1234567890123456cd and 3@5",
    generate_text(0),
    *EDGE_CASE_TEXTS,
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_pii_spans(text):
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in STRICT_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_strict_spans_match_reference_regexes(spark, tmp_path, recorded):
    rng = random.Random(0)
    fragments = [*"0189..  -+(@_é😀\n", "a", "b.c", "255.", "256", "00000000000001."]
    fragments += ["4111111111111111", "4111 ", "+1 5550134"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2_000)
    ]
    recorded_texts = [doc["text"] for doc in read_table(recorded, "documents")]
    texts = [
        *REDACTION_CASES,
        *NON_PII_TEXTS,
        *fuzz_texts,
        *recorded_texts,
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "1.2.3.4.5.6.7.8",
    ]
    rows = sorted_records(
        queries.personal_data_spans(
            spark, write_corpus(tmp_path, documents=make_documents(texts))
        )
    )
    for row, text in zip(rows, texts, strict=True):
        spans = find_strict_pii_spans(text)
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert all(
            row[f"n_{pii_type}"] == sum(span.startswith(pii_type) for span in spans)
            for pii_type in STRICT_PII_RULES
        )
        assert [span for span in row["spans"].split(",") if span in spans] == spans


def test_model_redacts_additional_spans_without_false_positives(spark, model, capsys):
    redacted_df = redact_personal_data(
        with_conflicting_columns(
            make_dataframe(spark, make_documents([*REDACTION_CASES, *NON_PII_TEXTS]))
        ),
        model,
    )
    assert [row["redacted"] for row in sorted_records(redacted_df)] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ]
    redacted_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_model_generalizes_to_held_out_examples(spark, model):
    held_out_df = (
        generate_synthetic_examples(spark, 8_000)
        .subtract(generate_synthetic_examples(spark))
        .withColumnRenamed("spans", "truth")
    )
    rows = records(redact_personal_data(held_out_df, model))
    assert (
        sum(bool(row["truth"]) == bool(row["spans"]) for row in rows)
        >= 0.97 * len(rows)
        > 1_000
    )
    assert all(0 < threshold < 1 for threshold in model.thresholds.values())


def test_long_inputs_and_many_spans_avoid_stack_overflow_and_quadratic_time(
    spark, model
):
    long_texts = [
        "a" * 500_000 + " x@y.example",
        "7" * 300_000,
        "1 " * 150_000,
        "+1" + " " * 200_000,
    ]
    long_texts.append("x@" + "y." * 99_999 + "z")
    redacted_df = redact_personal_data(
        make_dataframe(spark, make_documents([*long_texts, "é u@v.example " * 10_000])),
        model,
    )
    rows = sorted_records(
        redacted_df.select("doc_id", size("spans").alias("count"), "redacted")
    )
    assert [row["count"] for row in rows] == [1, 0, 0, 0, 1, 10_000]
    assert rows[-1]["redacted"] == "é [EMAIL] " * 10_000
