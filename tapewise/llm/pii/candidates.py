"""Candidate span generation and feature extraction for PII detection.

All patterns run in linear time and constant stack space: repeated groups are possessive, and a match can start only
at the beginning of a run of matching characters. These restrictions do not affect what the strict formats match.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    element_at,
    flatten,
    forall,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    transform,
    translate,
    when,
)

from tapewise.functions.columns import let, make_struct
from tapewise.llm.expressions import count_matches, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 40
# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|courriel|correo",
    "ip": "ip|ipv4|ipv6|address|host|client|server|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
}
_NON_PII_KEYWORDS = "order|invoice|tracking|serial|isbn|ean|sku|part|ref|reference|version|build|timestamp|total|population"
_DATE_PATTERN = r"^(?:(?:19|20)[0-9]{2}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})\b"


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a value."""
    return regexp_replace(value, "[^0-9]+", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""

    def weight_digit(digit: Column, i: Column) -> Column:
        return F.ascii(
            when(i % 2 == 0, digit).otherwise(
                translate(digit, "0123456789", "0246813579")
            )
        ) - ord("0")

    return aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    return length(extract_digits(value)).between(16, 19) & (
        luhn_sum(extract_digits(value)) % 10 == 0
    )


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(8, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost non-overlapping matches are candidates for one kind of PII.

    Attributes:
        needs: A cheap prefilter pattern that every match contains. Texts that don't contain it are skipped.
        is_strict: For strict formats, a validator that marks a match as definite PII.
    """

    kind: str
    needs: str
    pattern: str
    is_strict: Callable[[Column], Column] | None = None


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    # Internationalized email addresses, and addresses obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        "@",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)*+",
    ),
    CandidateGenerator(
        "email",
        r"[\[(](?i:at)[\])]",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)*+",
    ),
    # IPv6.
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    # Card and North American phone numbers, including cases where trailing digits break the strict match.
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    # Any short digit sequence, to cover national phone number formats.
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w+(])(?<![0-9][ ./-])\(?[0-9][0-9 ()./-]{5,16}[0-9](?![ ./-]?[0-9])",
    ),
)


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators as an array of structs. The text must be valid and non-null.

    Each struct contains ``kind``, the code point offsets ``start`` and ``end``, ``start_byte`` and ``end_byte``, the
    matched ``value``, the context ``before`` and ``after`` it, and ``is_strict``.
    """
    prefilters = sorted({generator.needs for generator in CANDIDATE_GENERATORS})

    def run_generators(is_present: Column) -> Column:
        return array(
            *(
                when(is_present[prefilters.index(g.needs)], _extract_matches(text, g))
                for g in CANDIDATE_GENERATORS
            )
        )

    matches_by_generator = let(array(*map(text.rlike, prefilters)), run_generators)
    return flatten(
        transform(
            F.filter(matches_by_generator, lambda matches: matches.isNotNull()),
            _locate_matches,
        )
    )


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    digits = extract_digits(value)
    run_lengths = transform(split(value, "[^0-9]+"), lambda run: length(run))
    has_kind_keyword = coalesce(
        *(
            when(kind == name, _has_preceding_keyword(before, keywords))
            for name, keywords in _CONTEXT_KEYWORDS.items()
        )
    )
    feature_cols = [
        *(kind == name for name in PII_KINDS),
        length(value),
        length(digits),
        array_max(run_lengths),
        element_at(run_lengths, -1),
        F.ascii(digits),
        *(
            count_matches(pattern, value)
            for pattern in (" ", "-", ":", "[+(]", r"\.|[\[(](?i:dot)")
        ),
        length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0),
        value.contains("::"),
        value.rlike(_DATE_PATTERN),
        has_kind_keyword,
        _has_preceding_keyword(before, _NON_PII_KEYWORDS),
        before.rlike(r"(?:[\p{L}0-9_]|[0-9][.,])\z")
        | after.rlike(r"\A(?:[\p{L}0-9_]|[.,][0-9])"),
        before.rlike(r"[$€£]\z") | after.rlike(r"\A ?(?:€|USD|EUR)"),
    ]
    return array(*(feature.cast("double") for feature in feature_cols))


def _has_preceding_keyword(before: Column, keywords: str) -> Column:
    """Check whether any of the last three words in ``before`` is a keyword."""
    return before.rlike(rf"(?iU)\b(?:{keywords})\b(?:\W+\w+){{0,2}}\W*\z")


def _extract_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's matches and the unmatched text around them, or null if there are no matches."""
    is_strict = generator.is_strict or (lambda value: lit(False))

    def build_matches(values: Column) -> Column:
        matches = make_struct(
            kind=lit(generator.kind),
            values=values,
            are_strict=transform(values, is_strict),
            gaps=split(text, generator.pattern),
        )
        return when(size(values) > 0, matches)

    return let(regexp_extract_all(text, lit(generator.pattern), 0), build_matches)


def _locate_matches(matches: Column) -> Column:
    """Convert matches to spans with start and end offsets.

    Spark does not return match offsets, so they are derived from the cumulative lengths of the gaps and matches.
    """
    values, gaps = matches["values"], matches["gaps"]

    def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        return prefix_scan(
            transform(values, lambda value, i: length_fn(gaps[i]) + length_fn(value)),
            add,
        )

    def build_span(value: Column, i: Column, ends: Column) -> Column:
        return make_struct(
            kind=matches["kind"],
            start=ends[0][i] - length(value),
            end=ends[0][i],
            start_byte=ends[1][i] - octet_length(value),
            end_byte=ends[1][i],
            value=value,
            before=right(gaps[i], lit(_CONTEXT_CHARS)),
            after=left(gaps[i + 1], lit(_CONTEXT_CHARS)),
            is_strict=matches["are_strict"][i],
        )

    end_offsets = array(compute_end_offsets(length), compute_end_offsets(octet_length))
    return let(
        end_offsets,
        lambda ends: transform(values, lambda value, i: build_span(value, i, ends)),
    )
