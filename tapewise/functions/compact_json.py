"""Fast path for parsing JSON objects that exactly match a publisher's output layout.

A compact payload has only the expected fields, in order and of the expected types, with no whitespace, escapes or
commas inside values. Matching it with one regex and splitting on commas is much cheaper than running a JSON parser.
A *layout* maps each JSON field name to the regex for its value.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import length, split, substring, when

STRING_PATTERN = (
    r'"[--Z]*"'  # Uppercase letters, digits and the punctuation used in ticker symbols.
)
NUMBER_PATTERN = r"-?(?!0\d)\d+(?:\.\d+)?"
INT_PATTERN = r"-?(?!0\d)\d{1,9}"
BIGINT_PATTERN = r"-?(?!0\d)\d{1,18}"
BOOLEAN_PATTERN = r"(?:false|true)"


def is_compact(payload: Column, layout: Mapping[str, str]) -> Column:
    """Return whether the payload is a JSON object that matches the layout."""
    members_pattern = ",".join(
        f'"{name}":{pattern}' for name, pattern in layout.items()
    )
    return payload.cast("string").rlike(rf"\A\{{{members_pattern}\}}\z")


def split_compact_members(payload: Column, layout: Mapping[str, str]) -> Column:
    """Split the payload into an array of member strings, or return null if it does not match the layout."""
    return when(is_compact(payload, layout), split(payload.cast("string"), ","))


def extract_member_values(
    members: Column, layout: Mapping[str, str]
) -> Iterator[Column]:
    """Yield each member's value as a string column, with any surrounding quotes removed."""
    for index, (name, pattern) in enumerate(layout.items()):
        quote = '"' if pattern.startswith('"') else ""
        prefix = ("{" if index == 0 else "") + f'"{name}":{quote}'
        suffix = quote + ("}" if index == len(layout) - 1 else "")
        # Slice as binary so Spark does not have to count characters.
        member = members[index].cast("binary")
        yield substring(
            member, len(prefix) + 1, length(member) - len(prefix + suffix)
        ).cast("string")
