"""Extract top-level fields from strict JSON objects, preserving their JSON types.

A typed ``from_json`` cannot distinguish missing, null and wrongly typed fields, which validation requires. Fields
are therefore read as *tokens*: strings whose first character identifies the JSON type. A JSON string becomes an
apostrophe followed by its unescaped content, any other value keeps its JSON text, and a missing field is SQL null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    instr,
    least,
    lit,
    make_valid_utf8,
    map_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    transform,
    when,
)

from tapewise.functions.columns import let, make_struct

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)

# Parsed as strings, "true" and true are identical. Prefixing every JSON string with this marker distinguishes them.
_STRING_MARKER = "'"
_JSON_STRING_PATTERN = r'(?s)"([^"\\]*(?:\\.[^"\\]*)*+"?)'
# Matches a null in value position, capturing all text since the previous match.
_NULL_VALUE_PATTERN = r'(?s)\G((?:[^"n]++|"(?:[^"\\]++|\\.)*+")*+)null(?![ \t\r\n]*+:)'
# The parser's key length limit is not configurable, so valid keys far longer than any expected field name are emptied.
_LONG_NAME_PATTERN = rf'(?<!\\)"{_STRING_MARKER}(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}}){{1000,}}+"(?=[ \t\r\n]*+:)'
_NAME_LIMIT, _DEPTH_LIMIT = 50_000, 1_000
# Matches a string, a bracket, a colon, or a sequence of any other characters.
_LEXEME_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[^"\[\]{}:]++|.'

# Matches a decimal number or a non-finite value, optionally padded with whitespace.
_NUMERIC_TEXT_PATTERN = r"\A[\x00- ]*+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity)[\x00- ]*+\z"


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def mark_json_strings(payload: Column) -> Column:
    """Decode a payload and add the string markers that ``parse_object_entries`` and ``extract_field_tokens`` expect."""
    return regexp_replace(
        decode_utf8(payload), _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1'
    )


def parse_object_entries(marked_json: Column) -> Column:
    """Parse a strict JSON object into a map, or return null if the text does not start with one.

    Leading whitespace and any text after the object are ignored.
    """
    return from_json(
        marked_json,
        "map<string,string>",
        _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS,
    )


def extract_field_tokens(marked_json: Column, field_names: Sequence[str]) -> Column:
    """Return an array of tokens for the given fields, or null if the text does not start with a strict JSON object.

    For duplicate keys, the last value is used. Other fields must be valid, but may be of any size and depth.
    """
    is_long = octet_length(marked_json) > _NAME_LIMIT
    shortened_json = when(
        is_long, regexp_replace(marked_json, _LONG_NAME_PATTERN, '""')
    ).otherwise(marked_json)
    # The parser treats null as a missing field, so rewrite it as the unmarked string "null" to get the correct token.
    normalized_json = regexp_replace(shortened_json, _NULL_VALUE_PATTERN, '$1"null"')
    schema = ", ".join(
        [*(f"`{_STRING_MARKER}{name}` string" for name in field_names), "broken string"]
    )
    parsed = from_json(
        normalized_json,
        schema,
        _STRICT_JSON_OPTIONS
        | _UNLIMITED_JSON_OPTIONS
        | {"columnNameOfCorruptRecord": "broken"},
    )

    def to_token_array(fields: Column) -> Column:
        is_object = fields.isNotNull() & fields["broken"].isNull()
        return when(
            is_object, array(*(fields[_STRING_MARKER + name] for name in field_names))
        )

    return let(parsed, to_token_array)


def infer_field_types(payload: Column) -> Column:
    """Return an array of ``(field_name, json_type)`` structs, one per distinct top-level key in the payload."""

    def deduplicate_by_key(entries: Column) -> Column:
        keys, count = entries["key"], size(entries)
        last_per_key = F.filter(
            entries,
            lambda entry, i: ~array_contains(F.slice(keys, i + 2, count), entry["key"]),
        )
        return when(size(array_distinct(keys)) == count, entries).otherwise(
            last_per_key
        )

    def describe_field(entry: Column) -> Column:
        return make_struct(
            field_name=string_value(entry["key"]),
            json_type=json_type(_to_token(entry["value"])),
        )

    def parse_entries(marked_json: Column) -> Column:
        return coalesce(
            map_entries(parse_object_entries(marked_json)),
            _parse_oversized_entries(marked_json),
        )

    return transform(
        let(let(mark_json_strings(payload), parse_entries), deduplicate_by_key),
        describe_field,
    )


def json_type(token: Column) -> Column:
    """Return the token's JSON type: ``string``, ``object``, ``array``, ``boolean``, ``null`` or ``number``."""
    return (
        when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token == "null", "null")
        .when(token.isNotNull(), "number")
    )


def is_nested(token: Column) -> Column:
    """Return whether the token is a JSON object or array."""
    return token.startswith("{") | token.startswith("[")


def string_value(token: Column) -> Column:
    """Return the content of a JSON string, or null for any other value."""
    return when(
        token.startswith(_STRING_MARKER), substr(token, lit(len(_STRING_MARKER) + 1))
    )


def boolean_value(token: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other value."""
    return when(token.isin("true", "false"), token == "true")


def number_value(token: Column) -> Column:
    """Return a JSON number as a double, or null for any other value."""
    # The parser renders numbers that overflow a double as double-quoted infinities.
    return when(
        ~token.startswith(_STRING_MARKER), btrim(token, lit('"')).try_cast("double")
    )


def numeric_value(token: Column) -> Column:
    """Return a JSON number or numeric string as a double, or null for any other value."""
    text = string_value(token)
    return coalesce(
        number_value(token),
        when(text.rlike(_NUMERIC_TEXT_PATTERN), text.try_cast("double")),
    )


def _parse_oversized_entries(marked_json: Column) -> Column:
    """Parse the entries of a valid object that exceeds the depth or key length limit of ``parse_object_entries``.

    Nested values are emptied, then keys and values are parsed as elements of one array, which avoids both limits.
    """

    def accumulate_top_level(acc: Column, lexeme: Column) -> Column:
        depth, text = acc["depth"], acc["text"]
        next_depth = (
            depth
            + lexeme.isin("[", "{").cast("int")
            - lexeme.isin("]", "}").cast("int")
        )
        appended = concat(text, when(lexeme == ":", ",").otherwise(lexeme))
        next_acc = make_struct(
            depth=next_depth,
            text=when(least(depth, next_depth) == 1, appended).otherwise(text),
        )
        return when(depth > 0, next_acc).otherwise(acc)

    def to_key_value_pairs(items: Column) -> Column:
        pairs = transform(
            items, lambda key, i: make_struct(key=key, value=get(items, i + 1))
        )
        return F.filter(pairs, lambda pair, i: i % 2 == 0)

    lexemes = regexp_extract_all(
        substr(marked_json, instr(marked_json, "{") + 1), lit(_LEXEME_PATTERN), 0
    )
    array_json = aggregate(
        lexemes, make_struct(depth=lit(1), text=lit("[")), accumulate_top_level
    )["text"]
    items = from_json(
        concat(array_json, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS,
    )
    return when(
        (octet_length(marked_json) > _DEPTH_LIMIT)
        & extract_field_tokens(marked_json, [""]).isNotNull(),
        let(items, to_key_value_pairs),
    )


def _to_token(value: Column) -> Column:
    return coalesce(value, lit("null"))
