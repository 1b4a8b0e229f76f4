"""Rule-based synthetic sentences for training the PII model when no labeled data is available.

Each sentence contains one value, either PII or a hard negative that resembles it. All values are synthetic. In format
strings, ``#`` is a digit, ``%`` a hexadecimal digit, ``~`` a letter and a trailing ``!`` the Luhn check digit.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    pmod,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tapewise.llm.pii.candidates import extract_digits, luhn_sum

_PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
}


class _ExampleTemplate(NamedTuple):
    kind: str | None
    shapes: Sequence[str]
    openings: Sequence[str]


_NEUTRAL_PREFIXES = (
    "",
    "It was ",
    "and then ",
    "see\n",
    "Das ist ",
    "voici : ",
    "así que, ",
    "as noted. ",
    "one | ",
)
_BUSINESS_PREFIXES = (
    "Order ",
    "invoice no. ",
    "Tracking number: ",
    "serial ",
    "ISBN ",
    "SKU ",
    "ref: ",
    "timestamp ",
    "Part ",
)
_EMAIL_PREFIXES = ("Email: ", "write to ", "Contact ", "correo: ")
_IP_PREFIXES = ("IP address ", "login from ", "client ")
_CARD_PREFIXES = (
    "Card number: ",
    "Visa ",
    "my credit card is ",
    "Amex ",
    "carte ",
    "Tarjeta: ",
)
_PHONE_PREFIXES = (
    "Phone: ",
    "call ",
    "Tel. ",
    "call me on ",
    "my mobile is ",
    "Fax ",
    "Telefon: ",
    "téléphone : ",
)
_NUMERIC_PREFIXES = ("row 20240131120000 ", "row 7 1200 450 ", "12.50 ", "90210 ")
_SUFFIXES = (
    "",
    ".",
    ", and so on",
    " is what it said",
    "\nNext",
    "!",
    " | two",
    ". Und dann",
)

_CARD_FORMATS = (
    "4##############!",
    "5### #### #### ###!",
    "4###-####-####-###!",
    "37############!",
    "34## ###### ####!",
)
# Card numbers that fail the Luhn check still count as PII, since a typo leaves most of the number exposed.
_INVALID_CARD_FORMATS = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
)
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+1 (###) ###-####",
    "1-###-###-####",
    "+1 ### ### ####",
)
_NATIONAL_PHONE_FORMATS = (
    "0## #### ####",
    "0# ## ## ## ##",
    "(0##) #### ####",
    "0### ### ####",
)
_BARE_NUMBER_FORMATS = (
    "##########",
    "###-####",
    "### ### ###",
    "0##/#######",
    "#### ######",
    "########",
)

_EXAMPLE_TEMPLATES = (
    _ExampleTemplate(
        "email",
        ("~~~~.~~~@~~~~.example", "~~é~~@~~~~.example", "~~~@~ü~~.example"),
        _NEUTRAL_PREFIXES + _EMAIL_PREFIXES,
    ),
    _ExampleTemplate(
        "email",
        ("~~~~ [at] ~~~~ [dot] example", "~~~.~~~(at)~~~~.example", "~~#[at]~~[dot]~~"),
        _NEUTRAL_PREFIXES + _EMAIL_PREFIXES,
    ),
    _ExampleTemplate(
        None, ("~~~~@~~~~~", "~~~@##", "##@#", "~~~~ (at) ~~~~"), _NEUTRAL_PREFIXES
    ),
    _ExampleTemplate(
        "ip",
        ("1##.##.1##.#", "##.#.##.1##", "1#.1##.1##.1##"),
        _NEUTRAL_PREFIXES + _IP_PREFIXES,
    ),
    _ExampleTemplate(
        "ip",
        ("2001:db8:%%%%:%%:%%%%:%%%:%%%%:%%%%", "2001:db8::%%%%", "fe80::%%%:%%%%"),
        _NEUTRAL_PREFIXES + _IP_PREFIXES,
    ),
    _ExampleTemplate(
        None,
        ("1#:##:##", "#:##:##:##", "9##.##.3##.#", "#.#.1####.##", "#.4##.###.###"),
        _NEUTRAL_PREFIXES + ("version ",),
    ),
    _ExampleTemplate("card", _CARD_FORMATS, _NEUTRAL_PREFIXES + _CARD_PREFIXES),
    _ExampleTemplate("card", _INVALID_CARD_FORMATS, _NEUTRAL_PREFIXES + _CARD_PREFIXES),
    _ExampleTemplate("card", _CARD_FORMATS + _INVALID_CARD_FORMATS, _NUMERIC_PREFIXES),
    _ExampleTemplate(
        None,
        _INVALID_CARD_FORMATS + _PHONE_FORMATS[1:3] + _BARE_NUMBER_FORMATS,
        _BUSINESS_PREFIXES,
    ),
    _ExampleTemplate(
        None,
        (
            "978##########",
            "978-#-###-#####-#",
            "1############",
            "20############",
            "#" * 18,
            "#" * 22,
        ),
        _NEUTRAL_PREFIXES,
    ),
    _ExampleTemplate(
        None,
        (
            "0." + "#" * 16,
            "#." + "#" * 15,
            "%%~" + "#" * 16 + "~%%",
            "#" * 16 + "~%%",
            "#######~%%%",
        ),
        _NEUTRAL_PREFIXES,
    ),
    _ExampleTemplate(
        None,
        (
            "# # # # # # # # # # # # # # # #",
            "## ## ## ## ## ## ## ##",
            "### ### ### ### ### #",
        ),
        _NEUTRAL_PREFIXES,
    ),
    _ExampleTemplate(
        "phone",
        _PHONE_FORMATS + ("+## ## #### ####", "+###########"),
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
    ),
    _ExampleTemplate(
        "phone", _NATIONAL_PHONE_FORMATS, _NEUTRAL_PREFIXES + _PHONE_PREFIXES
    ),
    _ExampleTemplate("phone", _BARE_NUMBER_FORMATS, _PHONE_PREFIXES),
    _ExampleTemplate(
        None,
        _BARE_NUMBER_FORMATS
        + ("# ### ###", "19## 19## 20##", "1# ## ## ## ##", "# # # # #"),
        _NEUTRAL_PREFIXES + ("total ",),
    ),
    _ExampleTemplate(
        None,
        (
            "20##-0#-1#",
            "1#.0#.20##",
            "0#/2#/19##",
            "19##-20##",
            "20##-0#-1# 1#",
            "(19##-20##",
        ),
        _NEUTRAL_PREFIXES,
    ),
    _ExampleTemplate(
        None,
        (
            "$#######",
            "#####.##",
            "0.#######",
            "###.###.### €",
            "+#.##",
            "+###",
            "(19##) ###-###",
        ),
        _NEUTRAL_PREFIXES,
    ),
)


def generate_synthetic_examples(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Deterministically generate ``count`` rows, each with a ``text`` and its labeled PII ``spans``."""
    templates = array(*map(_sample_template, _EXAMPLE_TEMPLATES))
    df = spark.range(count).withColumn(
        "scene", templates[(col("id") % len(_EXAMPLE_TEMPLATES)).cast("int")]
    )
    df = df.select(
        "id",
        "scene.kind",
        "scene.opening",
        _fill_placeholders(col("scene.shape")).alias("value"),
    )
    check_digit = pmod(
        -luhn_sum(concat(extract_digits(col("value")), lit("0"))), 10
    ).cast("string")
    start = length("opening")
    end = length("opening") + length("value")
    span = when(
        col("kind").isNotNull(), struct("kind", start.alias("start"), end.alias("end"))
    )
    text = concat(
        "opening",
        replace("value", lit("!"), check_digit),
        _random_choice(_SUFFIXES, "closing"),
    )
    return df.select(text.alias("text"), array_compact(array(span)).alias("spans"))


def _sample_template(scene: _ExampleTemplate) -> Column:
    return struct(
        lit(scene.kind).cast("string").alias("kind"),
        _random_choice(scene.shapes, "shape").alias("shape"),
        _random_choice(scene.openings, "opening").alias("opening"),
    )


def _random_choice(choices: Sequence[str], salt: str) -> Column:
    return split(lit("\t".join(choices)), "\t")[_random_index(lit(salt), len(choices))]


def _fill_placeholders(value_format: Column) -> Column:
    def fill_char(char: Column, i: Column) -> Column:
        replacements = (
            when(
                char == placeholder,
                substring(lit(alphabet), 1 + _random_index(i, len(alphabet)), 1),
            )
            for placeholder, alphabet in _PLACEHOLDER_ALPHABETS.items()
        )
        return coalesce(*replacements, char)

    return array_join(transform(split(value_format, ""), fill_char), "")


def _random_index(salt: Column, n_choices: int) -> Column:
    return pmod(xxhash64("id", salt), n_choices).cast("int")
