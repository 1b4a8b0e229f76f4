"""Reusable column expressions for processing document text."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    explode,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

from tapewise.functions.columns import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(pattern: str, text: Column) -> Column:
    """Count the matches of a regex pattern in the text."""
    return regexp_count(text, lit(pattern))


def add_non_inlined_column(df: DataFrame, value: Column) -> tuple[DataFrame, str]:
    """Add ``value`` as a uniquely named column, wrapped in a generator so that the optimizer cannot inline it."""
    col_name = f"_{uuid.uuid4().hex}"
    return df.withColumn(col_name, explode(F.array(value))), col_name


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(n log n) steps. ``combine`` must be associative."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)
