"""Text statistics as column expressions that run in O(n log n) time and require no shuffle."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tapewise.functions.columns import let, make_struct
from tapewise.llm.expressions import (
    WORD_PATTERN,
    add_non_inlined_column,
    count_matches,
    sanitize_text,
    split_words,
)

# Exceeds the maximum array size, so a hash and an array index can be packed into one long.
_POSITION_RADIX = 2**31


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the word positions covered by repeated trigrams, sorting the trigrams so duplicates are adjacent."""

    def sort_trigrams(starts: Column) -> Column:
        return sort_array(
            transform(
                starts,
                lambda i: make_struct(
                    text=concat_ws(" ", *_trigram_at(words, i)), at=i
                ),
            )
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return trigram["text"].isin(
                get(trigrams, i - 1)["text"], get(trigrams, i + 1)["text"]
            )

        positions = transform(
            F.filter(trigrams, is_duplicate)["at"], lambda i: array(i, i + 1, i + 2)
        )
        return size(array_distinct(flatten(positions)))

    return when(
        size(words) > 3,
        let(sort_trigrams(_candidate_trigram_starts(words)), count_covered_words),
    ).otherwise(0)


def _candidate_trigram_starts(words: Column) -> Column:
    """Return the start indices of trigrams that may share a hash with another trigram.

    Used as a prefilter because integers sort much faster than trigram strings.
    """

    def filter_possible_duplicates(keys: Column) -> Column:
        return F.filter(
            keys,
            lambda key, i: least(key - get(keys, i - 1), get(keys, i + 1) - key)
            < _POSITION_RADIX,
        )

    starts = sequence(lit(0), size(words) - 3)
    keys = sort_array(
        transform(
            starts,
            lambda i: F.hash(*_trigram_at(words, i)).cast("long") * _POSITION_RADIX + i,
        )
    )
    return transform(
        let(keys, filter_possible_duplicates),
        lambda key: pmod(key, _POSITION_RADIX).cast("int"),
    )


def _trigram_at(words: Column, start: Column) -> list[Column]:
    return [get(words, start), get(words, start + 1), get(words, start + 2)]


MEASURES: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    # Words identical to the previous word.
    "n_stutters": lambda text, words: size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    ),
    # Total word length in code points.
    "word_chars": lambda text, words: length(array_join(words, "")),
    "n_symbols": lambda text, words: count_matches("[#*$%&|<>]", text),
    "n_capitals": lambda text, words: count_matches(r"\p{Lu}", text),
    # Code points within words, excluding letters and combining marks.
    "n_non_letters": lambda text, words: count_matches(
        r"[^\p{L}\p{M}\x20\x09-\x0D]", text
    ),
    "n_sentence_ends": lambda text, words: count_matches("[.!?。]", text),
    # Non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": lambda text, words: size(_split_nonblank_lines(text)),
    "n_dup_lines": lambda text, words: let(
        _split_nonblank_lines(text),
        lambda lines: size(lines) - size(array_distinct(lines)),
    ),
    # Words covered by a repeated trigram, including its first occurrence.
    "n_repeat_words": lambda text, words: _count_repeated_trigram_words(words),
}


@dataclass(frozen=True)
class Measures:
    """Provides ``MEASURES`` by name as long columns. A measure is computed only if the query plan references it.

    Attributes:
        text: Name of the temporary column holding the text.
        words: Name of the temporary column holding the word array.
        known: Precomputed measures already present in the DataFrame.
    """

    text: str
    words: str
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        if name in self.known:
            return self.known[name]
        return MEASURES[name](col(self.text), col(self.words)).cast("long")

    def tidy(self, df: DataFrame) -> DataFrame:
        """Drop the temporary columns."""
        return df.drop(self.text, self.words)


def prepare_measures(docs: DataFrame, text: str) -> tuple[DataFrame, Measures]:
    """Split each text into words once so that all measures can reuse the result."""
    df, text_col = add_non_inlined_column(docs, sanitize_text(text))
    df, words_col = add_non_inlined_column(df, split_words(col(text_col)))
    return df, Measures(text_col, words_col)
