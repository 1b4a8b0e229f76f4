"""PII span selection and redaction using only native column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    format_string,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
)

from tapewise.functions.columns import let, make_struct
from tapewise.llm.expressions import add_non_inlined_column, prefix_scan, sanitize_text
from tapewise.llm.pii.candidates import find_candidates
from tapewise.llm.pii.model import SpanModel


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add the PII ``spans`` found in each full text, and the ``redacted`` text with placeholders such as ``[EMAIL]``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, ``is_strict`` and a ``probability``.
    Spans are sorted by start, then by descending length. Strict-format spans are always included. Other spans must
    meet their kind's threshold and not be nested in another span. Overlapping spans share a single placeholder.

    Null or empty texts have no spans and are left unchanged. Runtime is O(n log n) in the number of candidates. Rows
    are processed independently, including duplicates, and existing columns with the output names are overwritten.
    """
    df, sanitized_col = add_non_inlined_column(docs, sanitize_text(text_col))
    df, spans_col = add_non_inlined_column(
        df, _select_spans(find_candidates(col(sanitized_col)), model)
    )
    output_fields = ("kind", "start", "end", "is_strict", "probability")
    spans = transform(
        spans_col,
        lambda span: make_struct(**{name: span[name] for name in output_fields}),
    )
    redacted = when(
        size(spans_col) > 0, _redact_spans(col(sanitized_col), col(spans_col))
    ).otherwise(col(text_col))
    return df.withColumns({"spans": spans, "redacted": redacted}).drop(
        sanitized_col, spans_col
    )


def _select_spans(candidates: Column, model: SpanModel) -> Column:
    def score_candidate(candidate: Column) -> Column:
        sort_keys = (
            candidate["start"].alias("start"),
            -candidate["end"],
            ~candidate["is_strict"],
        )
        fields = (
            candidate[name].alias(name)
            for name in ("kind", "end", "start_byte", "end_byte", "is_strict")
        )
        return struct(
            *sort_keys, *fields, model.probability(candidate).alias("probability")
        )

    def is_selected(span: Column) -> Column:
        return span["is_strict"] | (
            span["probability"] >= model.threshold(span["kind"])
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span["is_strict"]
                | (span["end"] > _max_end_before(max_ends, i)),
            )

        return let(prefix_scan(spans["end"], greatest), filter_spans)

    return let(
        sort_array(F.filter(transform(candidates, score_candidate), is_selected)),
        drop_nested_spans,
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing by byte offset to avoid the scan that code point offsets require."""

    def build_redacted_text(data: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            gap = span["start_byte"] - _max_end_before(max_ends, i)
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                gap >= 0,
                concat(
                    substr(data, _max_end_before(max_ends, i) + 1, gap).cast("string"),
                    placeholder,
                ),
            )

        suffix = substr(data, element_at(max_ends, -1) + 1).cast("string")
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    max_ends = prefix_scan(spans["end_byte"], greatest)
    return let(
        text.cast("binary"),
        lambda data: let(max_ends, lambda ends: build_redacted_text(data, ends)),
    )


def _max_end_before(max_ends: Column, index: Column) -> Column:
    """Return the maximum end offset of the spans before ``index``, or 0 if there are none."""
    return coalesce(get(max_ends, index - 1), lit(0))
