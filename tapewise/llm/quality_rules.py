"""Heuristic quality filtering with a rule cascade, using only native column expressions.

The cascade short-circuits at the first rule that rejects a document, so rule order affects the cost but never whether
the document passes. Rules are profiled on a sample and run in descending order of rejections per second. The cascade
requires no shuffle.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from tapewise.llm.measures import Measures, prepare_measures
from tapewise.llm.sampling import bounded_sample
from tapewise.plans.lineage import cached

SAMPLE_ROWS = 2_000
# Differences in job runtime below this threshold are measurement noise.
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A named predicate for rejecting documents. A null result counts as a pass."""

    name: str
    rejects: Callable[[Measures], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's runtime in seconds on a sample, and the row ids of the sampled documents it rejected."""

    rule: Rule
    seconds: float
    rejected: frozenset[int]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("few_letters", lambda m: 2 * m["n_non_letters"] > m["word_chars"]),
    Rule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Order the rules by profiling at most ``sample_rows`` documents, then apply ``run_cascade`` to all documents."""
    return run_cascade(
        docs,
        order_rules_by_efficiency(
            profile_rules(docs, rules, sample_rows, id_col, text_col)
        ),
        report,
        text_col,
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[RuleProfile]:
    """Time each rule separately on the same cached sample, subtracting the baseline time to read the sample."""
    sample = bounded_sample(
        docs.select(id_col, text_col).toDF("id", "text"), "id", sample_rows
    )
    numbered = sample.withColumn("number", monotonically_increasing_id())
    df, measures = prepare_measures(
        numbered.repartition(docs.sparkSession.sparkContext.defaultParallelism), "text"
    )

    def time_filter(predicate: Column) -> tuple[float, frozenset[int]]:
        rejected = df.filter(predicate).select("number")
        start_time = time.perf_counter()
        row_ids = frozenset(row_id for (row_id,) in rejected.collect())
        return time.perf_counter() - start_time, row_ids

    with cached(df):
        df.count()
        baseline_seconds, _ = time_filter(measures["n_words"] < 0)
        runs = [(rule, *time_filter(rule.rejects(measures))) for rule in rules]
    return [
        RuleProfile(rule, max(seconds - baseline_seconds, _MIN_SECONDS), row_ids)
        for rule, seconds, row_ids in runs
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Order rules greedily by rejections per second, counting only documents that no earlier rule rejected.

    Ties are broken by lower runtime, then by input order.
    """
    remaining, rejected_ids, ordered_rules = list(profiles), frozenset(), []
    while remaining:
        best = max(
            remaining,
            key=lambda profile: (
                len(profile.rejected - rejected_ids) / profile.seconds,
                -profile.seconds,
            ),
        )
        remaining.remove(best)
        rejected_ids |= best.rejected
        ordered_rules.append(best.rule)
    return ordered_rules


def run_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    text_col: str = "text",
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the name of the first rule that rejects the document, or null.

    The measures named in ``report`` are added for every document and reused by the rules. Null or empty texts have
    all measures equal to 0 and count as too short. Long texts are not truncated. A document exactly at a rule's
    threshold passes. Rows are evaluated independently, including duplicates, and existing columns with the output
    names are overwritten.
    """
    df, measures = prepare_measures(docs, text_col)
    df = df.withColumns({name: measures[name] for name in report})
    measures = replace(measures, known={name: col(name) for name in report})
    reasons = (when(rule.rejects(measures), rule.name) for rule in rules)
    first_reason = coalesce(*reasons, lit(None).cast("string"))
    return measures.tidy(df.withColumn("rejected_by", first_reason)).withColumn(
        "kept", isnull("rejected_by")
    )
