"""Quality scoring with a sparse rule ensemble (RuleFit) trained on labelled documents.

Follows Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Boosted trees are fitted on text
statistics, and every decision path becomes a candidate rule. Logistic regression with a lasso penalty selects a few
rules, which compile to a single column expression, so scoring is a scan with no Python UDF or shuffle.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    greatest,
    lit,
    struct,
    when,
)

from tapewise.llm.expressions import add_non_inlined_column
from tapewise.llm.fitting import Split, Tree, fit_boosted_trees, fit_logistic
from tapewise.llm.measures import Measures, prepare_measures
from tapewise.llm.sampling import bounded_sample

MAX_EXAMPLES = 20_000


def _ratio(numerator: str, denominator: str) -> Callable[[Measures], Column]:
    return lambda measures: measures[numerator] / greatest(
        measures[denominator], lit(1)
    )


STATISTICS: Mapping[str, Callable[[Measures], Column]] = {
    "words": lambda measures: measures["n_words"].cast("double"),
    "word_length": _ratio("word_chars", "n_words"),
    "words_per_line": _ratio("n_words", "n_lines"),
    "stutter_share": _ratio("n_stutters", "n_words"),
    "repeated_phrase_share": _ratio("n_repeat_words", "n_words"),
    "repeated_line_share": _ratio("n_dup_lines", "n_lines"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "sentence_ends_per_word": _ratio("n_sentence_ends", "n_words"),
    "capital_share": _ratio("n_capitals", "word_chars"),
    "non_letter_share": _ratio("n_non_letters", "word_chars"),
}


@dataclass(frozen=True, order=True)
class Condition:
    """The range predicate ``above < statistic <= up_to``."""

    statistic: str
    above: float = -math.inf
    up_to: float = math.inf


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    sparsity: float = 0.03,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    ``max_examples`` caps both the labels broadcast and the feature rows collected. Other label values, null ids and
    labels with no matching document are ignored, and duplicate rows count as separate examples. The model has no
    rules unless both classes are present, and always scores 0.5 if there are no examples. The lasso penalty is
    ``sparsity`` divided by the square root of the number of examples.
    """
    valid_labels = (
        labels.select(id_col, col(label_col).cast("double"))
        .toDF("id", "label")
        .filter(col("label").isin(0, 1))
    )
    sampled_labels = broadcast(
        bounded_sample(valid_labels.dropna(), "id", max_examples)
    )
    df, measures = prepare_measures(
        docs.select(id_col, text_col).toDF("id", "text").join(sampled_labels, "id"),
        "text",
    )
    df, example_col = add_non_inlined_column(
        df, array("label", *(statistic(measures) for statistic in STATISTICS.values()))
    )
    rows = (
        df.select("id", example_col)
        .orderBy("id", example_col)
        .limit(max_examples)
        .collect()
    )
    examples = np.array([row[example_col] for row in rows]).reshape(
        -1, 1 + len(STATISTICS)
    )
    return _fit_rules(examples[:, 1:], examples[:, 0], sparsity)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with each text's predicted probability of label 1.

    Only the statistics used by the rules are computed, over the full text. Null or empty texts are scored normally,
    with all statistics equal to 0. Identical texts get identical scores. An existing ``score`` column is overwritten.
    """
    required_stats = sorted(
        {condition.statistic for rule in model.weights for condition in rule}
    )
    df, measures = prepare_measures(docs, text_col)
    df, stats_col = add_non_inlined_column(
        df, struct(*(STATISTICS[name](measures).alias(name) for name in required_stats))
    )
    terms = (
        when(_evaluate_rule(rule, col(stats_col)), weight).otherwise(0.0)
        for rule, weight in model.weights.items()
    )
    log_odds = sum(terms, lit(model.intercept))
    return measures.tidy(df.withColumn("score", 1 / (1 + exp(-log_odds)))).drop(
        stats_col
    )


def _fit_rules(
    features: np.ndarray, labels: np.ndarray, sparsity: float
) -> RuleEnsemble:
    min_leaf_rows = max(2, len(labels) // 500)
    forest = fit_boosted_trees(
        features,
        labels,
        n_trees=30,
        depth=3,
        rate=0.2,
        min_leaf_rows=min_leaf_rows,
        feature_share=0.7,
    )
    paths = {rule for tree in forest.trees for rule in _iter_path_rules(tree, {})}
    candidates = sorted(paths, key=lambda rule: (len(rule), rule))

    # Deduplicate rules that match the same examples, keeping the shortest.
    columns = dict(zip(STATISTICS, features.T))
    rules_by_mask = {}
    for rule in candidates:
        rules_by_mask.setdefault(_evaluate_rule(rule, columns).tobytes(), rule)
    rule_matrix = (
        np.frombuffer(b"".join(rules_by_mask), bool)
        .reshape(len(rules_by_mask), len(labels))
        .T
    )
    intercept, weights = fit_logistic(
        rule_matrix, labels, lasso=sparsity / math.sqrt(max(len(labels), 1))
    )
    weighted_rules = zip(rules_by_mask.values(), weights.tolist(), strict=True)
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in weighted_rules if weight}
    )


def _iter_path_rules(
    tree: Tree, path_conditions: Mapping[str, Condition]
) -> Iterator[Rule]:
    """Yield the decision path to each node as a rule, merging conditions on the same statistic."""
    if isinstance(tree, Split):
        name = list(STATISTICS)[tree.feature]
        condition = path_conditions.get(name, Condition(name))
        for child, bound in (tree.low, "up_to"), (tree.high, "above"):
            child_conditions = {
                **path_conditions,
                name: replace(condition, **{bound: tree.threshold}),
            }
            yield tuple(sorted(child_conditions.values()))
            yield from _iter_path_rules(child, child_conditions)


def _evaluate_rule(
    rule: Rule, statistics: Column | Mapping[str, np.ndarray]
) -> Column | np.ndarray:
    """Evaluate a rule against either a struct column or a mapping of NumPy arrays."""
    return reduce(
        and_,
        (
            (statistics[c.statistic] > c.above) & (statistics[c.statistic] <= c.up_to)
            for c in rule
        ),
    )
