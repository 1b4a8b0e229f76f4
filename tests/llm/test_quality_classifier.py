import zlib

import numpy as np
import pytest

from tapewise.llm import queries
from tapewise.llm.fitting import fit_boosted_trees, fit_logistic, sigmoid
from tapewise.llm.quality_classifier import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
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

TEXTS = [
    generate_text(seed) if seed % 3 else generate_text(seed).upper()
    for seed in range(150)
]
LABELS = [(seed, int(seed % 3 > 0)) for seed in range(150)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(("scale", "least_recall"), [("sf0.01", 0.9), ("sf0.1", 0.97)])
def test_held_out_recall_meets_minimum_for_each_class(
    spark, data_root, scale, least_recall
):
    data_dir = str(data_root / scale)
    labels = {
        label["doc_id"]: label["quality"] for label in read_table(data_dir, "labels")
    }
    rows = records(queries.quality_scores(spark, data_dir))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    for label in 0, 1:
        held_out = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= least_recall


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in LABELS
    ]
    baseline_rows, flipped_rows = (
        sorted_records(
            queries.quality_scores(
                spark,
                write_corpus(
                    tmp_path / name, documents=make_documents(TEXTS), labels=labels
                ),
            )
        )
        for name, labels in [("first", LABELS), ("second", flipped_labels[::-1])]
    )
    assert baseline_rows == flipped_rows


def test_ensemble_is_sparse_and_scores_edge_case_texts(spark):
    labels_df = with_conflicting_columns(
        make_dataframe(
            spark,
            [*LABELS, LABELS[0], (None, 1), (3, None), (4, 7), (999, 0)],
            "labels",
        )
    )
    model = fit_rule_ensemble(
        with_conflicting_columns(make_dataframe(spark, make_documents(TEXTS))),
        labels_df,
        max_examples=100,
    )
    assert 1 <= len(model.weights) <= 6
    texts = [
        generate_text(500),
        generate_text(501).upper(),
        generate_text(502, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    scores = [
        row["score"]
        for row in sorted_records(
            score_quality(
                with_conflicting_columns(make_dataframe(spark, make_documents(texts))),
                model,
            )
        )
    ]
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] > 0.9
    assert all(0 <= score <= 1 for score in scores) and scores[3] == scores[4]


def test_rules_compile_to_weighted_sum(spark):
    rules = {
        (Condition("words", up_to=2),): 1.0,
        (Condition("capital_share", 0.5), Condition("words", 1, 3)): -3.0,
    }
    scored_df = score_quality(
        make_dataframe(spark, make_documents(["A", "A B", "A B C", "A b"])),
        RuleEnsemble(0.5, rules),
    )
    assert [row["score"] for row in sorted_records(scored_df)] == pytest.approx(
        sigmoid(np.array([1.5, -1.5, -2.5, 1.5]))
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1)], 0.75), ([(i, 0) for i in range(9)], 0.05)],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs_df = make_dataframe(spark, make_documents(TEXTS[:9]))
    scored_df = score_quality(
        docs_df, fit_rule_ensemble(docs_df, make_dataframe(spark, labels, "labels"))
    )
    assert [row["score"] for row in records(scored_df)] == pytest.approx([score] * 9)


def test_lasso_recovers_sparse_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 6))
    labels = rng.random(20_000) < sigmoid(0.5 + 2 * features[:, 0] - features[:, 3])
    intercept, weights = fit_logistic(features, labels, lasso=0.008)
    assert np.flatnonzero(weights).tolist() == [0, 3]
    assert [intercept, weights[0], weights[3]] == pytest.approx([0.5, 2, -1], abs=0.2)


def test_boosted_trees_learn_interaction_and_match_generated_sql(spark):
    features = np.random.default_rng(0).normal(size=(600, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > -0.2)
    trees = fit_boosted_trees(features, labels, n_trees=15, depth=3, rate=0.5)
    assert np.mean((trees.log_odds(features) > 0) == labels) > 0.99
    df = spark.createDataFrame([(row,) for row in features.tolist()], "f array<double>")
    assert [
        value for (value,) in df.selectExpr(trees.sql("f")).collect()
    ] == pytest.approx(trees.log_odds(features))
