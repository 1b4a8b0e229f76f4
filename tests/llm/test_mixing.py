import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapewise.llm import queries
from tapewise.llm.mixing import round_robin_weights, weights_by_source, plan_mix
from tests.brute_force import group_by
from tests.helpers import read_table, records
from tests.llm.corpus import (
    make_document,
    make_dataframe,
    sorted_records,
    with_conflicting_columns,
    words,
)


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        budget_per_weight = (
            sum(sizes.values()) - sum(capped.values())
        ) / uncapped_weight
        targets = {
            source: budget_per_weight * weights[source] for source in sizes
        } | capped
        newly_capped = {
            source: 3 * sizes[source]
            for source in sizes
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def make_skewed_corpus():
    rng = random.Random(0)
    counts = {"hot": 700, "Z": 4, "a": 150, "b": 25, "😀": 60, "\uffee": 90, None: 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [
        make_document(i, "w " * rng.randint(1, 30), source=source)
        for i, source in enumerate(sources)
    ]
    return [
        *docs,
        make_document(-1, None, source="mute"),
        make_document(-2, "", source="hot"),
        make_document(None, "w", source="a"),
    ]


def assert_sources_meet_their_targets(rows):
    by_source = group_by(rows, lambda row: row["source"])
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    max_doc_size = max(row["size"] for row in rows)
    for source, target in compute_expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )
        epochs = {row["taken"] / row["size"] for row in source_rows if row["size"]}
        assert (
            epochs <= {0, 1, 2, 3}
            and max(epochs, default=0) - min(epochs, default=0) <= 1
        )
    assert 0 <= sum(sizes.values()) - sum(row["taken"] for row in rows) < max_doc_size


def test_mix_matches_brute_force_sort_by_finish_time(spark):
    docs_df = make_dataframe(spark, make_skewed_corpus())
    mix = plan_mix(docs_df, round_robin_weights((5, 2, 1)))
    queue_entries = records(mix.queues)
    candidates = []
    for queue in group_by(queue_entries, lambda entry: entry["key"]["source"]).values():
        cumulative_size = 0
        for entry in sorted(queue, key=lambda entry: entry["lot"]) * 3:
            cumulative_size += entry["size"]
            if entry["size"] and cumulative_size - entry["size"] < entry["target"]:
                doc_id = entry["key"]["doc_id"]
                candidates.append(
                    (
                        cumulative_size / entry["target"],
                        doc_id is not None,
                        doc_id,
                        entry["size"],
                    )
                )
    expected = []
    remaining_budget = sum(entry["size"] for entry in queue_entries)
    for _, _, doc_id, size in sorted(candidates):
        if (remaining_budget := remaining_budget - size) >= 0:
            expected.append(doc_id)
    assert [row["doc_id"] for row in records(mix.documents())] == expected
    assert_sources_meet_their_targets(records(mix.report()))


def test_preserves_duplicate_rows_and_extra_columns(spark, capsys):
    rows = make_skewed_corpus()
    docs_df = with_conflicting_columns(make_dataframe(spark, rows + rows[::50]))
    mix = plan_mix(docs_df, round_robin_weights((5, 2, 1)))
    report = records(mix.report())
    reported_word_counts = Counter()
    actual_word_counts = Counter()
    assert len(report) == docs_df.count() and mix.documents().dtypes == docs_df.dtypes
    assert_sources_meet_their_targets(report)
    for row in report:
        reported_word_counts[row["doc_id"]] += row["taken"]
    for row in records(mix.documents()):
        actual_word_counts[row["doc_id"]] += len(words(row["text"]))
    assert +reported_word_counts == actual_word_counts
    mix.documents().explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.usefixtures("large_data_plans")
def test_hot_key_duplicates_are_sampled_individually(spark):
    duplicates = [
        make_document(None, "the same words again", lang, "copied")
        for lang in ["en", None] * 300
    ]
    mix = plan_mix(
        make_dataframe(spark, make_skewed_corpus() + duplicates).repartition(5),
        round_robin_weights((5, 2, 1)),
    )
    report = records(mix.report())
    assert_sources_meet_their_targets(report)
    sample_count = sum(row["taken"] // 4 for row in report if row["source"] == "copied")
    sampled_rows = [
        tuple(row) for row in mix.documents().collect() if tuple(row) in duplicates
    ]
    assert (
        len(sampled_rows) == sample_count
        and sample_count % len(duplicates)
        and len(set(sampled_rows)) == 1
    )


def test_plan_depends_on_seed_but_not_partitioning_or_extra_columns(spark, settings):
    def collect_report(df, seed=0):
        return Counter(
            plan_mix(df, F.pow("source_size", 0.5), seed=seed).report().collect()
        )

    docs_df = make_dataframe(
        spark, make_skewed_corpus() + make_skewed_corpus()[::9] * 4
    )
    baseline = collect_report(docs_df)
    settings("spark.sql.shuffle.partitions", "3")
    assert collect_report(with_conflicting_columns(docs_df).repartition(5)) == baseline
    assert collect_report(docs_df, seed=1) != baseline


def test_oversized_budget_samples_weighted_sources_for_max_epochs(spark):
    docs_df = make_dataframe(
        spark,
        [
            make_document(1, "a b", source=None),
            make_document(2, "c", source="x"),
            make_document(3, "d", source="y"),
        ],
    )
    report_df = plan_mix(
        docs_df, weights_by_source({None: 1, "x": 9}), budget_share=10, max_epochs=2
    ).report()
    assert [(row["target"], row["taken"]) for row in sorted_records(report_df)] == [
        (4.0, 4),
        (2.0, 2),
        (0.0, 0),
    ]


def test_source_mix_meets_targets_on_recorded_corpus(spark, recorded):
    rows = sorted_records(queries.source_mix(spark, recorded))
    assert [row["size"] for row in rows] == [
        len(words(doc["text"])) for doc in read_table(recorded, "documents")
    ]
    assert_sources_meet_their_targets(rows)
