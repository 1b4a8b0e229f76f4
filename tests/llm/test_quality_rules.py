import random
from collections import Counter

from pyspark.sql.functions import assert_true

from tapewise.llm import queries
from tapewise.llm.quality_rules import (
    RULES,
    TOO_SHORT,
    Rule,
    RuleProfile,
    order_rules_by_efficiency,
    apply_quality_rules,
    profile_rules,
    run_cascade,
)
from tests.helpers import assert_rows, read_table, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sorted_records,
    make_documents,
    generate_text,
    with_conflicting_columns,
    words,
    write_corpus,
)

LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(2, 40)] * 2),
    "repeated_lines": "\n".join(
        [
            generate_text(3, 200).replace("\n", " "),
            *random.Random(3).choices("abcdef", k=20),
        ]
    ),
    "symbols": generate_text(4).replace(" ", " | "),
    "shouting": generate_text(5).upper(),
    "few_letters": " ".join(str(7919 * number) for number in range(80)),
    "short_words": " ".join(
        random.Random(6).choices("abcdefghijklmnopqrstuvwxyz", k=80)
    ),
    "long_words": " ".join(
        "".join(words(generate_text(seed, 8))) for seed in range(60)
    ),
}


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark, tmp_path, recorded):
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices("ab  \n", k=rng.randrange(60))) for _ in range(300)
    ]
    recorded_texts = [doc["text"] for doc in read_table(recorded, "documents")]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *fuzz_texts,
        *recorded_texts,
        generate_text(0, 100_000),
        "again " * 100_000,
    ]
    result_df = queries.quality_rule_verdicts(
        spark, write_corpus(tmp_path, documents=make_documents(texts))
    ).cache()
    assert_rows(
        result_df.drop("kept"),
        [(doc_id, *compute_quality_metrics(text)) for doc_id, text in enumerate(texts)],
    )
    assert result_df.filter("kept and base_failed").isEmpty()
    result_df.unpersist()


def test_rules_reject_low_quality_texts_and_accept_boundary_values(spark):
    phrase = [f"wa{i}x" for i in range(15)]
    half_repeated = " ".join([*phrase, *words(generate_text(7, 30)), *phrase])
    texts = [*LOW_QUALITY_TEXTS.values(), None, generate_text(8, 50), half_repeated]
    result_df = run_cascade(
        with_conflicting_columns(make_dataframe(spark, make_documents(texts))),
        RULES,
        report=["n_words"],
    )
    expected = [
        *((name, False) for name in LOW_QUALITY_TEXTS),
        ("too_short", False),
        (None, True),
        (None, True),
    ]
    assert [
        (row["rejected_by"], row["kept"]) for row in sorted_records(result_df)
    ] == expected


def test_cascade_short_circuits_after_rejection(spark):
    assertion_rule = Rule(
        "trap", lambda metrics: assert_true(metrics["n_words"] >= 50).isNotNull()
    )
    result_df = run_cascade(
        make_dataframe(spark, make_documents(["short", generate_text(0)])),
        [TOO_SHORT, assertion_rule],
    )
    assert [row["kept"] for row in sorted_records(result_df)] == [False, True]
    assert result_df.filter("kept").count() == 1


def test_rules_are_ordered_by_new_rejections_per_second():
    rule_stats = [
        ("slow", 10.0, range(90)),
        ("shadowed", 1.1, range(50)),
        ("idle", 0.5, ()),
        ("best", 1.0, range(50)),
        ("other", 1.0, range(90, 100)),
    ]
    profiles = [
        RuleProfile(Rule(name, None), seconds, frozenset(rejected))
        for name, seconds, rejected in rule_stats
    ]
    assert [rule.name for rule in order_rules_by_efficiency(profiles)] == [
        "best",
        "other",
        "slow",
        "idle",
        "shadowed",
    ]


def test_profiling_respects_sample_size(spark):
    (profile,) = profile_rules(
        make_dataframe(spark, make_documents(["short"] * 500)),
        [TOO_SHORT],
        sample_rows=40,
    )
    assert len(profile.rejected) == 40 and profile.seconds > 0


def test_rules_match_quality_labels_without_python_udfs_or_shuffle(
    spark, recorded, capsys
):
    result_df = apply_quality_rules(
        spark.read.parquet(f"{recorded}/documents.parquet"), report=["n_words"]
    )
    labels = {
        label["doc_id"]: label["quality"] for label in read_table(recorded, "labels")
    }
    rows = [
        row
        for row in records(result_df)
        if row["doc_id"] in labels and row["n_words"] >= 50
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in rows) >= 0.98 * len(rows)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
