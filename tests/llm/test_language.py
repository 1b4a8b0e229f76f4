import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tapewise.llm import queries
from tapewise.llm.language import fit_language_model, identify_languages
from tests.helpers import read_table, records
from tests.llm.corpus import (
    make_document,
    make_dataframe,
    sorted_records,
    make_documents,
    with_conflicting_columns,
    write_corpus,
)

TRAINING = [
    ("en", "the quick brown fox thinks that this is the way"),
    ("en", "With the weather, they went north."),
    ("de", "Der schnelle Fuchs denkt, daß es schön ist"),
    ("ru", "Быстрая лиса думает, что это так"),
    ("de", None),
    (None, "zzz zzz zzz"),
]


def create_training_docs(spark, rows=TRAINING):
    return with_conflicting_columns(
        make_dataframe(
            spark, [make_document(i, text, lang) for i, (lang, text) in enumerate(rows)]
        )
    )


def extract_char_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text or ''} ".lower())
    return [
        normalized[i : i + length]
        for length in (1, 2, 3)
        for i in range(len(normalized) - length + 1)
    ]


def predict_naive_bayes(text):
    doc_counts = Counter(lang for lang, _ in TRAINING if lang)
    ngram_counts = {
        lang: Counter(
            ngram
            for label, sample in TRAINING
            if label == lang
            for ngram in extract_char_ngrams(sample)
        )
        for lang in doc_counts
    }
    vocab = set().union(*ngram_counts.values())
    log_joint = {
        lang: math.log(doc_counts[lang])
        + sum(
            math.log((counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocab)))
            for ngram in extract_char_ngrams(text)
            if ngram in vocab
        )
        for lang, counts in ngram_counts.items()
    }
    best_lang = max(log_joint, key=log_joint.get)
    return best_lang, 1 / sum(
        math.exp(value - log_joint[best_lang]) for value in log_joint.values()
    )


def test_predictions_match_reference_naive_bayes(spark):
    long_mixed_text = "der " * 9 + "the way " * 200_000
    texts = [
        "e",
        "S",
        "n!",
        "c 1 c",
        "This is THE north",
        "schön",
        "лиса",
        "zzz",
        "語",
        long_mixed_text,
    ]
    model = fit_language_model(create_training_docs(spark))
    rows = sorted_records(
        identify_languages(
            with_conflicting_columns(make_dataframe(spark, make_documents(texts))),
            model,
        )
    )
    for row, text in zip(rows, texts, strict=True):
        lang, score = predict_naive_bayes(text)
        assert (row["lang_pred"], row["score"]) == (
            lang,
            pytest.approx(score, rel=1e-4),
        )


def test_texts_without_letters_are_undetermined(spark):
    docs_df = make_dataframe(
        spark, make_documents([None, "", " \n", "12 + 3 = 15", "😀", "\u0301"])
    )
    rows = records(
        identify_languages(docs_df, fit_language_model(create_training_docs(spark)))
    )
    assert {(row["lang_pred"], row["score"]) for row in rows} == {("und", 0.0)}


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], ("und", 0.0)), ([("b", "same"), ("a", "same")], ("a", 0.5))],
)
def test_handles_empty_training_set_and_ties(spark, training, expected):
    model = fit_language_model(create_training_docs(spark, training))
    (row,) = records(
        identify_languages(make_dataframe(spark, make_documents(["same"])), model)
    )
    assert (row["lang_pred"], row["score"]) == expected


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(create_training_docs(spark), max_languages=2)


def test_held_out_language_is_excluded_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(20)]
    docs = [
        make_document(i, *(("лиса", "ru") if is_held_out else ("fox", "en")))
        for i, is_held_out in enumerate(held_out)
    ]
    rows = sorted_records(
        queries.language_predictions(spark, write_corpus(tmp_path, documents=docs))
    )
    assert [row["held_out"] for row in rows] == held_out and any(held_out)
    assert {row["lang_pred"] for row in rows} == {"en"}


def test_held_out_accuracy_on_recorded_corpus(spark, recorded):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_table(recorded, "documents")}
    rows = [
        row
        for row in records(queries.language_predictions(spark, recorded))
        if row["held_out"]
    ]
    assert np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in rows]) >= 0.98
