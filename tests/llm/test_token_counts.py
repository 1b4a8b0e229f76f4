import json
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapewise.llm import queries
from tapewise.llm.batches import slice_by_size
from tapewise.llm.token_counts import (
    JsonTokenizer,
    SafeBoundaries,
    SegmentLengthCache,
    count_tokens,
    read_tokenizer,
)
from tests.helpers import assert_rows, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    sorted_records,
    make_documents,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
)


def make_reference_token_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_file(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer_on_full_text(spark, settings, name):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rng = random.Random(0)
    fragments = [*"  \n\n\r\t,.!?:;'s1é語。▁\xa0\u0301", "the", "ll", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        "ab" * 30_000,
        generate_text(1, 2_000) * 90,
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_dataframe(spark, make_documents(texts))),
        read_tokenizer(tokenizer_file(name)),
    )
    reference_counter = make_reference_token_counter(name)
    expected = [
        (len((text or "").encode()), reference_counter(text or "")) for text in texts
    ]
    assert [
        (row["n_bytes"], row["n_tokens"]) for row in sorted_records(counts_df)
    ] == expected


def test_safe_boundaries_depend_on_tokenizer_config():
    tokenizer = read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    config = json.loads(tokenizer.definition)

    def get_boundaries(**overrides):
        return JsonTokenizer(json.dumps(config | overrides)).boundaries()

    (special_token,) = config["added_tokens"]
    assert tokenizer.boundaries() == SafeBoundaries(at_spaces=True, at_clause_ends=True)
    assert get_boundaries(
        added_tokens=[special_token | {"content": "New York"}]
    ) == SafeBoundaries(at_clause_ends=True)
    assert (
        get_boundaries(added_tokens=[special_token | {"rstrip": True}])
        == SafeBoundaries()
    )
    assert get_boundaries(pre_tokenizer=None) == SafeBoundaries()
    assert read_tokenizer(tokenizer_file("piece_bpe_32k.model")).boundaries().at_spaces


@pytest.mark.parametrize("added", ["<|endoftext|>", "York", " "])
def test_single_word_token_counts_match_full_tokenizer(added):
    config = json.loads(read_tokenizer(tokenizer_file("byte_bpe_50k.json")).definition)
    config["added_tokens"][0]["content"] = added
    definition = json.dumps(config)
    texts = [
        "",
        " ",
        " NewYorker",
        "it's",
        *(f" th{chr(code_point)}e" for code_point in range(0xD800)),
    ]
    expected = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert JsonTokenizer(definition).load()(texts) == list(map(len, expected))


def test_segment_lengths_are_cached_up_to_max_bytes():
    cache_misses = []

    def compute_lengths(texts):
        cache_misses.extend(texts)
        return list(map(len, texts))

    cache = SegmentLengthCache(compute_lengths, max_bytes=5)
    for texts in (
        ["aa", "bbb", "aa", "cccc", "cccc"],
        [],
        ["bbb", "aa"],
        ["cccc", "aa", "d"],
    ):
        assert cache.of(pa.array(texts, pa.large_string())).tolist() == list(
            map(len, texts)
        )
    assert cache_misses == ["aa", "bbb", "cccc", "cccc", "d"]


def test_batches_are_balanced_by_size():
    batches = slice_by_size(np.array([4, 4, 4, 50, 0, 9, 1]), 10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_read_tokenizer_rejects_unsupported_file_extension():
    with pytest.raises(ValueError, match=".json or a .model"):
        read_tokenizer("ranks.tiktoken")


def test_token_counts_match_reference_on_recorded_corpus(spark, recorded):
    reference_counter = make_reference_token_counter(queries.COUNTING_TOKENIZER_FILE)
    docs = read_table(recorded, "documents")
    expected_counts = [
        (doc["doc_id"], len(doc["text"].encode()), reference_counter(doc["text"]))
        for doc in docs
    ]
    assert_rows(
        queries.token_counts(spark, recorded),
        [(*row, row[2] > 1024) for row in expected_counts],
    )
