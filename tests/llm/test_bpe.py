import hashlib
import random
import struct
import sys
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tapewise.llm import bpe, queries
from tapewise.llm.merging import PairMerger
from tapewise.llm.pretokenizer import PreTokenizer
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

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def pretokenizer():
    return PreTokenizer()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(tokenizer_file(queries.ENCODING_RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(texts=st.lists(st.text("'strevmld \n\t1é!\x1c\xa0😀", max_size=12), min_size=1))
@settings(max_examples=300, deadline=None, database=None)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    pieces, offsets = pretokenizer.split(pa.array(texts))
    actual = [
        [piece.decode() for piece in pieces[start:stop].to_pylist()]
        for start, stop in pairwise(offsets)
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    ("pattern", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\t")]
)
def test_character_classes_match_tiktoken_for_all_code_points(
    pretokenizer, pattern, member
):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    _, offsets = pretokenizer.split(
        pa.array([member + character for character in characters])
    )
    piece_counts = (offsets[1:] - offsets[:-1]).tolist()
    same_class_chars = [
        character for character, count in zip(characters, piece_counts) if count == 1
    ]
    assert (
        "".join(same_class_chars)
        == bytes(matcher.encode_ordinary("".join(characters))).decode()
    )


@pytest.mark.parametrize("cache_bytes", [0, 2**30])
def test_merge_matches_tiktoken_regardless_of_cache_eviction(
    ranks, library, cache_bytes
):
    rng = random.Random(0)
    merger = PairMerger(ranks, cache_bytes)
    for _ in range(3):
        pieces = [
            "".join(rng.choices("aethé語", k=rng.choice([1, 2, 4, 6, 20, 25, 60])))
            for _ in range(2_000)
        ]
        merged = merger.merge(
            pa.array([piece.encode() for piece in pieces], pa.large_binary())
        ).to_pylist()
        assert [memoryview(ids).cast("i").tolist() for ids in merged] == list(
            map(library.encode_ordinary, pieces)
        )


def test_token_ids_and_offsets_match_tiktoken_and_round_trip(spark, ranks, library):
    long_word = "".join(random.Random(0).choices("abcé", k=30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 20_001,
        long_word,
        " " * 5_000 + "x",
        generate_text(0, 2_000) * 200,
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(make_dataframe(spark, make_documents(texts))), ranks
    )
    for row, text in zip(
        sorted_records(bpe.decode(encoded_df, ranks, ends="token_ends")),
        texts,
        strict=True,
    ):
        assert row["token_ids"] == library.encode_ordinary(text or "")
        assert row["token_ends"] == list(
            accumulate(map(len, library.decode_tokens_bytes(row["token_ids"])))
        )
        assert (row["decoded"], row["score"]) == ((text or "").encode(), "extra")


def test_encode_and_decode_matches_separate_calls(spark, ranks):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, make_documents(EDGE_CASE_TEXTS))
    )
    expected_df = bpe.decode(bpe.encode(docs_df, ranks), ranks).drop("token_ends")
    assert sorted_records(
        bpe.encode_and_decode(docs_df, ranks).drop("token_ends")
    ) == sorted_records(expected_df)


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, ranks):
    docs_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        bpe.decode(bpe.encode(docs_df, ranks), ranks).first().decoded
        == "a\ufffdb".encode()
    )


def test_invalid_token_ids_or_offsets_decode_to_null(spark, ranks):
    a_id, lead_byte_id = ranks[b"a"], ranks[b"\xc3"]
    invalid_cases = [(None, None), ([a_id, None], [1, 2]), ([10**6], [1]), ([-1], [1])]
    cases = [
        ([], []),
        *invalid_cases,
        ([a_id], [2]),
        ([a_id], []),
        ([lead_byte_id], [1]),
    ]
    df = spark.createDataFrame(cases, "token_ids array<int>, token_ends array<int>")
    assert [row.decoded for row in bpe.decode(df, ranks).collect()] == [
        b"",
        *[None] * 4,
        b"a",
        b"a",
        b"\xc3",
    ]
    assert [
        row.decoded for row in bpe.decode(df, ranks, ends="token_ends").collect()
    ] == [b"", *[None] * 6, b"\xc3"]


def test_encode_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode(make_dataframe(spark, []), {b"a": 0})


def test_round_trip_digests_match_reference_on_recorded_corpus(
    spark, recorded, library
):
    def build_expected_row(doc):
        ids = library.encode_ordinary(doc["text"])
        hash_inputs = (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )

    assert_rows(
        queries.bpe_round_trip(spark, recorded),
        map(build_expected_row, read_table(recorded, "documents")),
    )
